SELECT month, row_number() OVER (ORDER BY month)::INTEGER AS position
FROM silver
WHERE month IS NOT NULL
GROUP BY month
