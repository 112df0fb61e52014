SELECT month, row_number() OVER (ORDER BY month)::INTEGER AS position, count(*) AS tickets
FROM silver
WHERE month IN ('2019-01', '2023-03', '2023-12') OR month BETWEEN '2024-01' AND '2024-09'
GROUP BY month
