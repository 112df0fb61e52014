SELECT category, row_number() OVER (ORDER BY count(*) DESC, category)::INTEGER AS position,
    count(*) AS lines, count(*) / sum(count(*)) OVER () AS share
FROM silver_lines
WHERE category IS NOT NULL
GROUP BY category
