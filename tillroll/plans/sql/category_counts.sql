SELECT category, count(*) AS lines FROM silver_lines WHERE category IS NOT NULL GROUP BY ALL
