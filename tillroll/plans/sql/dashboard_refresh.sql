SELECT 'tickets_per_month' AS report, month AS label,
    row_number() OVER (ORDER BY month)::INTEGER AS position, count(*)::DOUBLE AS value
FROM silver WHERE month IS NOT NULL GROUP BY month
UNION ALL
SELECT 'spend_by_supermarket', supermarket,
    row_number() OVER (ORDER BY supermarket)::INTEGER, coalesce(sum(total), 0)::DOUBLE
FROM silver WHERE supermarket IS NOT NULL GROUP BY supermarket
UNION ALL
SELECT 'category_counts', category,
    row_number() OVER (ORDER BY count(*) DESC, category)::INTEGER, count(*)::DOUBLE
FROM silver_lines WHERE category IS NOT NULL GROUP BY category
