SELECT supermarket, category,
    row_number() OVER (
        PARTITION BY supermarket, category ORDER BY sum(total_price) DESC, product_name
    )::INTEGER AS position,
    product_name, sum(total_price)::DOUBLE AS total_spent, count(*) AS num_items
FROM silver_lines
WHERE COLUMNS('^(supermarket|category|product_name|total_price)$') IS NOT NULL
GROUP BY supermarket, category, product_name
QUALIFY position <= 5
