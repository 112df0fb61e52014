SELECT supermarket, category,
    sum(total_price)::DOUBLE AS total_spent, count(product_name) AS num_items
FROM silver_lines
GROUP BY ALL
