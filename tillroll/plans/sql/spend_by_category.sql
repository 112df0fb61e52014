SELECT category, sum(total_price)::DOUBLE AS total_spent, count(product_name) AS num_items,
    count(DISTINCT id) AS tickets,
    total_spent / nullif(sum(sum(total_price)) OVER (), 0) AS spend_share
FROM silver_lines
GROUP BY category
