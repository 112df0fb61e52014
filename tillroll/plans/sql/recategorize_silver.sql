SELECT category AS old_category, coalesce(reviewed, category) AS new_category,
    count(*) AS lines, sum(total_price)::DOUBLE AS total_spent
FROM silver_lines LEFT JOIN reviews USING (product_name)
GROUP BY ALL
