SELECT grouping(supermarket) = 0 AS by_supermarket, grouping(category) = 0 AS by_category,
    grouping(month) = 0 AS by_month, supermarket, category, month,
    sum(total_price)::DOUBLE AS total_spent, count(product_name) AS num_items
FROM silver_lines
GROUP BY CUBE (supermarket, category, month)
HAVING count(*) > 0
