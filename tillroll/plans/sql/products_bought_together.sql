WITH members AS (
    SELECT id, product_name, count(*) OVER (PARTITION BY product_name) AS holding
    FROM (SELECT DISTINCT id, product_name FROM silver_lines WHERE product_name IS NOT NULL)
)
SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS baskets,
    baskets / a.holding AS confidence_a, baskets / b.holding AS confidence_b,
    baskets * (SELECT count(DISTINCT id) FROM members) / (a.holding * b.holding) AS lift
FROM members AS a JOIN members AS b ON a.id = b.id AND a.product_name < b.product_name
GROUP BY a.product_name, b.product_name, a.holding, b.holding
HAVING count(*) >= 3
