-- Each frequent set is carried along with the baskets that hold it.
WITH RECURSIVE members AS MATERIALIZED (
    SELECT DISTINCT id, product_name
    FROM silver_lines
    SEMI JOIN (SELECT min(id) AS id, * EXCLUDE (id) FROM stored GROUP BY ALL) USING (id)
    WHERE product_name IS NOT NULL
), overall AS (
    SELECT count(DISTINCT id) AS all_baskets FROM members
), holders AS (
    SELECT id, [product_name] AS products FROM members
    UNION ALL
    SELECT id, list_append(products, product_name) AS grown
    FROM holders JOIN members USING (id), overall
    WHERE product_name > products[-1] AND len(products) < 4
    QUALIFY count(*) OVER (PARTITION BY grown) * 1000 >= greatest(5000, all_baskets)
)
SELECT products, len(products)::INTEGER AS size, count(*) AS baskets,
    count(*) / all_baskets AS support
FROM holders, overall
WHERE len(products) >= 2
GROUP BY products, all_baskets
