WITH decided AS (
    SELECT product_name, uses, arg_min(rule_id, precedence) AS rule_id,
        arg_min(ruled, precedence) AS ruled
    FROM (SELECT product_name, count(*) AS uses FROM silver_lines GROUP BY ALL)
    JOIN rules ON contains(lower(product_name), keyword)
    GROUP BY ALL
)
SELECT rule_id, keyword, category, count(product_name) AS products,
    coalesce(sum(uses), 0)::BIGINT AS lines, count(reviews.reviewed) AS reviewed,
    count(*) FILTER (reviews.reviewed = ruled) AS confirmed
FROM category_rules LEFT JOIN decided USING (rule_id) LEFT JOIN reviews USING (product_name)
GROUP BY ALL
