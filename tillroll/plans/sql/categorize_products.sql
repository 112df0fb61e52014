SELECT product_name, lines, arg_min(rule_id, precedence) AS rule_id,
    coalesce(arg_min(ruled, precedence), 'Otros') AS category
FROM (SELECT product_name, count(*) AS lines FROM silver_lines GROUP BY ALL)
LEFT JOIN rules ON contains(lower(product_name), keyword)
WHERE product_name IS NOT NULL
GROUP BY ALL
