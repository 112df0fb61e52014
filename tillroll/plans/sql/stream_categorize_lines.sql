WITH matched AS (
    SELECT product_name, arg_min(ruled, precedence) AS ruled
    FROM (SELECT DISTINCT product_name FROM message_lines)
    JOIN rules ON contains(lower(product_name), keyword)
    GROUP BY ALL
)
SELECT coalesce(reviewed, ruled, 'Otros') AS category,
    CASE WHEN reviewed IS NOT NULL THEN 'review' WHEN ruled IS NOT NULL THEN 'rule'
        ELSE 'fallback' END AS source,
    count(*) AS lines, sum(total_price)::DOUBLE AS total_spent
FROM message_lines LEFT JOIN reviews USING (product_name) LEFT JOIN matched USING (product_name)
GROUP BY 1, 2
