WITH receipts AS (
    SELECT upload_id, user_id
    FROM uploads JOIN readings USING (upload_id)
    WHERE user_id IS NOT NULL AND day IS NOT NULL
    QUALIFY content IS NULL OR upload_id = min(upload_id) OVER (PARTITION BY user_id, content)
)
SELECT user_id, month, coalesce(answered, 'Otros') AS category,
    sum(total_price)::DOUBLE AS total_spent, count(product_name) AS num_items,
    total_spent / nullif(sum(sum(total_price)) OVER (PARTITION BY user_id, month), 0) AS spend_share
FROM receipts JOIN reading_lines USING (upload_id) LEFT JOIN last_answers USING (product_name)
GROUP BY 1, 2, 3
