WITH receipts AS (
    FROM uploads JOIN readings USING (upload_id)
    WHERE user_id IS NOT NULL AND day IS NOT NULL
    QUALIFY content IS NULL OR upload_id = min(upload_id) OVER (PARTITION BY user_id, content)
), shops AS (
    SELECT user_id, month, supermarket, count(*) AS visits, coalesce(sum(total), 0) AS spent
    FROM receipts
    GROUP BY ALL
)
SELECT user_id, month, sum(visits)::BIGINT AS receipts, sum(spent)::DOUBLE AS total_spent,
    count(supermarket) AS supermarkets,
    first(supermarket ORDER BY spent DESC, supermarket) FILTER (supermarket IS NOT NULL)
        AS top_supermarket
FROM shops
GROUP BY ALL
