WITH paid AS (
    SELECT month, total, lower(
        regexp_replace(payment_method, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
    ) AS written
    FROM silver
    WHERE month IS NOT NULL
)
SELECT month, CASE WHEN written NOT IN ('', 'null') THEN written ELSE 'unknown' END AS method,
    count(*) AS tickets, coalesce(sum(total), 0)::DOUBLE AS total_spent,
    count(*) / sum(count(*)) OVER (PARTITION BY month) AS ticket_share
FROM paid
GROUP BY 1, 2
