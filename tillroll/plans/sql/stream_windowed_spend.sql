SELECT time_bucket(INTERVAL 30 MINUTE, sent_at) - earlier AS window_start, supermarket,
    count(*) AS tickets, coalesce(sum(total), 0)::DOUBLE AS total_spent,
    count(*) - count(total) AS bad_totals
FROM messages, (VALUES (INTERVAL 0 MINUTE), (INTERVAL 30 MINUTE)) AS starts (earlier)
GROUP BY ALL
