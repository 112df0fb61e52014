WITH delays AS (
    SELECT strftime(sent_at, '%Y-%m') AS sent_month, month, total, sent_at::DATE - day AS delay
    FROM messages
)
SELECT sent_month,
    CASE WHEN delay > 30 THEN 'later' WHEN delay > 7 THEN 'month' WHEN delay > 0 THEN 'week'
        WHEN delay = 0 THEN 'same_day' WHEN delay < 0 THEN 'future' ELSE 'undated' END AS band,
    count(*) AS tickets, max(delay)::INTEGER AS max_delay_days,
    coalesce(sum(total), 0)::DOUBLE AS total_spent,
    coalesce(sum(total) FILTER (month < sent_month), 0)::DOUBLE AS earlier_month_spent
FROM delays
GROUP BY 1, 2
