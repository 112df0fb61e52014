WITH days AS (
    SELECT supermarket, day, month, count(*) AS tickets, coalesce(sum(total), 0) AS spent
    FROM silver
    WHERE supermarket IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
)
SELECT supermarket, day, tickets, spent::DOUBLE AS day_spent,
    (sum(spent) OVER (shop RANGE INTERVAL 6 DAY PRECEDING))::DOUBLE AS spent_7d,
    (sum(spent) OVER (shop RANGE INTERVAL 29 DAY PRECEDING))::DOUBLE AS spent_30d,
    (sum(spent) OVER (PARTITION BY supermarket, month ORDER BY day))::DOUBLE AS month_to_date
FROM days
WINDOW shop AS (PARTITION BY supermarket ORDER BY day)
