WITH months AS (
    SELECT month, date_trunc('month', day) AS start, count(*) AS tickets,
        coalesce(sum(total), 0)::DOUBLE AS total_spent
    FROM silver
    WHERE day IS NOT NULL
    GROUP BY ALL
)
SELECT this.month, this.tickets, this.total_spent,
    this.total_spent / nullif(month_ago.total_spent, 0) - 1 AS month_change,
    this.total_spent / nullif(year_ago.total_spent, 0) - 1 AS year_change
FROM months AS this
LEFT JOIN months AS month_ago ON month_ago.start = this.start - INTERVAL 1 MONTH
LEFT JOIN months AS year_ago ON year_ago.start = this.start - INTERVAL 12 MONTH
