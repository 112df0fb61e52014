WITH gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY user_id, product_name ORDER BY day) AS gap
    FROM (
        SELECT DISTINCT user_id, product_name, day
        FROM uploads JOIN reading_lines USING (upload_id)
        WHERE user_id IS NOT NULL AND product_name IS NOT NULL AND day IS NOT NULL
    )
)
SELECT user_id, product_name, count(*) AS purchase_days, max(day) AS last_bought,
    quantile_disc(gap, 0.5)::INTEGER AS usual_gap_days,
    CASE WHEN last_bought + usual_gap_days <= DATE '9999-12-31'
        THEN last_bought + usual_gap_days END AS next_due
FROM gaps
GROUP BY user_id, product_name
HAVING count(*) >= 3
