WITH winners AS (
    SELECT product_name, first(vote ORDER BY votes DESC, vote) AS winner
    FROM (SELECT product_name, vote, count(vote) AS votes FROM calls GROUP BY ALL)
    GROUP BY ALL
)
SELECT product_name, coalesce(winner, 'Otros') AS category, count(*) AS calls,
    count(vote) AS valid_calls, max(replied_at) AS last_call_at
FROM calls JOIN winners USING (product_name)
GROUP BY ALL
