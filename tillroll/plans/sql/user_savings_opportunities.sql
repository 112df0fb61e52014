WITH best AS (
    SELECT product_name, month, min(price) AS best_price
    FROM (
        SELECT product_name, month, supermarket, quantile_disc(unit_price, 0.5) AS price
        FROM shop_prices
        WHERE stage <> 'reply'
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT user_id, month, count(*) AS lines, sum(quantity * unit_price)::DOUBLE AS paid,
    sum(quantity * greatest(unit_price - best_price, 0))::DOUBLE AS possible_saving
FROM shop_prices JOIN best USING (product_name, month) JOIN uploads ON upload_id = id
WHERE stage = 'reply' AND user_id IS NOT NULL AND quantity > 0
GROUP BY ALL
