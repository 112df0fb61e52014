WITH daily AS (
    SELECT supermarket, product_name, day, quantile_disc(unit_price, 0.5) AS price
    FROM shop_prices
    WHERE stage = 'silver'
    GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY supermarket, product_name ORDER BY day)
        - row_number() OVER (PARTITION BY supermarket, product_name, price ORDER BY day) AS run
    FROM daily
)
SELECT supermarket, product_name, min(day) AS valid_from,
    lead(min(day)) OVER (PARTITION BY supermarket, product_name ORDER BY min(day)) AS valid_to,
    price::DOUBLE AS unit_price, count(*) AS days_seen
FROM runs
GROUP BY supermarket, product_name, price, run
