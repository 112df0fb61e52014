SELECT product_name, month, count(*) AS supermarkets,
    first(supermarket ORDER BY price, supermarket) AS cheapest,
    min(price)::DOUBLE AS lowest_price, max(price)::DOUBLE AS highest_price
FROM (
    SELECT product_name, month, supermarket, quantile_disc(unit_price, 0.5) AS price
    FROM shop_prices
    WHERE stage = 'silver'
    GROUP BY ALL
)
GROUP BY ALL
HAVING count(*) >= 2
