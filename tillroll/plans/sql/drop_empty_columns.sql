WITH filled AS (
    SELECT CASE grouping(supermarket) WHEN 1 THEN 'all' ELSE 'supermarket' END AS scope,
        supermarket, count(*) AS tickets,
        ['supermarket', 'date', 'time', 'location', 'items', 'subtotal', 'taxes', 'total',
            'payment_method', 'currency'] AS names,
        [count(supermarket), count(date), count(time), count(location), count(items),
            count(subtotal), count(taxes), count(total), count(payment_method), count(currency)]
            AS counts
    FROM silver_tickets
    GROUP BY ROLLUP (supermarket)
)
SELECT scope, supermarket, tickets,
    coalesce(array_to_string(list_where(names, [n > 0 FOR n IN counts]), ','), '') AS kept,
    coalesce(array_to_string(list_where(names, [n = 0 FOR n IN counts]), ','), '') AS dropped
FROM filled
