WITH usual AS (
    SELECT product_name, quantile_disc(unit_price, 0.5) AS price, count(*) AS observations
    FROM all_lines
    WHERE stage <> 'reply' AND unit_price > 0
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT msg_offset, line_no, product_name, unit_price::DOUBLE AS unit_price,
    price::DOUBLE AS usual_price, observations,
    CASE WHEN line.unit_price > price THEN 'high' ELSE 'low' END AS direction
FROM message_lines AS line JOIN usual USING (product_name)
WHERE line.unit_price > 0 AND (line.unit_price >= 5 * price OR 5 * line.unit_price <= price)
