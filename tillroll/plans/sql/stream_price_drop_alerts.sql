WITH quotes AS (
    SELECT msg_offset, product_name, supermarket, min(unit_price) AS quote,
        lag(quote) OVER (PARTITION BY supermarket, product_name ORDER BY msg_offset) AS previous
    FROM message_lines
    WHERE supermarket IS NOT NULL AND product_name IS NOT NULL AND unit_price > 0
    GROUP BY msg_offset, product_name, supermarket
)
SELECT msg_offset, product_name, supermarket, previous::DOUBLE AS previous_price,
    quote::DOUBLE AS price
FROM quotes
WHERE quote <= 0.9 * previous
