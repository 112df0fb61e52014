SELECT supermarket, product_name, unit_price::DOUBLE AS unit_price, day AS price_date, msg_offset,
    count(*) OVER pair AS observations
FROM shop_prices JOIN ticket_messages ON msg_offset = id
WHERE stage = 'message' AND day <= sent_at::DATE
WINDOW pair AS (PARTITION BY supermarket, product_name)
QUALIFY row_number() OVER (pair ORDER BY day DESC, msg_offset DESC, line_no DESC) = 1
