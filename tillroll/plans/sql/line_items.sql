SELECT msg_offset, line_no, supermarket, day AS ticket_date, product_name, category,
    quantity_number AS quantity, unit_price_number AS unit_price,
    total_price_number AS total_price, discount_number AS discount,
    original_price_number AS original_price
FROM message_lines
