SELECT msg_offset, supermarket, date, time, location, items, subtotal_number AS subtotal, taxes,
    total_number AS total, payment_method, currency
FROM messages
