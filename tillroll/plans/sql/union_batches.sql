SELECT msg_offset, sent_at, supermarket, date, time, location, subtotal_number AS subtotal,
    total_number AS total, payment_method, currency, len(items)::INTEGER AS line_count
FROM messages
UNION ALL BY NAME
SELECT stored.* EXCLUDE (id, items, taxes), len(silver.items)::INTEGER AS line_count
FROM stored JOIN silver USING (id)
