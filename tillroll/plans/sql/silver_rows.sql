-- Merging an object into an empty one drops its null fields.
SELECT msg_offset, supermarket, date, time, location,
    to_json([json_merge_patch('{}', to_json(line)) FOR line IN items])::VARCHAR AS items,
    subtotal_number AS subtotal,
    to_json([json_merge_patch('{}', to_json(tax)) FOR tax IN taxes])::VARCHAR AS taxes,
    total_number AS total, payment_method, currency
FROM messages
