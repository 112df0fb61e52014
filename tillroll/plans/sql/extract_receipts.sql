SELECT upload_id, document IS NOT NULL AS extracted, failure, supermarket, date, time, location,
    subtotal_number AS subtotal, total_number AS total, payment_method, currency,
    len(items)::INTEGER AS line_count, len(taxes)::INTEGER AS tax_count
FROM uploads LEFT JOIN replies USING (upload_id) LEFT JOIN readings USING (upload_id)
WHERE admitted
