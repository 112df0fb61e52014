WITH enriched AS (
    SELECT msg_offset,
        list({
            'name': line.name, 'quantity': line.quantity, 'unit_price': line.unit_price,
            'total_price': line.total_price, 'discount': line.discount,
            'original_price': line.original_price, 'category': coalesce(answered, 'Otros')
        } ORDER BY line_no) AS lines
    FROM (
        SELECT msg_offset, unnest(items) AS line, generate_subscripts(items, 1) AS line_no
        FROM messages
    )
    LEFT JOIN last_answers ON product_name = line.name
    GROUP BY ALL
)
SELECT msg_offset, coalesce(lines, []) AS items
FROM messages LEFT JOIN enriched USING (msg_offset)
WHERE len(json_keys(document)) > 0
