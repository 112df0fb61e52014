WITH objects AS (
    SELECT msg_offset, 'ticket' AS level, document AS body FROM messages
    UNION ALL
    SELECT msg_offset, 'item', unnest(json_extract(document, '$.items[*]')) FROM messages
    UNION ALL
    SELECT msg_offset, 'tax', unnest(json_extract(document, '$.taxes[*]')) FROM messages
), members AS (
    SELECT msg_offset, level, unnest(json_keys(body)) AS field,
        unnest(json_type(body, '$.*')) AS kind
    FROM objects
    WHERE json_type(body) = 'OBJECT'
)
SELECT level, field,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN 'number' ELSE lower(kind) END AS json_type,
    count(*) AS occurrences, count(DISTINCT msg_offset) AS messages,
    min(msg_offset) AS first_offset,
    CASE level
        WHEN 'ticket' THEN field IN ('supermarket', 'date', 'time', 'location', 'items',
            'subtotal', 'taxes', 'total', 'payment_method', 'currency')
        WHEN 'item' THEN field IN ('name', 'quantity', 'unit_price', 'total_price', 'discount',
            'original_price', 'category')
        ELSE field IN ('name', 'amount')
    END AS known
FROM members
GROUP BY 1, 2, 3
