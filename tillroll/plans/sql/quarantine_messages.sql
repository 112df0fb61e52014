SELECT msg_offset, reasons = '' AS accepted, reasons
FROM (
    SELECT msg_offset, CASE WHEN document IS NULL THEN 'unparsable' ELSE concat_ws(
        ',',
        CASE WHEN regexp_full_match(
            coalesce(supermarket, ''), '[\t-\r\x{85}\pZ]*(null)?[\t-\r\x{85}\pZ]*'
        ) THEN 'no_supermarket' END,
        CASE WHEN day IS NULL THEN 'bad_date' END,
        CASE WHEN coalesce(len(items), 0) = 0 THEN 'no_lines' END,
        CASE WHEN total_number IS NULL THEN 'bad_total' END
    ) END AS reasons
    FROM messages
)
