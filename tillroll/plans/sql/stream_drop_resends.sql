SELECT msg_offset, sent_at, supermarket, total_number AS total
FROM messages
WHERE octet_length(value) > 0
QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY value)
