SELECT msg_offset, sent_at::DATE AS sent_day, sha256(value) AS value_sha256, supermarket,
    total_number AS total, len(items)::INTEGER AS line_count
FROM messages
