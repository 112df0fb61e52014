WITH winners AS (
    FROM messages
    WHERE COLUMNS('^(supermarket|date|time|location)$') NOT IN ('', 'null')
    QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY supermarket, date, time, location)
), known AS (
    SELECT DISTINCT supermarket, date, time, location, 'updated' AS origin FROM silver_tickets
)
SELECT supermarket, date, time, location, coalesce(origin, 'inserted') AS origin, msg_offset,
    total_number AS total, len(items)::INTEGER AS line_count
FROM winners LEFT JOIN known USING (supermarket, date, time, location)
UNION ALL
SELECT supermarket, date, time, location, 'kept', NULL, stored_total, len(items)::INTEGER
FROM silver
JOIN (SELECT id, total AS stored_total FROM stored) USING (id)
ANTI JOIN winners USING (supermarket, date, time, location)
