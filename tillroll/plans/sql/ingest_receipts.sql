WITH categorised AS (
    SELECT upload_id, string_agg(coalesce(answered, 'Otros'), '|' ORDER BY line_no) AS categories
    FROM reading_lines LEFT JOIN last_answers USING (product_name)
    GROUP BY ALL
)
SELECT upload_id,
    CASE
        WHEN NOT has_image_name THEN 'bad_extension'
        WHEN format IS NULL THEN 'bad_image'
        WHEN reply IS NULL THEN 'no_reply'
        WHEN outcome <> 'ok' THEN 'bad_reply'
        ELSE 'published'
    END AS status,
    CASE WHEN status = 'published' THEN supermarket END AS supermarket,
    CASE WHEN status = 'published' THEN total_number END AS total,
    CASE WHEN status = 'published' THEN coalesce(categories, '') END AS categories
FROM uploads
LEFT JOIN replies USING (upload_id)
LEFT JOIN readings USING (upload_id)
LEFT JOIN categorised USING (upload_id)
