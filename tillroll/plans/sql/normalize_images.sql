SELECT upload_id, format,
    CASE WHEN format IN ('JPEG', 'PNG') THEN 'keep' WHEN format IS NULL THEN 'reject'
        ELSE 'convert' END AS action,
    CASE action WHEN 'keep' THEN format WHEN 'convert' THEN 'JPEG' END AS target_format,
    CASE action WHEN 'keep' THEN sha256(content) END AS kept_sha256
FROM uploads
