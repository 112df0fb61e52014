SELECT upload_id, extension, octet_length(content) AS size_bytes, format,
    has_image_name AND format IS NOT DISTINCT FROM upper(replace(extension, 'jpg', 'jpeg'))
        AS name_matches
FROM uploads
