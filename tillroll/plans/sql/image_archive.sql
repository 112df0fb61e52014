SELECT upload_id, sha256(content) AS image_id, filename,
    octet_length(content) AS size_bytes, sha256(content) AS sha256,
    coalesce(array_to_string(list_sort(list_distinct(list_concat(
        json_keys(try_cast(meta AS JSON)), [CASE WHEN user_id IS NOT NULL THEN 'user_id' END]
    ))), ','), '') AS metadata_keys
FROM receipt_uploads
WHERE content IS NOT NULL
