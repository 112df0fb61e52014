WITH traced AS (
    SELECT *,
        CASE WHEN admitted THEN min(upload_id) OVER (PARTITION BY admitted, content) END AS read_as
    FROM uploads
    WHERE content IS NOT NULL
)
SELECT traced.upload_id, filename, octet_length(content) AS size_bytes, sha256(content) AS sha256,
    read_as, sha256(reply) AS reply_sha256
FROM traced LEFT JOIN replies ON replies.upload_id = read_as
