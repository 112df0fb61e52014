WITH traced AS (
    SELECT upload_id, admitted, min(upload_id) OVER (PARTITION BY admitted, content) AS first_id
    FROM uploads
)
SELECT upload_id,
    CASE WHEN NOT admitted THEN 'rejected' WHEN first_id < upload_id THEN 'duplicate'
        WHEN document IS NOT NULL THEN 'extracted' ELSE 'failed' END AS status,
    CASE status WHEN 'duplicate' THEN first_id END AS duplicate_of,
    CASE status WHEN 'extracted' THEN total_number END AS total
FROM traced LEFT JOIN readings USING (upload_id)
