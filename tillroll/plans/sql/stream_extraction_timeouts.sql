SELECT uploads.upload_id,
    CASE WHEN replied_at IS NULL THEN 'timeout' WHEN reply IS NULL THEN 'failed'
        ELSE 'answered' END AS status,
    (epoch_us(replied_at) - epoch_us(uploaded_at)) // 1000 AS wait_ms
FROM uploads LEFT JOIN replies
    ON uploads.upload_id = replies.upload_id
    AND replied_at BETWEEN uploaded_at AND uploaded_at + INTERVAL 300 SECOND
WHERE admitted
