WITH pauses AS (
    SELECT *, coalesce(uploaded_at > lag(uploaded_at) OVER timeline + INTERVAL 30 MINUTE, true)
        AS opens
    FROM receipt_uploads
    WHERE user_id IS NOT NULL
    WINDOW timeline AS (PARTITION BY user_id ORDER BY uploaded_at)
), numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY user_id ORDER BY uploaded_at) AS sitting
    FROM pauses
)
SELECT user_id, min(uploaded_at) AS first_at, max(uploaded_at) AS last_at, count(*) AS uploads,
    count(DISTINCT content) AS distinct_files,
    coalesce(sum(octet_length(content)), 0)::BIGINT AS total_bytes
FROM numbered
GROUP BY user_id, sitting
