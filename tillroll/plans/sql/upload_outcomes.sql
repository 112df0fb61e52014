WITH outcomes AS (
    SELECT try_cast(meta AS JSON) ->> 'channel' AS channel, format,
        CASE
            WHEN NOT has_image_name THEN 'bad_extension'
            WHEN format IS NULL THEN 'bad_image'
            WHEN reply IS NULL THEN 'no_reply'
            WHEN outcome <> 'ok' THEN 'bad_reply'
            ELSE 'published'
        END AS status
    FROM uploads LEFT JOIN replies USING (upload_id)
)
SELECT channel, format, status, count(*) AS uploads,
    count(*) / sum(count(*)) OVER (PARTITION BY channel, format) AS share
FROM outcomes
GROUP BY channel, format, status
