WITH stages AS (
    SELECT uploaded_at::DATE AS day, count(*) AS uploads,
        count(*) FILTER (admitted) AS admitted,
        count(reply) FILTER (admitted) AS answered,
        count(*) FILTER (admitted AND outcome = 'ok') AS published,
        quantile_disc(epoch_us(replied_at) - epoch_us(uploaded_at), 0.5)
            FILTER (admitted AND reply IS NOT NULL) / 1e6 AS median_wait_seconds
    FROM uploads LEFT JOIN replies USING (upload_id)
    GROUP BY 1
), names AS (
    SELECT uploaded_at::DATE AS day,
        count(product_name) AS named_lines, count(DISTINCT product_name) AS distinct_names
    FROM uploads JOIN reading_lines USING (upload_id)
    WHERE admitted
    GROUP BY 1
)
SELECT day, uploads, admitted, answered, published, coalesce(named_lines, 0) AS named_lines,
    coalesce(distinct_names, 0) AS distinct_names, median_wait_seconds
FROM stages LEFT JOIN names USING (day)
