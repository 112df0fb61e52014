SELECT sha256(content) AS sha256, count(*) AS uploads, count(DISTINCT user_id) AS users,
    min(upload_id) AS first_upload_id, count(document) AS readings,
    CASE WHEN count(document) >= 2 THEN
        count(DISTINCT (supermarket, date, time, total, len(items)))
            FILTER (document IS NOT NULL) = 1
    END AS agree
FROM uploads LEFT JOIN readings USING (upload_id)
WHERE octet_length(content) > 0
GROUP BY content
HAVING count(*) >= 2
