SELECT isodow(day)::INTEGER AS weekday,
    CASE WHEN regexp_full_match(time, '(\d|[01]\d|2[0-3])(:[0-5]\d){1,2}')
        THEN split_part(time, ':', 1)::INTEGER END AS hour,
    count(*) AS tickets, sum(total)::DOUBLE / count(total) AS mean_total
FROM silver
WHERE day IS NOT NULL
GROUP BY ALL
