SELECT supermarket, sum(copies)::BIGINT AS tickets_before, count(*) AS tickets_after,
    max(copies) AS max_copies, coalesce(sum(spent), 0)::DOUBLE AS spent_before,
    coalesce(sum(amount), 0)::DOUBLE AS spent_after
FROM (
    SELECT stored.* EXCLUDE (id), count(*) AS copies,
        sum(silver.total) AS spent, min(silver.total) AS amount
    FROM stored JOIN silver USING (id)
    GROUP BY ALL
)
GROUP BY ALL
