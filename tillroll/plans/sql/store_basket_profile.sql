SELECT supermarket, location, count(*) AS tickets, avg(len(items)) AS mean_lines,
    sum(total)::DOUBLE / count(total) AS mean_total,
    (median(total::DECIMAL(20, 5)))::DOUBLE AS median_total,
    coalesce(sum(total), 0)::DOUBLE / nullif(sum(sum(total)) OVER (PARTITION BY supermarket), 0)
        AS chain_share
FROM silver
WHERE supermarket IS NOT NULL
GROUP BY supermarket, location
