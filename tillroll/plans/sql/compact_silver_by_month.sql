SELECT month, count(*) AS tickets, coalesce(sum(len(items)), 0)::BIGINT AS lines,
    count(DISTINCT supermarket) AS supermarkets, sum(total)::DOUBLE AS total_spent
FROM silver
GROUP BY ALL
