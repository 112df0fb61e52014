SELECT supermarket, row_number() OVER (ORDER BY supermarket)::INTEGER AS position,
    count(*) AS tickets, coalesce(sum(total), 0)::DOUBLE AS total_spent,
    coalesce(sum(total) FILTER (currency IS NULL OR currency NOT IN ('EUR', '€')), 0)::DOUBLE
        AS other_currency_spent
FROM silver
WHERE supermarket IS NOT NULL
GROUP BY supermarket
