SELECT supermarket, category, count(*) AS lines,
    count(*) FILTER (discount <> 0) AS discounted_lines, sum(total_price)::DOUBLE AS total_spent,
    coalesce(sum(abs(discount)), 0)::DOUBLE AS total_saved,
    total_saved / sum(total_price + coalesce(abs(discount), 0)) AS saving_rate
FROM silver_lines
WHERE total_price > 0
GROUP BY supermarket, category
