SELECT reviewed, answered, count(*) AS calls, count(DISTINCT product_name) AS products,
    count(*) / sum(count(*)) OVER (PARTITION BY reviewed) AS share
FROM calls JOIN reviews USING (product_name)
GROUP BY reviewed, answered
