SELECT supermarket, coalesce(answered, 'Otros') AS category,
    sum(total_price)::DOUBLE AS total_spent, count(product_name) AS num_items
FROM uploads JOIN reading_lines USING (upload_id) LEFT JOIN last_answers USING (product_name)
WHERE admitted
GROUP BY 1, 2
