WITH products AS (
    SELECT product_name, count(*) AS num_items, count(DISTINCT id) AS tickets,
        sum(total_price) AS spent
    FROM silver_lines
    WHERE product_name IS NOT NULL
    GROUP BY ALL
)
SELECT product_name, row_number() OVER by_spend AS position, num_items, tickets,
    spent::DOUBLE AS total_spent,
    (sum(spent) OVER by_spend)::DOUBLE / nullif(sum(spent) OVER (), 0) AS cumulative_share
FROM products
WINDOW by_spend AS (ORDER BY spent DESC NULLS LAST, product_name)
