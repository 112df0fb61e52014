WITH of_tickets AS (
    SELECT supermarket, count(*) AS tickets, sum(total)::DOUBLE AS ticket_total
    FROM messages
    GROUP BY ALL
), of_lines AS (
    SELECT supermarket AS shop, count(DISTINCT [category]) AS gold_rows,
        count(product_name) AS num_items, sum(total_price)::DOUBLE AS line_spent
    FROM message_lines
    GROUP BY ALL
)
SELECT of_tickets.*, coalesce(gold_rows, 0) AS gold_rows, coalesce(num_items, 0) AS num_items,
    line_spent
FROM of_tickets LEFT JOIN of_lines ON supermarket IS NOT DISTINCT FROM shop
