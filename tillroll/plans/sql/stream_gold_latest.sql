SELECT supermarket, category,
    sum(total_price)::DOUBLE AS total_spent, count(product_name) AS num_items
FROM message_lines JOIN ticket_messages USING (msg_offset)
WHERE sent_at >= (SELECT date_trunc('month', max(sent_at)) FROM ticket_messages)
GROUP BY ALL
