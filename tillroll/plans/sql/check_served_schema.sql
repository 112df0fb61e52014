-- A field has a list of values on each ticket: one for a column, one per element otherwise.
WITH required AS (
    SELECT unnest([
        'supermarket', 'date', 'time', 'location', 'items', 'subtotal', 'taxes', 'total',
        'payment_method', 'currency', 'items.name', 'items.quantity', 'items.unit_price',
        'items.total_price', 'items.category', 'taxes.name', 'taxes.amount'
    ]) AS field
), served AS (
    SELECT to_json(ticket) AS ticket
    FROM (
        SELECT stored.* REPLACE (silver.items AS items, silver.taxes AS taxes)
        FROM stored JOIN silver USING (id)
    ) AS ticket
), found AS (
    SELECT field, ticket,
        CASE WHEN ticket IS NULL THEN [] WHEN contains(field, '.') THEN [
            (entry ->> split_part(field, '.', 2))
            FOR entry IN from_json(ticket -> split_part(field, '.', 1), '["JSON"]')
        ] ELSE [ticket ->> field] END AS texts
    FROM required LEFT JOIN served ON true
)
SELECT field, count(*) FILTER (list_count(texts) < len(texts)) AS null_tickets,
    count(*) FILTER (list_contains(texts, 'null')) AS placeholder_tickets,
    null_tickets / nullif(count(ticket), 0) AS null_share
FROM found
GROUP BY field
