WITH line_sums AS (
    SELECT msg_offset, sum(total_price) AS of_lines FROM message_lines GROUP BY ALL
), tax_sums AS (
    SELECT msg_offset, sum(try_cast(tax.amount AS DECIMAL(18, 4))) AS of_taxes
    FROM (SELECT msg_offset, unnest(taxes) AS tax FROM messages)
    WHERE regexp_full_match(tax.amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    GROUP BY ALL
)
SELECT msg_offset, subtotal_number AS subtotal, total_number AS total,
    of_lines::DOUBLE AS line_sum, of_taxes::DOUBLE AS tax_sum,
    list_bool_or([
        abs(of_lines - messages.total) <= 0.02, abs(of_lines - messages.subtotal) <= 0.02
    ]) AS lines_match,
    abs(messages.subtotal + of_taxes - messages.total) <= 0.02 AS taxes_match
FROM messages LEFT JOIN line_sums USING (msg_offset) LEFT JOIN tax_sums USING (msg_offset)
WHERE document IS NOT NULL
