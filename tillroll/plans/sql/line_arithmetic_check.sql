SELECT msg_offset, line_no, product_name, expected::DOUBLE AS expected_price,
    total_price::DOUBLE AS total_price
FROM (SELECT *, quantity * unit_price AS expected FROM message_lines) AS line
WHERE abs(line.total_price - expected) > 0.01
    AND abs(line.total_price - (expected - coalesce(abs(discount), 0))) > 0.01
