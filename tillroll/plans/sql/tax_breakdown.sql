WITH printed AS (
    SELECT day, supermarket, tax.name,
        CASE WHEN regexp_full_match(tax.amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(tax.amount AS DECIMAL(18, 4)) END AS amount
    FROM (SELECT day, supermarket, unnest(taxes) AS tax FROM silver)
    WHERE tax IS NOT NULL
)
SELECT left(day::VARCHAR, 4) || '-Q' || quarter(day) AS quarter, supermarket,
    regexp_replace(upper(name), '[. ]', '', 'g') AS tax_name, count(*) AS entries,
    count(*) - count(amount) AS unreadable, sum(amount)::DOUBLE AS tax_paid
FROM printed
GROUP BY ALL
