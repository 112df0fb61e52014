WITH parts AS (
    SELECT msg_offset, day, total_number,
        regexp_extract(trim(date, ' '), '(?s)^(\d{4}-\d\d?-\d\d?)([ T].*)?$', 1) AS year_first,
        regexp_extract(
            trim(date, ' '), '^(\d\d?)([-/.])(\d\d?)([-/.])(\d\d|\d{4})$',
            ['d', 'mark', 'm', 'second_mark', 'y']
        ) AS day_first,
        replace(regexp_replace(total_text, '[ €]', '', 'g'), 'EUR', '') AS bare
    FROM messages
), rewritten AS (
    SELECT *,
        CASE WHEN year_first <> '' THEN year_first
            WHEN day_first.mark = day_first.second_mark
            THEN lpad(day_first.y, 4, '20') || '-' || day_first.m || '-' || day_first.d
        END AS plain_date,
        CASE WHEN contains(bare, ',') THEN replace(replace(bare, '.', ''), ',', '.')
            ELSE bare END AS plain_total
    FROM parts
)
SELECT msg_offset,
    CASE WHEN plain_date NOT LIKE '0000%' THEN try_cast(plain_date AS DATE) END AS ticket_date,
    CASE WHEN regexp_full_match(plain_total, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN try_cast(plain_total AS DOUBLE) END AS total,
    ticket_date IS NOT NULL AND day IS NULL AS date_repaired,
    total IS NOT NULL AND total_number IS NULL AS total_repaired
FROM rewritten
