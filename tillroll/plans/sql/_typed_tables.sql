-- Typed forms of the raw tables, shared by all queries in this folder.
WITH
valid_categories AS (
    SELECT unnest([
        'Comida', 'Bebida', 'Lácteos', 'Carne', 'Pescado', 'Fruta', 'Verdura', 'Panadería',
        'Congelados', 'Limpieza', 'Higiene', 'Mascotas', 'Bebé', 'Otros'
    ]) AS label
),
uploads AS (
    SELECT *,
        lower(regexp_extract(filename, '\.([A-Za-z0-9]+)$', 1)) AS extension,
        extension IN ('jpg', 'jpeg', 'png', 'heic') AS has_image_name,
        CASE
            WHEN content[1:3] = unhex('FFD8FF') THEN 'JPEG'
            WHEN content[1:8] = unhex('89504E470D0A1A0A') THEN 'PNG'
            WHEN content[5:12] IN ('ftypheic', 'ftypheix', 'ftypmif1') THEN 'HEIC'
            WHEN content[1:4] = 'RIFF' AND content[9:12] = 'WEBP' THEN 'WEBP'
        END AS format,
        has_image_name AND format IS NOT NULL AS admitted
    FROM receipt_uploads
),
replies AS (
    SELECT *,
        regexp_extract(reply, '(?s)\{.*\}') AS candidate,
        CASE
            WHEN reply IS NULL THEN 'no_reply'
            WHEN candidate = '' THEN 'no_braces'
            -- DuckDB's parser lets trailing commas, NaN and infinities pass.
            WHEN NOT json_valid(candidate) OR regexp_matches(
                regexp_replace(candidate, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
            ) THEN 'invalid'
            WHEN len(json_keys(candidate)) = 0 THEN 'empty'
            ELSE 'ok'
        END AS outcome
    FROM (SELECT DISTINCT * FROM extractor_replies)
),
calls AS (
    SELECT DISTINCT category_replies.*, label AS vote, coalesce(label, 'Otros') AS answered
    FROM category_replies LEFT JOIN valid_categories
        ON label = regexp_replace(reply, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
),
last_answers AS (
    SELECT product_name, arg_max(answered, call_id) AS answered FROM calls GROUP BY ALL
),
reviews AS (
    SELECT product_name, arg_max(category, label_id) AS reviewed
    FROM product_labels JOIN valid_categories ON label = category
    GROUP BY ALL
),
rules AS (
    SELECT rule_id, lower(keyword) AS keyword, coalesce(label, 'Otros') AS ruled,
        row_number() OVER (ORDER BY priority NULLS LAST, rule_id) AS precedence
    FROM category_rules LEFT JOIN valid_categories
        ON label = regexp_replace(category, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
    WHERE keyword <> ''
),
stored AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM silver_tickets),

-- Messages, replies and stored tickets all become ticket JSON, and are then read the same way.
ticket_texts AS NOT MATERIALIZED (
    SELECT 'message' AS stage, msg_offset AS id, try(decode(value)) AS body FROM ticket_messages
    UNION ALL
    SELECT 'reply', upload_id, candidate FROM replies WHERE outcome = 'ok'
    UNION ALL
    SELECT 'silver', id, json_object(
        'supermarket', supermarket, 'date', date, 'time', time, 'location', location,
        'items', try_cast(items AS JSON), 'subtotal', subtotal::VARCHAR,
        'taxes', try_cast(taxes AS JSON), 'total', total::VARCHAR,
        'payment_method', payment_method, 'currency', currency
    )::VARCHAR
    FROM stored
),
ticket_fields AS NOT MATERIALIZED (
    SELECT stage, id, document,
        unnest(from_json(document, '{
            "supermarket": "VARCHAR", "date": "VARCHAR", "time": "VARCHAR", "location": "VARCHAR",
            "subtotal": "VARCHAR", "total": "VARCHAR",
            "payment_method": "VARCHAR", "currency": "VARCHAR"
        }')),
        CASE WHEN list_has_all(['OBJECT', 'NULL'], json_type(document, '$.items[*]')) THEN
            from_json(document -> 'items', '[{
                "name": "VARCHAR", "quantity": "VARCHAR", "unit_price": "VARCHAR",
                "total_price": "VARCHAR", "discount": "VARCHAR", "original_price": "VARCHAR",
                "category": "VARCHAR"
            }]')
        END AS items,
        CASE WHEN list_has_all(['OBJECT', 'NULL'], json_type(document, '$.taxes[*]')) THEN
            from_json(document -> 'taxes', '[{"name": "VARCHAR", "amount": "VARCHAR"}]')
        END AS taxes
    FROM (
        SELECT *,
            CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body::JSON END AS document
        FROM ticket_texts
    )
),
all_tickets AS NOT MATERIALIZED (
    SELECT * EXCLUDE (subtotal, total),
        total AS total_text,
        CASE WHEN regexp_full_match(
            COLUMNS('^(subtotal|total)$'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'
        ) THEN try_cast(COLUMNS('^(subtotal|total)$') AS DOUBLE) END AS '\1_number',
        CASE WHEN regexp_full_match(
            COLUMNS('^(subtotal|total)$'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'
        ) THEN try_cast(COLUMNS('^(subtotal|total)$') AS DECIMAL(18, 4))::DECIMAL(19, 4)
        END AS '\1',
        CASE WHEN regexp_full_match(date, '\d{4}-\d\d?-\d\d?') AND date NOT LIKE '0000%'
            THEN try_cast(date AS DATE) END AS day,
        left(day::VARCHAR, 7) AS month
    FROM ticket_fields
),
all_lines AS NOT MATERIALIZED (
    SELECT stage, id, supermarket, day, month, line_no, name AS product_name, category,
        CASE WHEN regexp_full_match(
            COLUMNS('(quantity|.*_price|discount)'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'
        ) THEN try_cast(COLUMNS('(quantity|.*_price|discount)') AS DOUBLE) END AS '\1_number',
        CASE WHEN regexp_full_match(
            COLUMNS('(quantity|.*_price|discount)'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'
        ) THEN try_cast(COLUMNS('(quantity|.*_price|discount)') AS DECIMAL(18, 4))::DECIMAL(19, 4)
        END AS '\1'
    FROM (
        SELECT stage, id, supermarket, day, month,
            generate_subscripts(items, 1)::INTEGER AS line_no, unnest(items, recursive := true)
        FROM all_tickets
    )
),

silver AS (FROM all_tickets WHERE stage = 'silver'),
silver_lines AS (FROM all_lines WHERE stage = 'silver'),
messages AS (FROM ticket_messages JOIN all_tickets ON id = msg_offset WHERE stage = 'message'),
message_lines AS (SELECT id AS msg_offset, * FROM all_lines WHERE stage = 'message'),
readings AS (SELECT id AS upload_id, * FROM all_tickets WHERE stage = 'reply'),
reading_lines AS (SELECT id AS upload_id, * FROM all_lines WHERE stage = 'reply'),
shop_prices AS NOT MATERIALIZED (
    FROM all_lines
    WHERE product_name IS NOT NULL AND supermarket IS NOT NULL AND day IS NOT NULL
        AND unit_price > 0
),

-- By date and id, each receipt takes the earliest fitting movement that is still free.
reconciled AS NOT MATERIALIZED (
    WITH RECURSIVE bought AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY user_id, amount ORDER BY day, upload_id) AS turn
        FROM (
            SELECT upload_id, user_id, day, total AS amount
            FROM uploads JOIN readings USING (upload_id)
            WHERE user_id IS NOT NULL
            QUALIFY content IS NULL
                OR upload_id = min(upload_id) OVER (PARTITION BY user_id, content)
        )
    ), booked AS MATERIALIZED (
        SELECT DISTINCT movement_id, user_id, booked_on,
            try_cast(amount::VARCHAR AS DECIMAL(18, 4))::DECIMAL(19, 4) AS amount
        FROM bank_movements
    ), options AS MATERIALIZED (
        SELECT r.user_id, r.amount, turn, upload_id,
            list(movement_id ORDER BY booked_on, movement_id) AS fitting
        FROM bought r LEFT JOIN booked m
            ON r.user_id = m.user_id AND r.amount = m.amount AND booked_on - day BETWEEN 0 AND 3
        GROUP BY ALL
    ), turns AS (
        SELECT user_id, amount, turn, upload_id, [fitting[1]] AS taken FROM options WHERE turn = 1
        UNION ALL
        SELECT o.user_id, o.amount, o.turn, o.upload_id,
            list_append(taken, [one FOR one IN fitting IF NOT list_contains(taken, one)][1])
        FROM turns t JOIN options o
            ON o.user_id = t.user_id AND o.amount = t.amount AND o.turn = t.turn + 1
    )
    SELECT coalesce(r.user_id, m.user_id) AS user_id,
        CASE WHEN movement_id IS NULL THEN 'receipt_only'
            WHEN r.upload_id IS NULL THEN 'movement_only' ELSE 'matched' END AS status,
        r.upload_id, movement_id, coalesce(r.amount, m.amount)::DOUBLE AS amount,
        day AS bought_on, booked_on
    FROM bought r
        LEFT JOIN turns t ON t.upload_id = r.upload_id
        FULL JOIN booked m ON movement_id = taken[-1]
)
