WITH products AS (
    SELECT product_name, quantile_disc(unit_price, 0.5) AS price,
        regexp_extract_all(lower(product_name), '[^\t-\r\x{85}\pZ]+') AS words
    FROM silver_lines
    WHERE unit_price > 0
    GROUP BY product_name
    HAVING count(*) >= 3
)
SELECT own.product_name, own.price::DOUBLE AS price, other.product_name AS alternative,
    other.price::DOUBLE AS alternative_price,
    list_unique(list_intersect(own.words, other.words)) / list_unique(own.words || other.words)
        AS similarity
FROM products AS own
JOIN products AS other ON own.words[1] = other.words[1] AND other.price < own.price
WHERE similarity >= 0.5 AND similarity < 1
QUALIFY row_number() OVER (
    PARTITION BY own.product_name ORDER BY similarity DESC, other.price, other.product_name
) = 1
