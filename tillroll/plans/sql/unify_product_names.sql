WITH RECURSIVE names AS (
    SELECT product_name, count(*) AS lines,
        regexp_replace(strip_accents(lower(product_name)), '[^a-z0-9]', '', 'g') AS match_key,
        regexp_replace(match_key, '[a-z]', '', 'g') AS digits
    FROM silver_lines
    WHERE product_name IS NOT NULL
    GROUP BY product_name
), links AS MATERIALIZED (
    SELECT a.product_name AS one, b.product_name AS other
    FROM (SELECT *, len(match_key) + unnest([-1, 0, 1]) AS near_length FROM names) AS a
    JOIN names AS b ON a.digits = b.digits AND near_length = len(b.match_key)
    WHERE (a.match_key = b.match_key AND a.match_key <> '')
        OR (least(len(a.match_key), near_length) >= 8 AND levenshtein(a.match_key, b.match_key) = 1)
), reach AS (
    SELECT product_name, product_name AS member FROM names
    UNION
    SELECT product_name, other FROM reach JOIN links ON one = member
), grouped AS (
    SELECT reach.product_name, first(member ORDER BY lines DESC, member) AS canonical,
        count(*) AS spellings
    FROM reach JOIN names ON names.product_name = member
    GROUP BY ALL
), usual AS (
    SELECT canonical, category
    FROM silver_lines JOIN grouped USING (product_name)
    WHERE category IS NOT NULL
    GROUP BY canonical, category
    QUALIFY row_number() OVER (PARTITION BY canonical ORDER BY count(*) DESC, category) = 1
)
SELECT product_name, lines, canonical, spellings, category
FROM names JOIN grouped USING (product_name) LEFT JOIN usual USING (canonical)
