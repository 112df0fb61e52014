WITH RECURSIVE names AS (
    SELECT supermarket, count(*) AS tickets, sum(total) AS spent,
        regexp_replace(
            strip_accents(regexp_replace(lower(supermarket), ' s\.[al]\.$', '')),
            '[^a-z0-9]', '', 'g'
        ) AS match_key
    FROM silver
    WHERE supermarket IS NOT NULL
    GROUP BY supermarket
), links AS MATERIALIZED (
    SELECT a.supermarket AS one, b.supermarket AS other
    FROM names AS a, names AS b
    WHERE (a.match_key = b.match_key AND a.match_key <> '')
        OR (least(len(a.match_key), len(b.match_key)) >= 8
            AND abs(len(a.match_key) - len(b.match_key)) <= 1
            AND levenshtein(a.match_key, b.match_key) = 1)
), reach AS (
    SELECT supermarket AS start, supermarket AS member FROM names
    UNION
    SELECT start, other FROM reach JOIN links ON one = member
)
SELECT own.supermarket, own.tickets,
    first(peer.supermarket ORDER BY peer.tickets DESC, peer.supermarket) AS canonical,
    count(*) AS spellings, coalesce(sum(peer.spent), 0)::DOUBLE AS group_spent
FROM names AS own
JOIN reach ON start = own.supermarket
JOIN names AS peer ON peer.supermarket = member
GROUP BY ALL
