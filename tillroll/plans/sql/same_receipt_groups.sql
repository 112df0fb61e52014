WITH RECURSIVE traits AS (
    SELECT msg_offset, day, total,
        nullif(nullif(COLUMNS('^(supermarket|time|location)$'), ''), 'null') AS '\1'
    FROM messages
), links AS MATERIALIZED (
    SELECT a.msg_offset AS one, b.msg_offset AS other
    FROM traits AS a JOIN traits AS b USING (day)
    WHERE len([1 FOR agrees IN [
        a.supermarket = b.supermarket, a.time = b.time, a.location = b.location, a.total = b.total
    ] IF agrees]) >= 3
), reach AS (
    SELECT msg_offset, msg_offset AS member FROM traits
    UNION
    SELECT msg_offset, other FROM reach JOIN links ON one = member
)
SELECT msg_offset, min(member) AS receipt_offset, count(*) AS readings,
    msg_offset = max(member) AS is_latest
FROM reach
GROUP BY msg_offset
