"""DuckDB SQL reference implementations of the corpus queries that have an exact expected result.

These use brute-force comparisons, so they are only suitable for samples with unique ids.
"""

SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM worded
), shingles AS MATERIALIZED (
    SELECT DISTINCT
        doc_id, concat_ws(' ', word, lead(word, 1) OVER along, lead(word, 2) OVER along) AS shingle
    FROM placed
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 0)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n_common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT shared.doc_id, other
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * n_common >= 90 * (a.n_shingles + b.n_shingles - n_common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT
    doc_id,
    n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""

# Each byte is two hex digits. Windows come from short chunks because substr scans from the start.
REPEATED_PASSAGES_SQL = """
WITH texts AS MATERIALIZED (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, coalesce(strlen(text), 0) AS n_bytes
    FROM documents
), chunks AS MATERIALIZED (
    SELECT doc_id, origin, substr(digits, 2 * origin + 1, 2 * (100 + 199)) AS digits
    FROM (SELECT doc_id, digits, unnest(range(0, n_bytes - 199, 100)) AS origin FROM texts)
), repeated AS (
    SELECT doc_id, origin + shift AS start
    FROM (SELECT *, unnest(range(strlen(digits) // 2 - 199)) AS shift FROM chunks)
    QUALIFY count(*) OVER (PARTITION BY md5_number(substr(digits, 2 * shift + 1, 400))) > 1
), gaps AS (
    SELECT doc_id, start, is_end,
        lag(start + 200) OVER (PARTITION BY doc_id ORDER BY start) AS removed_until
    FROM (
        SELECT doc_id, start, false AS is_end FROM repeated
        UNION ALL
        SELECT doc_id, n_bytes, true FROM texts
    )
    QUALIFY is_end OR start > coalesce(removed_until, -1)
), kept AS (
    SELECT doc_id, n_bytes, start, is_end, coalesce(removed_until, 0) AS kept_from,
        substr(digits, 2 * kept_from + 1, 2 * (start - kept_from)) AS part
    FROM gaps JOIN texts USING (doc_id)
)
SELECT
    doc_id,
    n_bytes,
    (n_bytes - sum(start - kept_from))::BIGINT AS n_removed,
    count(*) FILTER (NOT is_end) AS n_spans,
    sha256(unhex(string_agg(part, '' ORDER BY start))) AS kept_sha256
FROM kept
GROUP BY doc_id, n_bytes
"""

# Every five hex digits of the SHA-1 digest map to four base32 characters.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digits,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(digits, n // 4 * 5 + 1, 5))::BIGINT >> (15 - n % 4 * 5)) & 31)
        ]
        FOR n IN range(32)
    ], '') AS payload_digest,
    CASE WHEN page_id = first_id THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM payloads
"""
