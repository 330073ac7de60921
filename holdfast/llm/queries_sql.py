"""DuckDB reference queries that return the same rows as the corpus queries of the same names."""

NEAR_DUPLICATES = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1),
        lambda place: array_to_string(words[place:place + 4], ' '))) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reachable.doc_id, links.other FROM reachable JOIN links ON links.one = reachable.other
), components AS (
    SELECT doc_id, min(other) AS component_id FROM reachable GROUP BY doc_id
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM documents JOIN components USING (doc_id) LEFT JOIN sizes USING (doc_id)
"""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), compared AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_id,
           payload_bytes >= 100 AND page_id IS DISTINCT FROM first_id AS revisits
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisits THEN first_id END AS refers_to
FROM compared
"""

LINE_DEDUP = r"""
WITH lines AS MATERIALIZED (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT DISTINCT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), windows AS (
    SELECT doc_id, place AS first_place, lead(place, 2) OVER in_text AS last_place,
           [line, lead(line) OVER in_text, lead(line, 2) OVER in_text] AS passage
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), later AS (
    SELECT * FROM windows WHERE last_place IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, first_place) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(first_place, last_place + 1)) AS place, true AS removed
    FROM later
), rewritten AS (
    SELECT doc_id, count(removed) AS n,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (removed IS NULL), '') AS text
    FROM lines LEFT JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, rewritten.text, coalesce(n, 0) AS n_removed_lines
FROM documents LEFT JOIN rewritten USING (doc_id)
"""
