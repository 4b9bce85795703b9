"""DuckDB reference implementations of the corpus queries, for the columns expressible in SQL."""

_WORDS = r"""
SELECT doc_id, source, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
) AS words
FROM documents
"""

_ALPHANUMERIC_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

ARCHIVED_CAPTURES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS largest
    FROM pages
), referred AS (
    SELECT *, CASE WHEN payload_bytes >= 1000 AND page_id < largest THEN largest END AS refers_to FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM referred
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 4], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 4, 1) + 1)) AS place FROM ({_WORDS}) WHERE len(words) > 0)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reached(doc_id, node) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = node
), partners AS (
    SELECT one AS doc_id, count(*) AS total FROM links WHERE one <> other GROUP BY one
)
SELECT doc_id, n_shingles, min(node) AS component_id, coalesce(total, 0) AS n_links
FROM sizes JOIN reached USING (doc_id) LEFT JOIN partners USING (doc_id) GROUP BY ALL
"""

EXACT_DUPLICATE_GROUPS = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

BENCHMARK_MATCHES = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest({_ALPHANUMERIC_WORDS}) AS term FROM documents)
    GROUP BY ALL
), lengths AS (
    SELECT doc_id, 10 + (90 * sum(tf) * count(*) OVER ()) // sum(sum(tf)) OVER () AS m FROM postings GROUP BY doc_id
), weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings GROUP BY term
), asked AS (
    SELECT DISTINCT item_id, unnest({_ALPHANUMERIC_WORDS}) AS term FROM benchmark
), scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN postings USING (term) JOIN lengths USING (doc_id) GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

KEY_PHRASE_POSITIONS = f"""
WITH worded AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents), places AS (
    SELECT doc_id, place - 1 AS start,
           CASE WHEN words[place:place + 1] = ['cc', 'by'] THEN 'cc-by'
                WHEN words[place:place + 2] = ['general', 'public', 'license'] THEN 'gpl'
                WHEN words[place:place + 2] = ['all', 'rights', 'reserved'] THEN 'reserved' END AS label
    FROM (SELECT *, unnest(range(1, len(words))) AS place FROM worded) WHERE label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(start) AS n_base, min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN places USING (doc_id) GROUP BY doc_id, len(words)
"""
