"""Brute-force DuckDB reference queries for testing the near-duplicate and benchmark contamination jobs."""

NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 1], ' ') FOR i IN range(1, greatest(len(words), 2))])
        AS shingle
    FROM words WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, coalesce(min(n), 0) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH words AS (
    SELECT is_item, id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^[:space:][:punct:]]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)),
widths AS (SELECT DISTINCT least(len(words), 5) AS width FROM words WHERE is_item AND len(words) >= 3),
shingles AS (
    SELECT DISTINCT is_item, id,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS shingle
    FROM words JOIN widths ON NOT is_item OR width = least(len(words), 5)),
items AS (SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item),
hits AS (
    SELECT id AS doc_id, item_id, count(*) / size AS share FROM shingles JOIN items USING (shingle)
    WHERE NOT is_item GROUP BY id, item_id, size HAVING share >= 0.8),
found AS (SELECT doc_id, list(item_id ORDER BY item_id) AS item_ids, max(share) AS share FROM hits GROUP BY doc_id)
SELECT doc_id, share IS NOT NULL AS contaminated, coalesce(item_ids, []) AS item_ids, coalesce(share, 0) AS containment
FROM documents LEFT JOIN found USING (doc_id)
"""
