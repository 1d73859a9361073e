"""DuckDB reference queries over the ``documents`` view, used for expected results in tests."""

_LOWERCASE_TEXT_SQL = """translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    )"""

EXACT_DUPLICATES_SQL = f"""
WITH lowered AS (
    SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS text
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(text) AS text_sha256
FROM lowered
WINDOW same AS (PARTITION BY text)
"""

JACCARD_GROUPS_SQL = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS w
    FROM documents
), sets AS (
    SELECT doc_id, list_sort(list_distinct([
        concat_ws(' ', w[i], w[i + 1], w[i + 2])
        FOR i IN range(1, greatest(len(w) - 2, least(len(w), 1)) + 1)
    ])) AS shingles
    FROM words
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reach(doc_id, reached_id) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reach.doc_id, links.other_id FROM reach JOIN links ON links.doc_id = reach.reached_id
)
SELECT doc_id,
       len(shingles) AS n_shingles,
       component_id,
       CASE WHEN len(shingles) = 0 THEN doc_id
            ELSE min(doc_id) OVER (PARTITION BY shingles) END AS class_id
FROM sets
JOIN (SELECT doc_id, min(reached_id) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)
"""
