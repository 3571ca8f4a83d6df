"""DuckDB reference queries used in tests to validate the corpus reports that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWER_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

JACCARD_COMPONENTS = rf"""
WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 2], ' ') FOR i IN range(1, greatest(len(w) - 1, 2))]) AS s
    FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n FROM shingles a JOIN shingles b USING (s) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 90 * (x.n + y.n - shared.n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, component_id,
       if(n = 0, doc_id, min(doc_id) OVER (PARTITION BY text)) AS representative_id
FROM documents JOIN sizes USING (doc_id)
JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

CONTAMINATION_REPORT = f"""
WITH items AS (SELECT item_id, {_WORDS_SQL} AS w FROM benchmark),
windows AS MATERIALIZED (
    SELECT DISTINCT item_id, least(len(w), 10) AS width,
           unnest([array_to_string(w[i:i + 9], ' ') FOR i IN range(1, greatest(len(w) - 8, 2))]) AS passage
    FROM items WHERE len(w) > 0),
docs AS MATERIALIZED (SELECT doc_id, {_WORDS_SQL} AS w FROM documents),
passages AS (
    SELECT doc_id, unnest(range(1, len(w) - width + 2)) AS place,
           unnest([array_to_string(w[i:i + width - 1], ' ') FOR i IN range(1, len(w) - width + 2)]) AS passage
    FROM docs, (SELECT DISTINCT width FROM windows)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
          FROM passages JOIN windows USING (passage))
    GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""
