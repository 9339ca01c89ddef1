"""DuckDB SQL equivalents of selected queries. They read views named after the corpus tables."""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"

NEAR_DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 2, 1) + 1),
        lambda place: array_to_string(words[place:place + 2], ' '))) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id),
common AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n_common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL),
links AS (
    SELECT common.doc_id, other
    FROM common JOIN sizes a ON a.doc_id = common.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * n_common >= 85 * (a.n_shingles + b.n_shingles - n_common)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, min(other) AS component_id,
       doc_id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""
WITH split AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (
    SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS width FROM benchmark
    WHERE width > 0),
windows AS (
    SELECT item_id, unnest(list_transform(
        range(1, len(words) - width + 2),
        lambda place: array_to_string(words[place:place + width - 1], ' '))) AS passage
    FROM items),
stretches AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start, unnest(list_transform(
        range(1, len(words) - width + 2),
        lambda place: array_to_string(words[place:place + width - 1], ' '))) AS passage
    FROM split, (SELECT DISTINCT width FROM items)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS hit
    FROM stretches JOIN windows USING (passage)),
totals AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       totals.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (doc_id)
"""
