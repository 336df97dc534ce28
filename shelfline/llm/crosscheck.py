"""Brute-force DuckDB reference queries over ``documents`` and ``benchmark``, for operators expressible in SQL."""

_LOWERCASE_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATES_SQL = f"""
SELECT doc_id,
       max(doc_id) OVER equal AS keep_id,
       count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept,
       sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_SQL} AS lowered FROM documents)
WINDOW equal AS (PARTITION BY lowered)
"""

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE
split AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS size
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.size >= 75 * (a.size + b.size - shared.size)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""

_WORDS_SQL = rf"regexp_extract_all({_LOWERCASE_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION_SQL = f"""
WITH
split AS MATERIALIZED (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
windows AS MATERIALIZED (
    SELECT item_id, unnest([words[i : i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark)
    WHERE len(words) > 0
),
places AS MATERIALIZED (
    SELECT *,
           list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead,
           list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN 12 PRECEDING AND 12 FOLLOWING) AS around
    FROM (SELECT doc_id, unnest(range(len(words))) AS start, unnest(words) AS word FROM split)
),
stretches AS (
    SELECT doc_id, start, ahead[:width] AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT len(phrase)) FROM windows)) AS width FROM places)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + len(phrase))) AS hit
    FROM stretches JOIN windows USING (phrase)
),
with_longest_word AS (
    SELECT doc_id, item_id, phrase
    FROM (SELECT DISTINCT doc_id, word FROM places)
    JOIN (SELECT *, list_max([(len(own), own) FOR own IN phrase])[2] AS word FROM windows) USING (word)
),
near AS (
    SELECT doc_id, count(DISTINCT start) AS n_near, count(DISTINCT item_id) AS n_near_items
    FROM places
    JOIN (SELECT *, phrase[1] AS word FROM with_longest_word) USING (doc_id, word)
    WHERE list_has_all(around, phrase)
    GROUP BY doc_id
)
SELECT doc_id,
       any_value(len(words)) AS n_words,
       count(DISTINCT hit) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(hit) > 0 AS contaminated,
       coalesce(any_value(n_near), 0) AS n_near,
       coalesce(any_value(n_near_items), 0) AS n_near_items
FROM split LEFT JOIN hits USING (doc_id) LEFT JOIN near USING (doc_id)
GROUP BY doc_id
"""
