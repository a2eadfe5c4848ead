"""Brute-force DuckDB SQL reference queries for selected jobs in :mod:`graphlift.llm.queries`."""

from string import ascii_lowercase, ascii_uppercase

from graphlift.llm.license_notices import LICENSE_NAMES, TEMPLATES

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_WHITESPACE_TOKENS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"
_WORD_TOKENS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

# Water-filling allocation: sources reach their caps in order of size / weight. The level is the
# maximum, over every number of capped sources, of the remaining budget per unit of remaining weight.
SOURCE_TARGETS = f"""
WITH sized AS (SELECT doc_id, source, len({_WHITESPACE_TOKENS}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
),
levels AS (
    SELECT (2 * sum(source_size) OVER rest - 0.5 * sum(source_size) OVER ())::DOUBLE
           / sum(weight) OVER rest AS level
    FROM sources WINDOW rest AS (ORDER BY source_size / weight DESC)
)
SELECT doc_id, size, source_size,
       least(2 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_WORD_TOKENS} AS words FROM documents),
items AS (SELECT item_id, {_WORD_TOKENS} AS words, least(len(words), 10) AS width FROM benchmark),
item_windows AS (
    SELECT item_id, width, unnest([
        array_to_string(words[n:n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)
    ]) AS passage
    FROM items WHERE width > 0
),
doc_windows AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start, unnest([
        array_to_string(words[n:n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)
    ]) AS passage
    FROM docs, (SELECT DISTINCT width FROM item_windows)
),
hits AS (
    SELECT doc_id, item_id::TEXT AS item, unnest(range(start, start + width)) AS place
    FROM doc_windows JOIN item_windows USING (passage)
),
found AS (
    SELECT doc_id, count(DISTINCT place) AS places, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS item_ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, places IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_WHITESPACE_TOKENS} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(if(
        len(words) = 1, words, [words[n] || ' ' || words[n + 1] FOR n IN range(1, len(words))]
    )) AS shingle
    FROM docs
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM sized a JOIN sized b USING (shingle)
    WHERE 5 * least(a.n, b.n) >= 4 * greatest(a.n, b.n)
    GROUP BY source, target, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM docs
    UNION SELECT doc_id, target FROM reached JOIN links ON source = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""

_NAMES, _TEMPLATES = (
    ", ".join(
        f"({i}, '{label}', $${text}$$)" for i, (label, text) in enumerate(notices)
    )
    for notices in (LICENSE_NAMES, TEMPLATES)
)

# The 128-word blocks overlap, so a bigram belongs to the latest block started and the previous one.
LICENSE_SCAN = f"""
WITH docs AS (SELECT doc_id, {_WORD_TOKENS} AS words FROM documents),
phrases AS (SELECT label, {_WORD_TOKENS} AS phrase FROM (VALUES {_NAMES}) given(id, label, text)),
mentions AS (
    SELECT doc_id, label, unnest([
        n FOR n IN range(len(words)) IF words[n + 1:n + len(phrase)] = phrase
    ]) AS place
    FROM docs JOIN phrases ON list_has_all(words, phrase)
),
template_pairs AS (
    SELECT DISTINCT id, label, unnest(words[:-2]) || ' ' || unnest(words[2:]) AS pair
    FROM (SELECT *, {_WORD_TOKENS} AS words FROM (VALUES {_TEMPLATES}) given(id, label, text))
),
templates AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM template_pairs),
doc_pairs AS (
    SELECT doc_id, unnest(range(len(words) - 1)) // 64 AS last_block,
           unnest(words[:-2]) || ' ' || unnest(words[2:]) AS pair
    FROM docs
),
matches AS (
    SELECT doc_id, label, count(DISTINCT pair) / size AS containment
    FROM doc_pairs JOIN templates USING (pair), (VALUES (0), (1)) overlap(back)
    WHERE last_block >= back
    GROUP BY doc_id, last_block - back, id, label, size
    HAVING 100 * count(DISTINCT pair) >= 80 * size
),
findings AS (FROM mentions UNION ALL BY NAME FROM matches)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label) FILTER (place >= 0), '')
           AS base_labels,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS labels,
       coalesce(max(containment), if(n_base > 0, 0.5, 0))::DOUBLE AS score
FROM docs LEFT JOIN findings USING (doc_id) GROUP BY doc_id, n_words
"""
