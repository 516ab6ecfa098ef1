"""Reference DuckDB SQL for the exact corpus queries. Assumes ``documents`` and ``benchmark`` have unique ids."""

# Each byte is represented as two hexadecimal digits.
REPEATED_SPANS = """
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS data FROM documents),
bytes AS (
    SELECT doc_id, start, hex(data[start:start + 99]) AS ahead
    FROM (SELECT *, unnest(range(1, octet_length(data) + 1)) AS start FROM texts)
),
repeats AS (
    SELECT *, length(ahead) = 200 AND row_number() OVER (PARTITION BY ahead ORDER BY doc_id, start) > 1 AS is_repeat
    FROM bytes
),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY start ROWS 99 PRECEDING) AS is_removed FROM repeats
),
runs AS (
    SELECT *, is_removed AND NOT lag(is_removed, 1, false) OVER (PARTITION BY doc_id ORDER BY start) AS opens
    FROM covered
)
SELECT doc_id, count(start) AS n_bytes, count(*) FILTER (is_removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(ahead[:2], '' ORDER BY start) FILTER (NOT is_removed), ''))) AS kept_sha256
FROM texts LEFT JOIN runs USING (doc_id) GROUP BY doc_id
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark WHERE size > 0),
item_windows AS (
    SELECT item_id, words[start:start + size - 1] AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start FROM items)
),
text_windows AS (
    SELECT doc_id, start, size, words[start:start + size - 1] AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start FROM texts, (SELECT DISTINCT size FROM items))
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM (SELECT *, unnest(range(start, start + size)) AS word FROM text_windows JOIN item_windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""
