"""Reference DuckDB SQL for the expected results of the text queries. Each constant is named after its query."""

TOKENIZE = """
SELECT seq, generate_subscripts(parts, 1)::INT AS token_no, unnest(parts) AS token
FROM (
    SELECT seq, string_split(regexp_replace(line, ' +$', ''), ' ') AS parts FROM text_lines
    WHERE NOT regexp_full_match(line, ' +')
)
"""

WORD_COUNT = f"SELECT token AS word, count(*) AS cnt FROM ({TOKENIZE}) GROUP BY token"

RUNNING_WORD_COUNT = f"""
SELECT seq, token_no, token AS word, row_number() OVER (PARTITION BY token ORDER BY seq, token_no) AS running_cnt
FROM ({TOKENIZE})
"""

FIRST_TOKEN = "SELECT seq, regexp_extract(line, '^[^ ]*') AS token FROM text_lines"

FILTER_SUFFIX = "SELECT seq, line FROM text_lines WHERE NOT ends_with(line, 'scala')"
