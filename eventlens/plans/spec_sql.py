"""DuckDB SQL fragments shared by the reference queries that define expected results.

The reference queries favor readability over speed: they duplicate rows into every window and sort entire tables.
"""


def floor_to(expr: str, step: int) -> str:
    return f"(({expr}) - ((({expr}) % {step}) + {step}) % {step})"


def window_ends(time_ms: str, size_ms: int, slide_ms: int) -> str:
    """Return a SELECT expression that produces one row per window containing ``time_ms``."""
    start = floor_to(time_ms, slide_ms)
    return f"unnest(range({start} + {slide_ms}, {start} + {size_ms} + 1, {slide_ms})) AS window_end_ms"


def preceding_max(expr: str) -> str:
    return f"max({expr}) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def bitmap_offset(size: str) -> str:
    char_codes = (
        "list_transform(string_split(user_id::VARCHAR, ''), lambda c: ascii(c)::BIGINT)"
    )
    return f"list_reduce({char_codes}, lambda h, c: (h * 61 + c) % ({size}), 0::BIGINT)"


EVENT_DATE = "make_timestamp(epoch_s * 1000000)::DATE"
HOUR_END = f"({floor_to('epoch_s', 3600)} + 3600) * 1000"

CLICK_LINES_CTES = """
checked_clicks AS (
    SELECT *, CASE
        WHEN regexp_full_match(line, ' *') THEN 'blank'
        WHEN len(f) < 5 THEN 'too_few_fields'
        WHEN NOT regexp_full_match(concat_ws(',', f[1], f[2], f[3]), '[+-]?[0-9]+,[+-]?[0-9]+,[+-]?[0-9]+')
            OR try_cast(f[1] AS BIGINT) IS NULL OR try_cast(f[2] AS BIGINT) IS NULL
            OR try_cast(f[3] AS INTEGER) IS NULL THEN 'bad_id'
        WHEN NOT regexp_full_match(f[5], '[0-9]{1,10}') THEN 'bad_time' END AS reason
    FROM (SELECT seq, line, string_split(line, ',') AS f FROM behavior_lines)
), landed_clicks AS (
    SELECT seq, try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[2] AS BIGINT) AS item_id,
           try_cast(f[3] AS BIGINT) AS category_id, f[4] AS behavior, try_cast(f[5] AS BIGINT) AS epoch_s
    FROM checked_clicks WHERE reason IS NULL
)"""

LOG_LINES_CTES = r"""
checked_requests AS (
    SELECT *, CASE
        WHEN regexp_full_match(line, ' *') THEN 'blank'
        WHEN len(f) < 7 THEN 'too_few_fields'
        WHEN strftime(ts, '%d/%m/%Y:%H:%M:%S') IS DISTINCT FROM f[4] OR NOT isfinite(ts) OR year(ts) < 1 THEN 'bad_time'
        WHEN f[7] = '' THEN 'empty_url' END AS reason
    FROM (SELECT seq, line, string_split(line, ' ') AS f, try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS ts FROM access_log)
), requests AS (
    SELECT seq, f[1] AS ip, f[2] AS user_id, epoch_ms(ts) AS event_ms, f[6] AS http_method, f[7] AS url,
           ts::DATE AS event_date,
           max(epoch_ms(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_ms
    FROM checked_requests WHERE reason IS NULL
), page_views AS (
    SELECT * FROM requests WHERE http_method = 'GET' AND NOT regexp_matches(url, '\.(css|js|png|ico)$')
)"""
