"""Expected results of the traffic queries, in DuckDB SQL. Each constant is named after its query."""

from eventlens.plans.spec_sql import (
    CLICK_LINES_CTES,
    EVENT_DATE,
    HOUR_END,
    bitmap_offset,
    preceding_max,
    window_ends,
)

_BITMAP_OFFSET = bitmap_offset("1 << 29")
_ACTIVE_DAYS_CTE = f"""
active AS (
    SELECT *, min(event_date) OVER (PARTITION BY user_id) AS cohort_date
    FROM (
        SELECT DISTINCT user_id, {EVENT_DATE} AS event_date FROM user_behavior
        WHERE behavior = 'pv' AND user_id IS NOT NULL AND epoch_s IS NOT NULL
    )
)"""


def _on_time_views_sql(clicks_table: str) -> str:
    return f"""(
        SELECT * FROM (SELECT *, {HOUR_END} AS window_end_ms, {preceding_max("epoch_s")} AS latest_s FROM {clicks_table})
        WHERE behavior = 'pv' AND epoch_s IS NOT NULL AND (latest_s * 1000 > window_end_ms) IS NOT TRUE
    )"""


def _hourly_metric_sql(metric_expr: str) -> str:
    return f"WITH {CLICK_LINES_CTES} SELECT window_end_ms, {metric_expr} FROM {_on_time_views_sql('landed_clicks')} GROUP BY 1"


HOURLY_PV = _hourly_metric_sql("count(*) AS pv")

HOURLY_UV = _hourly_metric_sql("count(DISTINCT user_id) AS uv")

HOURLY_UV_CLOSED_WINDOWS = f"""
SELECT {HOUR_END} AS window_end_ms, count(DISTINCT user_id) AS uv
FROM user_behavior WHERE behavior = 'pv' AND user_id IS NOT NULL
GROUP BY 1 HAVING window_end_ms <= (SELECT max(epoch_s) * 1000 - 200 FROM user_behavior)
"""

HOURLY_UV_BITMAP = _hourly_metric_sql(f"count(DISTINCT {_BITMAP_OFFSET}) AS uv")

HOURLY_PV_REPORT = f"""
SELECT window_end_ms, count(*) AS pv,
       concat_ws(chr(10), repeat('=', 23),
                 'window end ' || strftime(make_timestamp(window_end_ms * 1000), '%Y-%m-%d %H:%M:%S') || '.0',
                 'total pv: ' || count(*), repeat('=', 22), '', '') AS report
FROM {_on_time_views_sql("user_behavior")} GROUP BY window_end_ms
"""

RUNNING_UV = f"""
SELECT seq, window_end_ms, row_number() OVER (PARTITION BY window_end_ms ORDER BY seq) AS uv
FROM (
    SELECT window_end_ms, {_BITMAP_OFFSET} AS bit, min(seq) AS seq FROM {_on_time_views_sql("user_behavior")}
    WHERE user_id IS NOT NULL GROUP BY 1, 2
)
"""

USER_SESSIONS = """
WITH paused AS (
    SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s) AS pause
    FROM user_behavior WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
)
SELECT user_id, min(epoch_s) * 1000 AS session_start_ms, (max(epoch_s) + 600) * 1000 AS session_end_ms,
       count(*) AS event_count, count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS buys
FROM (SELECT *, count(*) FILTER (pause > 600) OVER (PARTITION BY user_id ORDER BY epoch_s) AS session_no FROM paused)
GROUP BY user_id, session_no
"""

SLIDING_UV = f"""
SELECT window_end_ms, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM (SELECT user_id, {window_ends("epoch_s * 1000", 3_600_000, 300_000)} FROM user_behavior WHERE behavior = 'pv')
GROUP BY window_end_ms
"""

TRAFFIC_ROLLUP = f"""
SELECT ['day_category', 'day', 'category', 'total'][grouping(event_date, category_id) + 1] AS grain,
       event_date, category_id,
       count(*) FILTER (behavior = 'pv') AS pv, count(DISTINCT user_id) FILTER (behavior = 'pv') AS uv,
       count(*) FILTER (behavior = 'buy') AS buys, count(DISTINCT user_id) FILTER (behavior = 'buy') AS buyers
FROM (SELECT *, {EVENT_DATE} AS event_date FROM user_behavior)
WHERE category_id IS NOT NULL AND epoch_s IS NOT NULL AND behavior IN ('pv', 'buy')
GROUP BY CUBE (event_date, category_id) HAVING count(*) > 0
"""

DAILY_ACTIVE_USERS = f"""
WITH {_ACTIVE_DAYS_CTE}
SELECT event_date, count(*) AS active_users, count(*) FILTER (cohort_date = event_date) AS new_users,
       count(*) FILTER (cohort_date < event_date) AS returning_users,
       (SELECT count(DISTINCT user_id) FROM active AS past
        WHERE past.event_date BETWEEN today.event_date - 6 AND today.event_date) AS active_users_7d
FROM active AS today GROUP BY event_date
"""

RETENTION_COHORTS = f"""
WITH {_ACTIVE_DAYS_CTE}
SELECT cohort_date, (event_date - cohort_date)::INT AS day_offset, cohort_size, count(*) AS active_users,
       count(*) / cohort_size AS retention
FROM active JOIN (SELECT cohort_date, count(DISTINCT user_id) AS cohort_size FROM active GROUP BY 1) USING (cohort_date)
GROUP BY 1, 2, 3
"""

BITMAP_SIZE_ERROR = f"""
SELECT window_end_ms, size_log2, count(DISTINCT user_id) AS exact_uv, count(DISTINCT bit) AS bitmap_uv,
       count(DISTINCT user_id) - count(DISTINCT bit) AS missed
FROM (
    SELECT {HOUR_END} AS window_end_ms, size_log2, user_id, {bitmap_offset("1 << size_log2")} AS bit
    FROM (SELECT *, unnest([6, 12, 18, 24, 29]) AS size_log2 FROM user_behavior)
    WHERE behavior = 'pv' AND user_id IS NOT NULL AND epoch_s IS NOT NULL
)
GROUP BY 1, 2
"""
