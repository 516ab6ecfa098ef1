"""Reference DuckDB SQL defining the expected results of the item queries. Each constant is named after its query."""

from eventlens.plans.spec_sql import (
    CLICK_LINES_CTES,
    EVENT_DATE,
    HOUR_END,
    preceding_max,
    window_ends,
)

_VIEWS = "(SELECT * FROM user_behavior WHERE behavior = 'pv' AND item_id IS NOT NULL AND epoch_s IS NOT NULL)"
_WINDOW_ENDS = window_ends("epoch_s * 1000", 3_600_000, 300_000)


def _live_counts_sql(clicks_table: str) -> str:
    return f"""
    SELECT item_id, window_end_ms, count(*) AS cnt
    FROM (SELECT *, {_WINDOW_ENDS} FROM (SELECT *, {preceding_max("epoch_s")} AS latest_s FROM {clicks_table}))
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND (latest_s * 1000 > window_end_ms) IS NOT TRUE
    GROUP BY ALL
    """


def _ranking_sql(counts_sql: str) -> str:
    return f"""
    SELECT window_end_ms, row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, item_id)::INT AS rank_no,
           item_id, cnt
    FROM ({counts_sql}) QUALIFY rank_no <= 5
    """


ITEM_VIEW_COUNTS = f"""
SELECT item_id, window_end_ms, count(*) AS cnt FROM (SELECT item_id, {_WINDOW_ENDS} FROM {_VIEWS}) GROUP BY ALL
"""

_COMPLETE_RANKING = _ranking_sql(ITEM_VIEW_COUNTS)
_LIVE_RANKING = _ranking_sql(_live_counts_sql("user_behavior"))

HOT_ITEMS = f"WITH {CLICK_LINES_CTES} {_ranking_sql(_live_counts_sql('landed_clicks'))}"

HOT_ITEMS_CHANGELOG = (
    f"SELECT item_id, window_end_ms, cnt, rank_no AS row_num FROM ({_LIVE_RANKING})"
)

HOT_ITEMS_CLOSED_WINDOWS = f"""
SELECT * FROM ({_COMPLETE_RANKING}) WHERE window_end_ms <= (SELECT max(epoch_s) * 1000 - 200 FROM user_behavior)
"""

HOT_ITEMS_SQL = (
    f"SELECT item_id, cnt, window_end_ms, rank_no AS row_num FROM ({_COMPLETE_RANKING})"
)

HOT_ITEMS_REPORT = f"""
SELECT window_end_ms,
       repeat('=', 23) || chr(10)
       || 'window end ' || strftime(make_timestamp(window_end_ms * 1000), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('No ' || rank_no || ': item = ' || item_id || ' views = ' || cnt || chr(10), '' ORDER BY rank_no)
       || repeat('=', 22) || chr(10) || chr(10) AS report
FROM ({_COMPLETE_RANKING}) GROUP BY window_end_ms
"""

HOT_ITEMS_LATE_CORRECTIONS = f"""
WITH live AS ({_LIVE_RANKING}), complete AS ({_COMPLETE_RANKING})
SELECT false AS is_add, * FROM (FROM live EXCEPT FROM complete)
UNION ALL
SELECT true, * FROM (FROM complete EXCEPT FROM live)
"""

HOT_ITEM_STREAKS = f"""
WITH marked AS (
    SELECT *, (lag(window_end_ms) OVER (PARTITION BY item_id ORDER BY window_end_ms)
               IS DISTINCT FROM window_end_ms - 300000)::INT AS begins
    FROM ({_COMPLETE_RANKING})
)
SELECT item_id, min(window_end_ms) AS first_end_ms, max(window_end_ms) AS last_end_ms, count(*) AS window_count,
       min(rank_no) AS best_rank, max(cnt) AS peak_cnt
FROM (SELECT *, sum(begins) OVER (PARTITION BY item_id ORDER BY window_end_ms) AS streak FROM marked)
GROUP BY item_id, streak
"""

ITEM_WEIGHTED_POPULARITY = """
SELECT item_id, count(*) AS event_count, sum(weight)::BIGINT AS score
FROM user_behavior JOIN (VALUES ('pv', 1), ('fav', 2), ('cart', 3), ('buy', 4)) AS w(behavior, weight) USING (behavior)
WHERE item_id IS NOT NULL GROUP BY item_id
"""

HOT_ITEMS_PER_CATEGORY = f"""
SELECT event_date, category_id, row_number() OVER (shelf ORDER BY cnt DESC, item_id)::INT AS rank_no, item_id, cnt,
       cnt / sum(cnt) OVER shelf AS view_share
FROM (SELECT {EVENT_DATE} AS event_date, category_id, item_id, count(*) AS cnt FROM {_VIEWS} GROUP BY ALL)
WHERE category_id IS NOT NULL
WINDOW shelf AS (PARTITION BY event_date, category_id)
QUALIFY rank_no <= 5
"""

TRENDING_ITEMS = f"""
WITH hourly AS (SELECT item_id, {HOUR_END} AS window_end_ms, count(*) AS cnt FROM {_VIEWS} GROUP BY ALL),
compared AS (
    SELECT this.*, coalesce(prior.cnt, 0) AS prev_cnt, this.cnt - coalesce(prior.cnt, 0) AS gain
    FROM hourly AS this
    LEFT JOIN hourly AS prior ON prior.item_id = this.item_id AND prior.window_end_ms = this.window_end_ms - 3600000
)
SELECT window_end_ms, row_number() OVER (PARTITION BY window_end_ms ORDER BY gain DESC, item_id)::INT AS rank_no,
       item_id, cnt, prev_cnt, gain
FROM compared WHERE gain > 0 QUALIFY rank_no <= 5
"""

PURCHASE_FUNNEL = """
WITH viewed AS (
    SELECT *, min(epoch_s) FILTER (behavior = 'pv') OVER (PARTITION BY user_id, item_id) AS v
    FROM user_behavior WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND epoch_s IS NOT NULL
), wished AS (
    SELECT *,
           min(epoch_s) FILTER (behavior IN ('cart', 'fav') AND epoch_s >= v) OVER (PARTITION BY user_id, item_id) AS w
    FROM viewed WHERE v IS NOT NULL
)
SELECT item_id, count(DISTINCT user_id) AS viewers, count(DISTINCT user_id) FILTER (w IS NOT NULL) AS interested,
       count(DISTINCT user_id) FILTER (behavior = 'buy' AND epoch_s >= w) AS buyers
FROM wished GROUP BY item_id
"""

ITEM_NEXT_VIEWS = f"""
WITH steps AS (
    SELECT user_id, item_id, lead(item_id) OVER visit AS next_item_id, lead(epoch_s) OVER visit - epoch_s AS pause
    FROM {_VIEWS} WHERE user_id IS NOT NULL
    WINDOW visit AS (PARTITION BY user_id ORDER BY epoch_s, seq)
), pairs AS (
    SELECT item_id, next_item_id, count(DISTINCT user_id) AS visitors, count(*) AS moves
    FROM steps WHERE pause <= 600 AND item_id <> next_item_id GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY visitors DESC, next_item_id)::INT AS rank_no,
       next_item_id, visitors, moves
FROM pairs QUALIFY rank_no <= 5
"""

BOUGHT_TOGETHER_SETS = f"""
WITH bought AS (
    SELECT DISTINCT user_id || '/' || {EVENT_DATE} AS basket, item_id FROM user_behavior
    WHERE behavior = 'buy' AND user_id IS NOT NULL AND item_id IS NOT NULL AND epoch_s IS NOT NULL
), pairs AS (
    SELECT basket, [a.item_id, b.item_id] AS item_ids FROM bought AS a JOIN bought AS b USING (basket)
    WHERE a.item_id < b.item_id
), triples AS (
    SELECT basket, item_ids || [item_id] AS item_ids FROM pairs JOIN bought USING (basket) WHERE item_id > item_ids[2]
)
SELECT item_ids, count(*) AS baskets, count(*) / (SELECT count(DISTINCT basket) FROM bought) AS support
FROM (FROM pairs UNION ALL FROM triples) GROUP BY item_ids
HAVING count(*) >= 2 AND count(*) * 2000 >= (SELECT count(DISTINCT basket) FROM bought)
"""
