"""Reference DuckDB SQL for the expected results of the history queries. Each constant is named after its query."""

from eventlens.plans.spec_sql import CLICK_LINES_CTES, EVENT_DATE

BEHAVIOR_FEED_UNION = f"""
WITH {CLICK_LINES_CTES}
SELECT 'user_behavior' AS feed, seq, user_id, item_id, category_id, behavior, epoch_s FROM user_behavior
UNION ALL
SELECT 'behavior_lines', * FROM landed_clicks
"""

BEHAVIOR_HISTORY_MERGE = f"""
SELECT user_id, item_id, behavior, epoch_s, category_id,
       CASE WHEN count(DISTINCT feed) OVER same_event = 2 THEN 'both'
            WHEN feed = 'behavior_lines' THEN 'feed' ELSE 'history' END AS origin
FROM ({BEHAVIOR_FEED_UNION})
WINDOW same_event AS (PARTITION BY user_id, item_id, behavior, epoch_s)
QUALIFY row_number() OVER (same_event ORDER BY feed = 'behavior_lines' DESC, seq DESC) = 1
"""

BEHAVIOR_DEDUP_STREAM = """
SELECT min(seq) AS seq, user_id, item_id, category_id, behavior, epoch_s FROM user_behavior GROUP BY ALL
"""

ITEM_DAILY_COUNTS_UPSERT = f"""
SELECT {EVENT_DATE} AS event_date, item_id,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'cart') AS carts,
       count(*) FILTER (behavior = 'fav') AS favs, count(*) FILTER (behavior = 'buy') AS buys
FROM user_behavior
WHERE item_id IS NOT NULL AND epoch_s IS NOT NULL AND behavior IN ('pv', 'cart', 'fav', 'buy')
GROUP BY ALL
"""

USER_LATEST_STATE_UPSERT = """
SELECT user_id, count(*) OVER same_user AS event_count, min(epoch_s) OVER same_user AS first_epoch_s,
       epoch_s AS last_epoch_s, item_id AS last_item_id, behavior AS last_behavior
FROM user_behavior
WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
WINDOW same_user AS (PARTITION BY user_id)
QUALIFY row_number() OVER (same_user ORDER BY epoch_s DESC, seq DESC) = 1
"""
