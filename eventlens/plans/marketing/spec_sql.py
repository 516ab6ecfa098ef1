"""Reference DuckDB SQL defining the expected results of the marketing queries.

Each constant is named after its query.
"""

from eventlens.plans.spec_sql import EVENT_DATE, preceding_max, window_ends

MARKETING_BY_CHANNEL = f"""
SELECT channel, behavior, window_end_ms, count(*) AS cnt
FROM (
    SELECT channel, behavior, latest_ms, {window_ends("epoch_ms", 3_600_000, 5000)}
    FROM (SELECT *, {preceding_max("epoch_ms")} AS latest_ms FROM marketing_events) WHERE behavior <> 'UNINSTALL'
)
WHERE (latest_ms >= window_end_ms + 199) IS NOT TRUE GROUP BY ALL
"""

LABELLED_TEXT_SINK = r"""
SELECT 'marketing> ' || regexp_replace(
    concat_ws(',', coalesce(user_id::VARCHAR, 'null'), coalesce(behavior, 'null'), coalesce(channel, 'null'),
              coalesce(epoch_ms::VARCHAR, 'null')),
    '[\r\n]', ' ', 'g') AS line
FROM marketing_events
"""

CHANNEL_FUNNEL = """
WITH s1 AS (
    SELECT *, min(epoch_ms) FILTER (behavior = 'CLICK') OVER (PARTITION BY user_id, channel) AS t1
    FROM marketing_events WHERE user_id IS NOT NULL AND channel IS NOT NULL
), s2 AS (
    SELECT *, min(epoch_ms) FILTER (behavior = 'DOWNLOAD' AND epoch_ms >= t1) OVER (PARTITION BY user_id, channel) AS t2
    FROM s1
), s3 AS (
    SELECT *, min(epoch_ms) FILTER (behavior = 'INSTALL' AND epoch_ms >= t2) OVER (PARTITION BY user_id, channel) AS t3
    FROM s2
)
SELECT channel, count(DISTINCT user_id) AS clicked, count(DISTINCT user_id) FILTER (t2 IS NOT NULL) AS downloaded,
       count(DISTINCT user_id) FILTER (t3 IS NOT NULL) AS installed,
       count(DISTINCT user_id) FILTER (behavior = 'UNINSTALL' AND epoch_ms >= t3) AS uninstalled
FROM s3 WHERE t1 IS NOT NULL GROUP BY channel
"""

INSTALL_ATTRIBUTION = """
WITH installs AS (
    SELECT DISTINCT user_id, epoch_ms AS install_ms FROM marketing_events
    WHERE behavior = 'INSTALL' AND user_id IS NOT NULL AND epoch_ms IS NOT NULL
), clicks AS (SELECT * FROM marketing_events WHERE behavior = 'CLICK' AND channel IS NOT NULL)
SELECT i.user_id, install_ms, c.epoch_ms AS click_ms, channel
FROM installs AS i LEFT JOIN clicks AS c ON c.user_id = i.user_id AND install_ms - c.epoch_ms BETWEEN 0 AND 3600000
QUALIFY row_number() OVER (PARTITION BY i.user_id, install_ms ORDER BY c.epoch_ms DESC, seq DESC) = 1
"""

AD_CLICKS_BY_PROVINCE = f"""
SELECT province, window_end_ms, count(*) AS cnt
FROM (SELECT province, {window_ends("epoch_s * 1000", 3_600_000, 300_000)} FROM ad_click_log) GROUP BY ALL
"""

AD_CLICK_BLACKLIST = f"""
SELECT user_id, ad_id, {EVENT_DATE} AS event_date, count(*) AS click_count, count(*) - 100 AS excess_clicks,
       list(epoch_s ORDER BY epoch_s)[101] AS flagged_epoch_s
FROM ad_click_log WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND epoch_s IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 100
"""

AD_PURCHASE_ATTRIBUTION = """
WITH clicks AS (SELECT * FROM ad_click_log WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND epoch_s IS NOT NULL),
attributed AS (
    SELECT DISTINCT user_id, item_id, epoch_s FROM user_behavior AS b
    WHERE behavior = 'buy' AND EXISTS (
        FROM clicks AS c WHERE c.user_id = b.user_id AND ad_id = item_id AND b.epoch_s - c.epoch_s BETWEEN 0 AND 86400
    )
)
SELECT ad_id, count(*) AS click_count, count(DISTINCT user_id) AS clickers,
       (SELECT count(*) FROM attributed WHERE item_id = ad_id) AS purchases,
       (SELECT count(DISTINCT a.user_id) FROM attributed AS a WHERE item_id = ad_id) AS buyers
FROM clicks GROUP BY ad_id
"""
