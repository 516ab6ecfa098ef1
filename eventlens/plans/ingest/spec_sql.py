"""Reference DuckDB SQL for the expected results of the ingest queries. Each constant is named after its query."""

from eventlens.plans.spec_sql import CLICK_LINES_CTES, EVENT_DATE, LOG_LINES_CTES

INGEST_USER_BEHAVIOR = (
    f"WITH {CLICK_LINES_CTES} SELECT *, {EVENT_DATE} AS event_date FROM landed_clicks"
)

INGEST_ACCESS_LOG = f"WITH {LOG_LINES_CTES} SELECT * EXCLUDE (latest_ms) FROM requests"

INGEST_REJECTS = f"""
WITH {CLICK_LINES_CTES}, {LOG_LINES_CTES}
SELECT 'behavior_lines' AS feed, seq, reason, line FROM checked_clicks WHERE reason IS NOT NULL
UNION ALL
SELECT 'access_log', seq, reason, line FROM checked_requests WHERE reason IS NOT NULL
"""

INGEST_SENSOR_TOPIC = r"""
SELECT shard, msg_offset, f[1] AS sensor_id, f[2]::BIGINT AS epoch_s, f[3]::DOUBLE AS temperature
FROM (
    SELECT DISTINCT shard, msg_offset, string_split(try(decode(payload)), ',') AS f
    FROM sensor_messages WHERE topic = 'sensor'
)
WHERE f[1] <> '' AND regexp_full_match(f[2], '[0-9]{1,10}') AND regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?')
"""

TOPIC_OFFSET_AUDIT = """
SELECT topic, shard, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(DISTINCT msg_offset) AS messages, count(*) - count(DISTINCT msg_offset) AS redelivered,
       sum(gap)::BIGINT AS missing, count(*) FILTER (gap > 0) AS gaps, max(gap) AS longest_gap
FROM (
    SELECT *, greatest(msg_offset - lag(msg_offset) OVER (PARTITION BY topic, shard ORDER BY msg_offset) - 1, 0) AS gap
    FROM sensor_messages
)
GROUP BY topic, shard
"""
