"""Reference DuckDB SQL for the feed health queries' expected results. Each constant is named after its query."""

from eventlens.plans.spec_sql import HOUR_END, preceding_max, floor_to

ARRIVAL_TUMBLING_COUNTS = f"""
SELECT behavior, {floor_to("epoch_us(arrived_at)", 600_000_000)} // 1000 + 600000 AS window_end_ms, count(*) AS cnt
FROM user_behavior GROUP BY ALL
"""

WATERMARK_TRACE = f"""
SELECT seq, watermark_ms, CASE WHEN lag_ms < 0 THEN 0 ELSE lag_ms END AS behind_ms, (lag_ms > 0) IS TRUE AS is_late
FROM (
    SELECT seq, {preceding_max("epoch_s")} * 1000 - 200 AS watermark_ms, watermark_ms - epoch_s * 1000 AS lag_ms
    FROM user_behavior
)
"""

WATERMARK_DELAY_LOSS = f"""
WITH views AS (
    SELECT hour_end, latest_ms
    FROM (SELECT behavior, {HOUR_END} AS hour_end, {preceding_max("epoch_s")} * 1000 AS latest_ms FROM user_behavior)
    WHERE behavior = 'pv' AND hour_end IS NOT NULL
)
SELECT delay_ms, (SELECT count(*) FROM views) AS views,
       (SELECT count(*) FROM views WHERE latest_ms - delay_ms >= hour_end - 1) AS lost_views,
       (SELECT count(DISTINCT hour_end) FROM views WHERE latest_ms - delay_ms >= hour_end - 1) AS hours_affected
FROM (SELECT unnest([200, 1000, 2000, 5000, 60000, 600000, 3600000])::BIGINT AS delay_ms)
"""
