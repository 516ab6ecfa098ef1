"""Reference DuckDB SQL for the expected results of the sensor queries. Each constant is named after its query."""

from eventlens.plans.spec_sql import HOUR_END, preceding_max, floor_to, window_ends

_READINGS = f"""(
    SELECT *, CASE WHEN isfinite(temperature) THEN temperature END AS degrees, {preceding_max("epoch_s")} AS latest_s,
           row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS row_no
    FROM sensor_readings QUALIFY sensor_id IS NOT NULL
)"""

_TEN_SECOND_STATS = f"""
SELECT sensor_id, window_end_ms, count(*) AS cnt, avg(degrees) AS avg_temperature
FROM (SELECT *, {window_ends("epoch_s * 1000", 10_000, 10_000)} FROM {_READINGS})
"""

_MEDIAN_FROM_CLAUSE = f"""
FROM (SELECT *, {window_ends("epoch_s * 1000", 10_000, 5000)} FROM {_READINGS})
WHERE degrees IS NOT NULL AND (latest_s * 1000 >= window_end_ms + 62000) IS NOT TRUE
"""

SENSOR_WINDOW_STATS = f"{_TEN_SECOND_STATS} WHERE (latest_s * 1000 >= window_end_ms + 2000) IS NOT TRUE GROUP BY ALL"

SENSOR_WINDOW_STATS_SQL = f"{_TEN_SECOND_STATS} GROUP BY ALL"

SENSOR_SLIDING_MEDIAN = f"""
SELECT sensor_id, window_end_ms, count(*) AS cnt, median(degrees) AS median_temperature {_MEDIAN_FROM_CLAUSE} GROUP BY ALL
"""

FLEET_SLIDING_MEDIAN = f"""
SELECT window_end_ms, count(*) AS cnt, median(degrees) AS median_temperature {_MEDIAN_FROM_CLAUSE} GROUP BY ALL
"""

_ARRIVAL_MS = f"{floor_to('epoch_us(arrived_at)', 1000)} // 1000"

ARRIVAL_SLIDING_STATS = f"""
SELECT sensor_id, window_end_ms, count(*) AS cnt, avg(degrees) AS avg_temperature
FROM (SELECT *, {window_ends(_ARRIVAL_MS, 600_000, 300_000)} FROM {_READINGS}) GROUP BY ALL
"""

ARRIVAL_SESSIONS = f"""
WITH paused AS (
    SELECT *, arrival - lag(arrival) OVER (PARTITION BY sensor_id ORDER BY arrival) AS pause
    FROM (SELECT sensor_id, epoch_us(arrived_at) AS arrival FROM {_READINGS})
)
SELECT sensor_id, min(arrival) AS session_start_us, max(arrival) + 600000000 AS session_end_us, count(*) AS cnt
FROM (SELECT *, count(*) FILTER (pause > 600000000) OVER (PARTITION BY sensor_id ORDER BY arrival) AS n FROM paused)
GROUP BY sensor_id, n
"""

SENSOR_COUNT_WINDOWS = f"""
SELECT sensor_id, (row_no + 9) // 10 AS window_no, min(seq) AS first_seq, max(seq) AS last_seq,
       avg(degrees) AS avg_temperature
FROM {_READINGS} GROUP BY 1, 2 HAVING count(*) = 10
"""

SENSOR_SLIDING_COUNT_WINDOWS = f"""
SELECT sensor_id, row_no // 5 - 1 AS window_no, seq AS last_seq, min(degrees) OVER ten AS min_temperature,
       max(degrees) OVER ten AS max_temperature, avg(degrees) OVER ten AS avg_temperature
FROM {_READINGS}
WINDOW ten AS (PARTITION BY sensor_id ORDER BY seq ROWS 9 PRECEDING)
QUALIFY row_no >= 10 AND row_no % 5 = 0
"""

SENSOR_JUMP_ALERTS = f"""
SELECT seq, sensor_id, lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq) AS prev_temperature, temperature
FROM {_READINGS} WHERE degrees IS NOT NULL QUALIFY abs(temperature - prev_temperature) > 10
"""

SENSOR_SILENCE_ALERTS = f"""
SELECT sensor_id, epoch_s AS last_epoch_s,
       lead(epoch_s) OVER (PARTITION BY sensor_id ORDER BY epoch_s) AS resumed_epoch_s
FROM (SELECT DISTINCT sensor_id, epoch_s FROM {_READINGS} WHERE epoch_s IS NOT NULL)
QUALIFY coalesce(resumed_epoch_s, max(epoch_s) OVER ()) > epoch_s + 60
"""

SENSOR_MERGEABLE_STATS = f"""
SELECT sensor_id, {HOUR_END} AS window_end_ms, count(*) AS cnt, avg(degrees) AS avg_temperature,
       min(degrees) AS min_temperature, max(degrees) AS max_temperature
FROM {_READINGS} WHERE degrees IS NOT NULL AND epoch_s IS NOT NULL GROUP BY ALL
"""

SENSOR_DRIFT_MODELS = f"""
SELECT sensor_id, count(*) AS cnt, min(epoch_s) AS first_epoch_s, regr_slope(degrees, elapsed) * 3600 AS drift_per_hour,
       regr_intercept(degrees, elapsed) AS start_temperature
FROM (
    SELECT *, epoch_s - min(epoch_s) OVER (PARTITION BY sensor_id) AS elapsed
    FROM {_READINGS} WHERE degrees IS NOT NULL AND epoch_s IS NOT NULL
)
GROUP BY sensor_id HAVING max(elapsed) > 0
"""
