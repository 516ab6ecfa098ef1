"""Reference DuckDB SQL defining the expected results of the page queries. Each constant is named after its query."""

from eventlens.plans.spec_sql import LOG_LINES_CTES, floor_to, window_ends

# ``behind_ms`` is the view's lateness: the maximum event time seen before it arrived, minus the window end.
_WINDOWED_CTES = f"""{LOG_LINES_CTES},
windowed AS (
    SELECT *, coalesce(latest_ms - window_end_ms, 0) AS behind_ms
    FROM (SELECT seq, url, latest_ms, {window_ends("event_ms", 600_000, 5000)} FROM page_views)
)"""

_TRANSITION_CTES = f"""{LOG_LINES_CTES},
steps AS (
    SELECT *, lag(url) OVER visitor AS from_url, event_ms - lag(event_ms) OVER visitor AS pause_ms
    FROM page_views WINDOW visitor AS (PARTITION BY ip ORDER BY event_ms, seq)
), links AS (
    SELECT from_url, url AS to_url, count(*) AS moves
    FROM steps WHERE pause_ms <= 600000 AND from_url <> url GROUP BY ALL
)"""

HOT_PAGES = f"""
WITH {_WINDOWED_CTES}
SELECT window_end_ms, row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, url)::INT AS rank_no, url, cnt
FROM (SELECT window_end_ms, url, count(*) AS cnt FROM windowed WHERE behind_ms < 6000 GROUP BY ALL)
QUALIFY rank_no <= 5
"""

HOT_PAGES_LATE_REQUESTS = f"""
WITH {LOG_LINES_CTES}
SELECT seq, ip, user_id, event_ms, http_method, url FROM page_views
WHERE latest_ms >= {floor_to("event_ms", 5000)} + 600000 + 6000
"""

PAGE_COUNT_REVISIONS = f"""
WITH {_WINDOWED_CTES}
SELECT seq, url, window_end_ms, count(*) OVER (PARTITION BY url, window_end_ms ORDER BY seq) AS cnt
FROM windowed QUALIFY behind_ms BETWEEN 1000 AND 5000
"""

HOT_PAGES_LIVE_RANKINGS = f"""
WITH {_WINDOWED_CTES},
taken AS (
    SELECT window_end_ms, url, window_end_ms + greatest(behind_ms, 0) AS due FROM windowed WHERE behind_ms < 6000
), counts AS (
    SELECT window_end_ms, as_of_ms, url, count(*) AS cnt
    FROM taken JOIN (SELECT DISTINCT window_end_ms, due AS as_of_ms FROM taken) USING (window_end_ms)
    WHERE due <= as_of_ms GROUP BY ALL
)
SELECT window_end_ms, as_of_ms,
       row_number() OVER (PARTITION BY window_end_ms, as_of_ms ORDER BY cnt DESC, url)::INT AS rank_no, url, cnt
FROM counts QUALIFY rank_no <= 5
"""

PAGE_VIEW_COUNTS = f"WITH {_WINDOWED_CTES} SELECT url, window_end_ms, count(*) AS cnt FROM windowed GROUP BY ALL"

SITE_SECTION_TRAFFIC = f"""
WITH {LOG_LINES_CTES}
SELECT regexp_extract(url, '^[^/?]*/([^/?]*)', 1) AS section, {floor_to("event_ms", 600_000)} + 600000 AS window_end_ms,
       count(*) AS views, count(DISTINCT ip) AS visitors
FROM page_views GROUP BY ALL
"""

LANDING_PAGE_STATS = f"""
WITH {_TRANSITION_CTES},
numbered AS (
    SELECT *, count(*) FILTER (pause_ms > 600000) OVER (PARTITION BY ip ORDER BY event_ms, seq) AS visit FROM steps
), visits AS (
    SELECT first(url ORDER BY event_ms, seq) AS landing_url, count(*) AS size,
           max(event_ms) - min(event_ms) AS length_ms
    FROM numbered GROUP BY ip, visit
)
SELECT landing_url, count(*) AS visits, count(*) FILTER (size = 1) AS bounces, sum(size)::BIGINT AS views,
       (sum(length_ms) // 1000)::BIGINT AS total_seconds
FROM visits GROUP BY landing_url
"""

PAGE_TRANSITIONS = f"WITH {_TRANSITION_CTES} SELECT *, moves / sum(moves) OVER (PARTITION BY from_url) AS move_share FROM links"

PAGE_CLICK_DEPTH = f"""
WITH RECURSIVE {_TRANSITION_CTES},
levels(click_depth, frontier, seen) AS (
    SELECT 0, ['/'], ['/']
    UNION ALL
    SELECT click_depth + 1, list(DISTINCT to_url), seen || list(DISTINCT to_url)
    FROM levels JOIN links ON list_contains(frontier, from_url) AND NOT list_contains(seen, to_url)
    GROUP BY click_depth, seen
)
SELECT url, click_depth
FROM (SELECT DISTINCT url FROM page_views)
LEFT JOIN (SELECT click_depth, unnest(frontier) AS url FROM levels) USING (url)
"""
