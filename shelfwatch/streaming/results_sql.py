"""DuckDB reference queries for the streaming jobs' results after all input has been processed."""

from shelfwatch.plans.terms_sql import (
    IS_FAILED,
    PAGE_KEY,
    PRICED_CTE,
    REQUESTS_CTE,
    SERIES_KEY,
)

FETCH_HEALTH = f"""
WITH {REQUESTS_CTE}
SELECT module, to_timestamp(epoch_us(fetched_at) // 600000000 * 600) AS window_start, count(*) AS requests,
       count(*) FILTER {IS_FAILED} AS failed, count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (stored_at > fetched_at + INTERVAL 1 HOUR) AS late
FROM requests GROUP BY ALL
"""

ERROR_BUDGET_ALARMS = f"""
WITH {REQUESTS_CTE},
wrong AS (
    SELECT * FROM requests WHERE {IS_FAILED}
    QUALIFY row_number() OVER (PARTITION BY store, {PAGE_KEY} ORDER BY fetched_at, capture_id) = 1)
SELECT run_id, module, store, capture_id, fetched_at AS alarm_at, count(*) OVER shop AS bad_pages
FROM wrong WINDOW shop AS (PARTITION BY run_id, module, store)
QUALIFY row_number() OVER (shop ORDER BY fetched_at, capture_id) = 6
"""

CRAWL_SESSIONS = f"""
WITH {REQUESTS_CTE},
paused AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY store ORDER BY fetched_at) + INTERVAL 300 SECOND AS opens
    FROM requests),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY store ORDER BY fetched_at) AS burst FROM paused)
SELECT store, min(fetched_at) AS session_start, max(fetched_at) AS session_end, count(*) AS requests,
       count(*) FILTER {IS_FAILED} AS failed
FROM numbered GROUP BY store, burst
"""

RECORD_LOWS = f"""
WITH {PRICED_CTE}
SELECT *, min(price) OVER (PARTITION BY {SERIES_KEY} ORDER BY timestamp
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_low
FROM (SELECT {SERIES_KEY}, timestamp, min(price) AS price FROM priced GROUP BY ALL)
QUALIFY price < previous_low
"""
