"""DuckDB reference queries for the jobs in ``crawl``."""

from shelfwatch.plans.terms_sql import IS_FAILED, PAGE_KEY, REQUESTS_CTE, IS_RETRYABLE

_SITES_CTE = """sites AS (
    SELECT *, string_split(url_template, '{}') AS pieces, coalesce(args, []) AS given,
           CASE paging
               WHEN 'closed' THEN generate_series(coalesce(first_page, 1), last_page)
               WHEN 'listed' THEN list_distinct(page_list)
               WHEN 'single' THEN [1]
               WHEN 'open' THEN [coalesce(first_page, 0)]
               WHEN 'discovered' THEN [0]
           END AS page_numbers
    FROM site_catalog)"""

PAGE_FRONTIER = f"""
WITH {_SITES_CTE},
numbered AS (SELECT *, CAST(unnest(page_numbers) AS INTEGER) AS page_no FROM sites),
filled AS (SELECT *, list_append(given, CAST(page_no AS VARCHAR)) AS fillers FROM numbered)
SELECT site_id, page_no, module, store,
       array_to_string([pieces[i] || CASE WHEN i < len(pieces) THEN coalesce(fillers[i], '') ELSE '' END
                        FOR i IN generate_series(1, len(pieces))], '') AS url
FROM filled WHERE len(pieces) - 1 <= len(fillers)
"""

CATALOG_VALIDATION = f"""
WITH {_SITES_CTE}
SELECT site_id, 'bad_paging' AS problem, store FROM sites
WHERE paging NOT IN ('closed', 'listed', 'open', 'discovered', 'single')
UNION ALL SELECT site_id, 'bad_policy', store FROM sites
WHERE on_error NOT IN ('ignore', 'skip', 'break', 'fail', 'budget')
UNION ALL SELECT site_id, 'bad_url', store FROM sites
WHERE NOT (starts_with(url_template, 'http://') OR starts_with(url_template, 'https://'))
UNION ALL SELECT site_id, 'no_pages', store FROM sites
WHERE paging IN ('closed', 'listed') AND coalesce(len(page_numbers), 0) = 0
UNION ALL SELECT site_id, 'unfilled_placeholder', store FROM sites WHERE len(pieces) - 1 >= len(given) + 2
UNION ALL SELECT site_id, 'page_ignored', store FROM sites
WHERE len(pieces) - 1 <= len(given) AND (paging = 'open' OR len(page_numbers) > 1)
UNION ALL SELECT site_id, 'duplicate', store FROM sites
QUALIFY row_number() OVER (PARTITION BY module, store, url_template, given ORDER BY site_id) > 1
"""

REFETCH_LIST = f"""
WITH {REQUESTS_CTE},
owed AS (SELECT *, unnest((SELECT list(DISTINCT run_id) FROM requests)) AS run_id FROM ({PAGE_FRONTIER})),
fetched AS (
    SELECT run_id, site_id, page_no, url, status, count(*) OVER page AS n, bool_and({IS_FAILED}) OVER page AS unlucky
    FROM requests WINDOW page AS (PARTITION BY run_id, site_id, page_no, url)
    QUALIFY row_number() OVER (page ORDER BY fetched_at DESC, capture_id DESC) = 1)
SELECT run_id, site_id, page_no, store, url,
       CASE WHEN n IS NULL THEN 'never_fetched' ELSE 'retryable' END AS reason,
       coalesce(n, 0) AS tries, status AS last_status
FROM owed LEFT JOIN fetched USING (run_id, site_id, page_no, url)
WHERE n IS NULL OR (unlucky AND {IS_RETRYABLE})
"""

OPEN_PAGING_EXTENT = f"""
WITH {REQUESTS_CTE},
finals AS (
    SELECT run_id, site_id, page_no, status, coalesce(first_page, 0) AS origin
    FROM requests JOIN site_catalog USING (site_id) WHERE kind = 'list' AND paging = 'open'
    QUALIFY row_number() OVER (PARTITION BY run_id, site_id, page_no ORDER BY fetched_at DESC, capture_id DESC) = 1),
listings AS (
    SELECT run_id, site_id, origin, list(page_no) AS seen, coalesce(list(page_no) FILTER (status = 200), []) AS good
    FROM finals GROUP BY ALL),
stops AS (
    SELECT *, CAST(list_min([p FOR p IN generate_series(origin, origin + len(good)) IF NOT list_contains(good, p)])
                   AS INTEGER) AS stop_page
    FROM listings)
SELECT s.run_id, s.site_id, stop_page - s.origin AS good_pages, stop_page,
       CASE WHEN f.page_no IS NULL THEN 'unfinished' ELSE 'ended' END AS state, f.status AS stop_status,
       len([p FOR p IN seen IF p > stop_page]) AS pages_beyond
FROM stops s LEFT JOIN finals f ON f.run_id = s.run_id AND f.site_id = s.site_id AND f.page_no = stop_page
"""

LATEST_CAPTURE_PER_URL = """
SELECT run_id, url, capture_id, status, fetched_at, length(html) AS html_chars,
       count(DISTINCT capture_id) OVER (PARTITION BY run_id, url) AS captures
FROM page_captures
QUALIFY row_number() OVER (PARTITION BY run_id, url ORDER BY fetched_at DESC, capture_id DESC) = 1
"""

RETRY_RESOLUTION = f"""
WITH {REQUESTS_CTE},
ordered AS (
    SELECT *, {IS_RETRYABLE} AS again, row_number() OVER (page ORDER BY fetched_at, capture_id) AS place,
           count(*) OVER page AS total, min(fetched_at) OVER page AS began
    FROM requests WINDOW page AS (PARTITION BY {PAGE_KEY}))
SELECT capture_id, run_id, site_id, page_no, url,
       CASE WHEN status = 200 THEN 'ok' WHEN NOT again THEN 'other_status'
            WHEN total >= 5 THEN 'gave_up' ELSE 'pending' END AS outcome,
       status, CAST(place AS INTEGER) AS tries, (epoch_us(fetched_at) - epoch_us(began)) / 1e6 AS waited_seconds
FROM ordered WHERE place <= 5
QUALIFY row_number() OVER (PARTITION BY {PAGE_KEY} ORDER BY again, CASE WHEN again THEN -place ELSE place END) = 1
"""

PAGE_GATE = f"""
WITH {REQUESTS_CTE},
finals AS (
    SELECT * FROM requests WHERE kind = 'list'
    QUALIFY row_number() OVER (PARTITION BY {PAGE_KEY} ORDER BY fetched_at DESC, capture_id DESC) = 1),
in_context AS (
    SELECT *, bool_or({IS_FAILED}) OVER (PARTITION BY run_id, module, site_id ORDER BY page_no) AS broken,
           bool_or({IS_RETRYABLE}) OVER shop AS any_retryable, count(*) OVER shop - count(status) OVER shop AS unanswered
    FROM finals WINDOW shop AS (PARTITION BY run_id, module, store))
SELECT capture_id, run_id, site_id, page_no,
       CASE on_error
           WHEN 'ignore' THEN 'parse'
           WHEN 'skip' THEN CASE WHEN {IS_FAILED} THEN 'failed' ELSE 'parse' END
           WHEN 'break' THEN CASE WHEN {IS_FAILED} THEN 'failed' WHEN broken THEN 'cut' ELSE 'parse' END
           WHEN 'fail' THEN CASE WHEN any_retryable THEN 'store_lost' ELSE 'parse' END
           WHEN 'budget' THEN CASE WHEN unanswered >= 6 THEN 'store_lost'
                                   WHEN status IS NULL THEN 'failed' ELSE 'parse' END
           ELSE 'no_policy'
       END AS verdict
FROM in_context LEFT JOIN site_catalog USING (site_id)
WHERE paging IS DISTINCT FROM 'discovered'
"""

PAGE_REVISIONS = """
WITH newest AS (
    SELECT *, count(DISTINCT capture_id) OVER (PARTITION BY run_id, url) AS captures FROM page_captures
    QUALIFY row_number() OVER (PARTITION BY run_id, url ORDER BY fetched_at DESC, capture_id DESC) = 1)
SELECT run_id, url, capture_id, status, fetched_at, captures,
       CASE WHEN lag(run_id) OVER runs IS NULL THEN 'first'
            WHEN lag(status) OVER runs IS DISTINCT FROM status OR lag(html) OVER runs IS DISTINCT FROM html
            THEN 'changed' ELSE 'unchanged' END AS revision
FROM newest WINDOW runs AS (PARTITION BY url ORDER BY run_id)
"""
