"""Shared expressions and CTEs for the DuckDB reference queries.

Each ``*_sql`` module defines the expected output of the corresponding jobs, favouring simple SQL
over scalability. Input tables are exposed as views of the same name. Tests compare both results.
"""

WHITESPACE_PATTERN = r"[\t-\r \x{85}\p{Z}]"
IS_FAILED = "(status IS DISTINCT FROM 200)"
IS_RETRYABLE = """(status IS NULL OR status IN
    (400, 401, 403, 404, 406, 408, 429, 451, 500, 502, 503, 504, 522, 524))"""
UTC_DAY = "CAST(timezone('UTC', timestamp) AS DATE)"
SERIES_KEY = "store, product, price_currency"
PAGE_KEY = "run_id, module, site_id, kind, page_no, url"

# DuckDB lacks Unicode compatibility decomposition (NFKD), so ligatures, superscripts, etc. are not normalized.
MATCH_NAME = (
    "trim(regexp_replace(lower(strip_accents(product)), '[^a-z0-9]+', ' ', 'g'))"
)
HAS_VALID_NAME = f"{MATCH_NAME} NOT IN ('', 'no name given')"

REQUESTS_CTE = "requests AS (SELECT DISTINCT * EXCLUDE (html) FROM page_captures)"

PRICED_CTE = f"""priced AS (
    SELECT *, {UTC_DAY} AS day,
           CASE WHEN isfinite(price_no_discount) AND price_no_discount > price AND price_no_discount <> 1000000
                THEN price_no_discount ELSE price END AS list_price
    FROM offer_history
    WHERE price_currency IN ('$', 'U$S') AND isfinite(price) AND price > 0)"""

CLOSES_CTE = f"""{PRICED_CTE},
closes AS (
    SELECT {SERIES_KEY}, day, price, list_price FROM priced
    QUALIFY row_number() OVER (PARTITION BY {SERIES_KEY}, day ORDER BY timestamp DESC, price, list_price DESC) = 1)"""

PRICE_STEPS_CTE = f"""{CLOSES_CTE},
steps AS (
    SELECT *, lag(day) OVER w AS previous_day, lag(price) OVER w AS old_price,
           lag(list_price) OVER w AS old_list_price, row_number() OVER w AS close_no
    FROM closes WINDOW w AS (PARTITION BY {SERIES_KEY} ORDER BY day))"""

RUN_OFFERS_CTE = """runs AS (SELECT *, row_number() OVER (ORDER BY started_at, run_id) AS run_no FROM crawl_runs),
run_offers AS (
    SELECT o.*, r.run_id, r.run_no
    FROM (SELECT *, (SELECT max(run_no) FROM runs WHERE started_at <= timestamp) AS found FROM offer_history) o
    LEFT JOIN runs r ON r.run_no = o.found)"""


def number(text: str) -> str:
    """Return a SQL expression that parses ``text`` as a plain decimal number, yielding null if invalid."""
    pattern = rf"^{WHITESPACE_PATTERN}*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)){WHITESPACE_PATTERN}*$"
    return f"TRY_CAST(regexp_extract({text}, '{pattern}', 1) AS DOUBLE)"
