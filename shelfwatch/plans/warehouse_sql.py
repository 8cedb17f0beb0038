"""DuckDB reference queries for the jobs in ``warehouse``."""

from shelfwatch.plans.cards_sql import CLEANED_CARDS_CTE
from shelfwatch.plans.terms_sql import RUN_OFFERS_CTE, WHITESPACE_PATTERN, UTC_DAY

WAREHOUSE_APPEND = f"""
WITH {CLEANED_CARDS_CTE},
warehouse AS (
    SELECT store, price, timestamp FROM offer_history
    UNION ALL
    SELECT store, price, timestamp FROM cleaned WHERE error IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id, module, CASE WHEN module <> 'platform' THEN store END, product, price, price_no_discount
        ORDER BY site_id, page_no, pos, card_id) = 1)
SELECT store, {UTC_DAY} AS day, count(*) AS offers, coalesce(sum(price) FILTER (isfinite(price)), 0) AS price_sum
FROM warehouse GROUP BY ALL
"""

DAILY_CSV_EXPORT = f"""
SELECT strftime({UTC_DAY}, '%m%d%Y') AS file_day, store, product,
       nullif(price, 'NaN'::DOUBLE) AS price, nullif(price_no_discount, 'NaN'::DOUBLE) AS price_no_discount,
       coalesce(price_currency, '') AS price_currency, installments,
       nullif(installment_payment, 'NaN'::DOUBLE) AS installment_payment,
       coalesce(installment_currency, '') AS installment_currency, nullif(url, '') AS url,
       date_trunc('second', timestamp) AS timestamp
FROM offer_history WHERE {UTC_DAY} = (SELECT max({UTC_DAY}) FROM offer_history)
"""

CURRENT_OFFER_UPSERT = """
SELECT store, product, price, price_no_discount, price_currency, url,
       min(timestamp) OVER (PARTITION BY store, product) AS first_seen, timestamp AS last_seen
FROM offer_history
QUALIFY row_number() OVER (
    PARTITION BY store, product
    ORDER BY timestamp DESC, price NULLS LAST, price_no_discount NULLS LAST,
             price_currency NULLS LAST, url NULLS LAST) = 1
"""

HISTORY_COMPACTION = f"""
WITH {RUN_OFFERS_CTE}
SELECT run_id, store, product, nullif(price, 'NaN'::DOUBLE) AS price,
       nullif(price_no_discount, 'NaN'::DOUBLE) AS price_no_discount, price_currency, url,
       min(timestamp) AS timestamp, count(*) AS copies
FROM run_offers GROUP BY ALL
"""

HISTORY_RELABEL = """
SELECT store AS old_store, coalesce(store_name, store) AS new_store, store_name IS NOT NULL AS mapped,
       count(*) AS offers, max(timestamp) AS last_seen
FROM offer_history LEFT JOIN store_labels ON store = style_label
WHERE store_name IS NOT NULL OR starts_with(store, 'background-image')
GROUP BY ALL
"""

HISTORY_VALIDATION = f"""
WITH tested AS (
    SELECT store, count(*) OVER (PARTITION BY store) AS total, [
        CASE WHEN regexp_full_match(product, '{WHITESPACE_PATTERN}*') OR product = 'No name given' THEN 'no_name' END,
        CASE WHEN price IS NULL OR NOT isfinite(price) OR price <= 0 THEN 'no_price' END,
        CASE WHEN isfinite(price) AND isfinite(price_no_discount) AND price_no_discount < price
             THEN 'list_below_price' END,
        CASE WHEN price_no_discount = 1000000 THEN 'list_sentinel' END,
        CASE WHEN coalesce(price_currency, '') NOT IN ('$', 'U$S') THEN 'unknown_currency' END,
        CASE WHEN coalesce(url, '') = '' THEN 'no_url' END] AS broken
    FROM offer_history)
SELECT store, rule, count(*) AS violations, count(*) / total AS share
FROM (SELECT store, total, unnest(broken) AS rule FROM tested)
WHERE rule IS NOT NULL GROUP BY store, rule, total
"""

ASSORTMENT_CHANGES = f"""
WITH {RUN_OFFERS_CTE},
ranges AS (
    SELECT store, run_id, run_no, list(DISTINCT product) AS names
    FROM run_offers WHERE run_id IS NOT NULL GROUP BY ALL),
debuts AS (
    SELECT store, run_no, count(*) AS fresh
    FROM (SELECT store, product, min(run_no) AS run_no FROM run_offers GROUP BY ALL) GROUP BY ALL),
compared AS (
    SELECT *, coalesce(lag(names) OVER (PARTITION BY store ORDER BY run_no), []) AS earlier
    FROM ranges LEFT JOIN debuts USING (store, run_no))
SELECT store, run_id, len(names) AS products, coalesce(fresh, 0) AS added,
       len(names) - len(list_intersect(names, earlier)) - coalesce(fresh, 0) AS returned,
       len(earlier) - len(list_intersect(names, earlier)) AS removed
FROM compared
"""

SNAPSHOT_GAPS = f"""
WITH {RUN_OFFERS_CTE},
loads AS (SELECT store, run_no, count(*) AS n FROM run_offers WHERE run_id IS NOT NULL GROUP BY ALL),
stores AS (SELECT store, min(run_no) AS debut, CAST(median(n) AS DOUBLE) AS usual FROM loads GROUP BY ALL)
SELECT store, run_id, coalesce(n, 0) AS offers, usual,
       CASE WHEN n IS NULL THEN 'missing' WHEN n < usual / 2 THEN 'thin' ELSE 'swollen' END AS finding
FROM stores JOIN runs ON run_no BETWEEN debut AND (SELECT max(run_no) FROM loads)
LEFT JOIN loads USING (store, run_no)
WHERE n IS NULL OR n < usual / 2 OR n > usual * 1.5
"""
