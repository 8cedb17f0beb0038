"""DuckDB SQL equivalents of the comparison jobs in ``market``."""

from shelfwatch.plans.terms_sql import (
    CLOSES_CTE,
    MATCH_NAME,
    PRICE_STEPS_CTE,
    HAS_VALID_NAME,
)

CHEAPEST_STORE = f"""
WITH {CLOSES_CTE},
quotes AS (
    SELECT {MATCH_NAME} AS match_name, price_currency, day, store, min(price) AS price
    FROM closes WHERE {HAS_VALID_NAME} GROUP BY ALL)
SELECT match_name, price_currency, day, count(*) AS stores, min(price) AS lowest, median(price) AS median_price,
       max(price) AS highest, first(store ORDER BY price, store) AS best_store
FROM quotes GROUP BY ALL HAVING count(*) >= 2
"""

PRICE_CUT_RESPONSES = f"""
WITH {PRICE_STEPS_CTE},
cut AS (SELECT *, {MATCH_NAME} AS match_name FROM steps WHERE price < old_price AND {HAS_VALID_NAME}),
waits AS (
    SELECT store, (SELECT min(f.day - c.day) FROM cut f
                   WHERE f.match_name = c.match_name AND f.price_currency = c.price_currency
                     AND f.store <> c.store AND f.day - c.day BETWEEN 1 AND 7) AS wait
    FROM cut c)
SELECT store, count(*) AS cuts, count(wait) AS followed, avg(wait) AS mean_lag_days FROM waits GROUP BY ALL
"""

CLOSEST_COMPETITORS = f"""
WITH ranges AS (
    SELECT * FROM (SELECT DISTINCT store, {MATCH_NAME} AS match_name FROM offer_history WHERE {HAS_VALID_NAME})
    QUALIFY count(*) OVER (PARTITION BY match_name) <= 100),
sized AS (SELECT *, count(*) OVER (PARTITION BY store) AS names FROM ranges)
SELECT a.store, CAST(row_number() OVER (PARTITION BY a.store ORDER BY count(*) DESC, b.store) AS INTEGER) AS place,
       b.store AS rival, count(*) AS shared, count(*) / a.names AS overlap
FROM sized a JOIN ranges b ON a.match_name = b.match_name AND a.store <> b.store
GROUP BY a.store, b.store, a.names QUALIFY place <= 3
"""
