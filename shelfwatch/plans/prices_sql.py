"""DuckDB SQL equivalents of the exact (non-approximate) jobs in ``prices``."""

from shelfwatch.plans.terms_sql import CLOSES_CTE, SERIES_KEY, PRICE_STEPS_CTE

PRICE_CHANGES = f"""
WITH {PRICE_STEPS_CTE}
SELECT {SERIES_KEY}, day, previous_day, old_price, price AS new_price, price / old_price AS price_ratio
FROM steps WHERE price <> old_price
"""

PRICE_OUTLIERS = f"""
WITH {CLOSES_CTE},
judged AS (SELECT {SERIES_KEY}, median(price) AS median_price FROM closes GROUP BY ALL HAVING count(*) >= 5)
SELECT {SERIES_KEY}, day, price, median_price, CASE WHEN price > median_price THEN 'high' ELSE 'low' END AS direction
FROM closes JOIN judged USING ({SERIES_KEY})
WHERE price >= 10 * median_price OR median_price >= 10 * price
"""

REPRICING_FREQUENCY = f"""
WITH {PRICE_STEPS_CTE}
SELECT store, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS comparisons,
       count(*) FILTER (price > old_price) AS rises, count(*) FILTER (price < old_price) AS cuts,
       median(abs(price - old_price) / old_price) FILTER (price <> old_price) AS median_size
FROM steps WHERE old_price IS NOT NULL GROUP BY ALL
"""

PRICES_IN_PESOS = f"""
WITH {CLOSES_CTE},
rates AS (SELECT * FROM fx_rates WHERE isfinite(pesos_per_dollar) AND pesos_per_dollar > 0),
dated AS (
    SELECT *, (SELECT max(rate_date) FROM rates WHERE rate_date <= day AND price_currency = 'U$S') AS rate_date
    FROM closes)
SELECT {SERIES_KEY}, day, price, rate_date,
       CASE WHEN price_currency = '$' THEN price ELSE price * pesos_per_dollar END AS price_pesos
FROM dated LEFT JOIN rates USING (rate_date)
"""

PRICE_INTERVALS = f"""
WITH {PRICE_STEPS_CTE},
stretches AS (
    SELECT *, close_no - row_number() OVER (PARTITION BY {SERIES_KEY}, price, list_price ORDER BY day) AS stretch
    FROM steps)
SELECT {SERIES_KEY}, min(day) AS valid_from, lead(min(day)) OVER (PARTITION BY {SERIES_KEY} ORDER BY min(day)) AS valid_to,
       max(day) AS last_seen, price, list_price, count(*) AS closes
FROM stretches GROUP BY {SERIES_KEY}, price, list_price, stretch
"""

STORE_PRICE_INDEX = f"""
WITH {PRICE_STEPS_CTE},
days AS (
    SELECT *, lag(day) OVER (PARTITION BY store ORDER BY day) AS previous_day
    FROM (SELECT DISTINCT store, day FROM closes)),
links AS (
    SELECT store, day, count(price) AS matched, coalesce(exp(avg(ln(price / old_price))), 1) AS link
    FROM days LEFT JOIN steps USING (store, day, previous_day) GROUP BY ALL)
SELECT *, 100 * product(link) OVER (PARTITION BY store ORDER BY day) AS price_index FROM links
"""

MARKET_PRICE_INDEX = f"""
WITH {CLOSES_CTE},
weekly AS (
    SELECT {SERIES_KEY}, CAST(date_trunc('week', day) AS DATE) AS week, avg(ln(price)) AS level FROM closes GROUP BY ALL),
ratios AS (
    SELECT price_currency, a.week AS base, b.week, avg(b.level - a.level) AS ratio
    FROM weekly a JOIN weekly b USING ({SERIES_KEY}) GROUP BY ALL),
origins AS (SELECT price_currency, min(week) AS base FROM weekly GROUP BY ALL),
levels AS (
    SELECT o.price_currency, onward.week, 100 * exp(avg(outward.ratio + onward.ratio)) AS price_index
    FROM origins o JOIN ratios outward USING (price_currency, base)
    JOIN ratios onward ON onward.price_currency = o.price_currency AND onward.base = outward.week
    GROUP BY ALL)
SELECT price_currency, week, count(*) AS series_count, price_index
FROM weekly LEFT JOIN levels USING (price_currency, week) GROUP BY ALL
"""

DISCOUNT_ROLLUP = f"""
WITH {CLOSES_CTE},
weekly AS (SELECT *, CAST(date_trunc('week', day) AS DATE) AS week FROM closes)
SELECT CASE grouping(week, store) WHEN 0 THEN 'week_store' WHEN 1 THEN 'week' WHEN 2 THEN 'store'
                                  ELSE 'all' END AS level,
       week, store, count(*) AS closes, count(*) FILTER (list_price > price) AS discounted,
       avg(1 - price / list_price) FILTER (list_price > price) AS mean_depth
FROM weekly GROUP BY CUBE (week, store) HAVING count(*) > 0
"""

TOP_DISCOUNTS = f"""
WITH {CLOSES_CTE}
SELECT day, price_currency,
       CAST(row_number() OVER (PARTITION BY day, price_currency ORDER BY price / list_price, store, product)
            AS INTEGER) AS place,
       store, product, price, list_price, price / list_price AS paid_share
FROM closes WHERE list_price > price QUALIFY place <= 20
"""

INFLATED_LIST_PRICES = f"""
WITH {PRICE_STEPS_CTE}
SELECT {SERIES_KEY}, s.day, s.price, s.list_price, max(c.price) AS prior_high, min(c.price) AS prior_low,
       s.price >= min(c.price) AS no_saving
FROM steps s JOIN closes c USING ({SERIES_KEY})
WHERE s.list_price > s.price AND old_list_price = old_price AND s.day - c.day BETWEEN 1 AND 30
GROUP BY {SERIES_KEY}, s.day, s.price, s.list_price HAVING s.list_price > max(c.price)
"""

SALE_EPISODES = f"""
WITH {PRICE_STEPS_CTE},
stretches AS (
    SELECT *, close_no - row_number() OVER (PARTITION BY {SERIES_KEY} ORDER BY day) AS stretch
    FROM steps WHERE list_price > price),
sales AS (
    SELECT {SERIES_KEY}, min(day) AS first_day, max(day) AS last_day, count(*) AS closes, min(price) AS lowest_price,
           min(close_no) - 1 AS before_no, max(close_no) + 1 AS after_no
    FROM stretches GROUP BY {SERIES_KEY}, stretch)
SELECT {SERIES_KEY}, first_day, last_day, closes, lowest_price, price_before, price_after
FROM sales
LEFT JOIN (SELECT {SERIES_KEY}, close_no AS before_no, price AS price_before FROM steps) USING ({SERIES_KEY}, before_no)
LEFT JOIN (SELECT {SERIES_KEY}, close_no AS after_no, price AS price_after FROM steps) USING ({SERIES_KEY}, after_no)
"""
