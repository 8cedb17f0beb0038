"""DuckDB reference queries for the jobs in ``cards`` that do not parse HTML."""

from shelfwatch.plans.terms_sql import number


def _apply_replacements_sql(text: str, steps_column: str) -> str:
    """Build a SQL expression that applies the replacements in ``steps_column`` to ``text``."""
    valid_steps = f"[s FOR s IN {steps_column} IF s.find <> '' AND s.put IS NOT NULL]"
    reducer = "lambda done, s: {'find': '', 'put': replace(done.put, s.find, s.put)}"
    replaced = (
        f"list_reduce([{{'find': '', 'put': {text}}}] || {valid_steps}, {reducer}).put"
    )
    return f"CASE WHEN {steps_column} IS NOT NULL THEN {replaced} END"


_CARDS_WITH_RULES_CTE = f"""marked AS (
    SELECT *, coalesce(currency_raw, price_raw) AS marks
    FROM (SELECT DISTINCT * FROM raw_cards) LEFT JOIN cleaning_rules USING (module)),
ruled AS (
    SELECT *, {number(_apply_replacements_sql("price_raw", "price_steps"))} AS rule_price,
           coalesce([m.put FOR m IN currency_marks
                     IF m.find <> '' AND m.put IS NOT NULL AND contains(marks, m.find)][1],
                    default_currency) AS rule_currency
    FROM marked)"""

CLEANED_CARDS_CTE = f"""{_CARDS_WITH_RULES_CTE},
typed AS (
    SELECT card_id, run_id, r.module, r.store, site_id, page_no, pos,
           {_apply_replacements_sql("name_raw", "name_steps")} AS product, rule_price AS price,
           CASE WHEN list_raw IS NULL THEN rule_price
                ELSE {number(_apply_replacements_sql("list_raw", "price_steps"))} END AS price_no_discount,
           rule_currency AS price_currency, coalesce(link_prefix, '') || href_raw AS url,
           try_strptime(captured_text, '%m/%d/%Y %H:%M:%S') AS clock,
           CASE WHEN strftime(clock, '%m/%d/%Y %H:%M:%S') = captured_text THEN timezone('UTC', clock) END AS timestamp
    FROM ruled r LEFT JOIN site_catalog USING (site_id)),
cleaned AS (
    SELECT *, CASE WHEN module NOT IN (SELECT module FROM cleaning_rules) THEN 'no_rule'
                   WHEN product IS NULL THEN 'no_name' WHEN price IS NULL THEN 'bad_price'
                   WHEN price_no_discount IS NULL THEN 'bad_list_price'
                   WHEN price_currency IS NULL THEN 'no_currency' WHEN timestamp IS NULL THEN 'bad_time' END AS error
    FROM typed)"""

RAW_CARD_CLEANING = f"""
WITH {CLEANED_CARDS_CTE}
SELECT card_id, run_id, module, store, product, price, price_no_discount, price_currency, url, timestamp, error
FROM cleaned
"""

DUPLICATE_DROP_COUNTS = f"""
WITH {CLEANED_CARDS_CTE}
SELECT run_id, module, count(*) AS cards,
       count(*) - count(DISTINCT (product, price, price_no_discount)) AS dropped,
       count(*) - count(DISTINCT (product, price, price_no_discount, store)) AS dropped_within_store,
       count(*) - count(DISTINCT (product, price, price_no_discount, store, url)) AS dropped_with_url
FROM cleaned WHERE error IS NULL GROUP BY ALL
"""

PRICE_FORMAT_AUDIT = f"""
WITH {_CARDS_WITH_RULES_CTE},
amounts AS (
    SELECT *, rtrim(regexp_extract(price_raw, '[0-9][0-9.,]*'), '.,') AS amount,
           regexp_replace(amount, '[.,]([0-9][0-9]?)$', '#\\1') AS with_mark
    FROM ruled WHERE price_steps IS NOT NULL AND regexp_matches(price_raw, '[0-9]')),
inferred AS (SELECT *, TRY_CAST(translate(with_mark, '#.,', '.') AS DOUBLE) AS inferred_price FROM amounts)
SELECT card_id, module, store, price_raw, rule_price, inferred_price,
       CASE WHEN rule_price IS NULL THEN 'rejected' ELSE 'misread' END AS finding
FROM inferred WHERE rule_price IS DISTINCT FROM inferred_price
"""

CURRENCY_AUDIT = f"""
WITH {_CARDS_WITH_RULES_CTE},
judged AS (
    SELECT module, store, coalesce(rule_currency, 'none') AS assigned,
           CASE WHEN marks ILIKE '%U$S%' OR marks ILIKE '%US$%' OR marks ILIKE '%USD%' THEN 'U$S'
                WHEN marks ILIKE '%R$%' OR marks ILIKE '%EUR%' THEN 'other'
                WHEN marks ILIKE '%$%' OR marks ILIKE '%UYU%' THEN '$' ELSE 'none' END AS shown
    FROM ruled WHERE price_steps IS NOT NULL AND price_raw IS NOT NULL)
SELECT *, count(*) AS cards, assigned <> shown AND 'none' NOT IN (assigned, shown) AS conflict
FROM judged GROUP BY module, store, assigned, shown
"""
