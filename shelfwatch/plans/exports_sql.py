"""DuckDB reference queries for the jobs in ``exports``."""

from shelfwatch.plans.terms_sql import UTC_DAY

SINGLE_FILE_EXPORT = f"""
SELECT store, {UTC_DAY} AS day, count(*) AS offers, coalesce(sum(price) FILTER (isfinite(price)), 0) AS price_sum
FROM offer_history GROUP BY ALL
"""
