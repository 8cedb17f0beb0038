"""Helpers for building small test tables and comparing results."""

import math
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelfwatch.sources.schemas import TABLE_SCHEMAS

START = datetime(2024, 1, 29, tzinfo=UTC)


def time_at(**offset):
    return START + timedelta(**offset)


def make_offer(product="Mesa", price=100.0, timestamp=START, store="Shop", **overrides):
    defaults = {
        "price_no_discount": price,
        "price_currency": "$",
        "installment_payment": 0.0,
        "installment_currency": "",
    }
    return {
        "store": store,
        "product": product,
        "price": price,
        "timestamp": timestamp,
        **defaults,
        **overrides,
    }


def make_capture(capture_id, html="", **overrides):
    page_no = overrides.get("page_no", 1)
    fetched_at = overrides.get("fetched_at", time_at(seconds=capture_id))
    source = {
        "run_id": 1,
        "site_id": 1,
        "module": "platform",
        "store": "Shop",
        "kind": "list",
        "page_no": page_no,
    }
    request = {
        "url": f"https://shop.example/{page_no}",
        "attempt": 1,
        "status": 200,
        "fetched_at": fetched_at,
    }
    return {
        "capture_id": capture_id,
        "html": html,
        "stored_at": fetched_at,
        **source,
        **request,
        **overrides,
    }


def platform_card(name, price="100", available="1"):
    return (
        f'<div data-disp="{available}"><a class="tit" href="/{name}">{name}</a><strong class="precio venta">'
        f'<span class="sim">UYU</span><span class="monto">{price}</span></strong></div>'
    )


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))


def make_df(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(data_dir, **tables):
    """Write every input table to ``data_dir`` as Parquet. Tables that are not provided are written empty."""
    Path(data_dir, "shop_lists").mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def load(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_priced_offers(data_dir):
    offers = load(data_dir, "offer_history")
    return [
        row
        for row in offers
        if row["price_currency"] in ("$", "U$S") and 0 < (row["price"] or 0) < math.inf
    ]


def as_arrow(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def collect_rows(result):
    return as_arrow(result).to_pylist()


def submit_jobs(spark, data_dir, jobs):
    """Yield a dict of futures by job, for use in a fixture. Small jobs mostly wait, so they share the session concurrently."""
    pool = ThreadPoolExecutor(4)
    yield {
        job: pool.submit(lambda job: job(spark, data_dir).toArrow(), job)
        for job in jobs
    }
    pool.shutdown(cancel_futures=True)


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution, one operator per line."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    plan = plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    return [line for line in plan.treeString().splitlines() if line.strip()]


def run_sql(data_dir, query):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def select_keys(row, *keys):
    return {key: row[key] for key in keys}


def _sort_key(row):
    """Return a sort key with non-float values first, so that floating-point error can't reorder the rows."""
    values = [row[name] for name in sorted(row)]
    non_floats = [
        repr(v.timestamp() if isinstance(v, datetime) else v)
        for v in values
        if not isinstance(v, float)
    ]
    return non_floats, [f"{v + 0.0:.9g}" for v in values if isinstance(v, float)]


def _same_value(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual, expected):
    """Assert that both inputs have the same rows, including duplicates, in any order. Either may be a DataFrame."""
    actual, expected = (
        sorted(r if isinstance(r, list) else collect_rows(r), key=_sort_key)
        for r in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _same_value(actual_row[name], expected_row[name]) for name in actual_row
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result, data_dir, query):
    """Assert that ``result`` matches the query's columns, types and rows, and return the row count."""
    actual = as_arrow(result)
    expected = run_sql(data_dir, query)

    def normalize_schema(table):
        return [
            (field.name, str(field.type).removeprefix("large_").split("[")[0])
            for field in table.schema
        ]

    assert normalize_schema(actual) == normalize_schema(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
    return len(actual)
