"""Test idempotency, partitioning and failure recovery of loads into an externally owned table."""

from itertools import count

import pytest
from pyspark.sql import functions as F

from shelfwatch.functions.times import utc_day
from shelfwatch.plans import marketplace, snapshots, warehouse
from shelfwatch.sinks.folders import FileSystemClient
from shelfwatch.sinks.offer_table import OfferTable, IncompatibleTableError
from shelfwatch.sources.schemas import OFFER_SCHEMA
from tests.support import (
    time_at,
    make_capture,
    make_df,
    make_offer,
    platform_card,
    write_tables,
)

TABLE_COUNTER = count()
COLUMNS_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in OFFER_SCHEMA
)
PREEXISTING_ROWS = [("Owned", "2024-01-29", "mine")]
LOADS = {
    "a": [make_offer("A1"), make_offer("A2", timestamp=time_at(days=1))],
    "b": [make_offer("B", timestamp=time_at(seconds=-1))] * 2,
}
LOADED_ROWS = [
    ("A1", "2024-01-29", None),
    ("A2", "2024-01-30", None),
    *[("B", "2024-01-28", None)] * 2,
]


@pytest.fixture
def name(spark, tmp_path):
    """Create a day-partitioned table with reordered, uppercase offer columns and an extra column; return its name."""
    df = make_df(spark, "offer_history", [make_offer("Owned")]).select(
        *(col_name.upper() for col_name in reversed(OFFER_SCHEMA.names))
    )
    df = df.withColumns({"load": F.lit("mine"), "Day": utc_day("timestamp")})
    table_name = f"owned_{next(TABLE_COUNTER)}"
    df.write.saveAsTable(
        table_name, partitionBy="Day", path=f"{tmp_path}/owner's table"
    )
    return table_name


def append(spark, table_name, loads):
    rows = [
        {**row, "url": load_id} for load_id, offers in loads.items() for row in offers
    ]
    offers_df = make_df(spark, "offer_history", rows).withColumn("load", F.col("url"))
    return OfferTable.open(spark, table_name).append(offers_df, loads)


def read_table_rows(spark, table_name):
    return sorted(
        map(
            tuple,
            spark.table(table_name)
            .selectExpr("product", "string(day)", "load")
            .collect(),
        )
    )


def test_append_writes_day_partitions_idempotently_and_preserves_existing_files(
    spark, name, tmp_path
):
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("*/Day=*/*.parquet")
    }
    assert append(spark, name, LOADS) == ["a", "b"] and append(spark, name, LOADS) == []
    assert (
        read_table_rows(spark, name)
        == read_table_rows(spark.newSession(), name)
        == [*LOADED_ROWS, *PREEXISTING_ROWS]
    )
    assert spark.read.parquet(f"{tmp_path}/owner's table").count() == 5
    assert original_mtimes and all(
        path.stat().st_mtime_ns == mtime for path, mtime in original_mtimes.items()
    )
    pruned_plan = (
        spark.table(name)
        .filter("day = DATE '2024-01-30'")
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert (
        pruned_plan.collectLeaves().head().selectedPartitions().totalNumberOfFiles()
        == 1
    )


def test_append_respects_custom_partition_location(spark, name, tmp_path):
    spark.sql(
        f"ALTER TABLE {name} ADD PARTITION (Day = '2024-01-30') LOCATION '{tmp_path}/else where'"
    )
    append(spark, name, LOADS)
    assert (
        read_table_rows(spark, name) == [*LOADED_ROWS, *PREEXISTING_ROWS]
        and len(list(tmp_path.glob("else where/*.parquet"))) == 1
    )


@pytest.mark.parametrize("moves", range(1, 9))
def test_retry_completes_replacement_interrupted_at_any_file_move(
    spark, name, monkeypatch, moves
):
    def move_or_interrupt(*args):
        if next(move_counter) == moves:
            raise KeyboardInterrupt
        original_move(*args)

    append(spark, name, {"a": [make_offer("Replaced", timestamp=time_at(days=5))]})
    move_counter = count(1)
    original_move = FileSystemClient.move
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(FileSystemClient, "move", move_or_interrupt)
        append(spark, name, LOADS)
    append(spark, name, LOADS)
    assert read_table_rows(spark, name) == [*LOADED_ROWS, *PREEXISTING_ROWS]


def test_empty_reload_deletes_its_rows_and_failed_load_changes_nothing(spark, name):
    append(spark, name, LOADS)
    assert append(spark, name, {"b": [], "c": []}) == ["b"]
    with pytest.raises(Exception, match="without a timestamp"):
        append(spark, name, {"a": [make_offer(timestamp=None)]})
    assert read_table_rows(spark, name) == [*LOADED_ROWS[:2], *PREEXISTING_ROWS]


def test_externally_compacted_load_is_not_duplicated_or_replaced(spark, name, tmp_path):
    append(spark, name, LOADS)
    (file,) = tmp_path.glob("*/Day=2024-01-28/*.parquet")
    file.rename(file.with_name("compacted.parquet"))
    assert append(spark, name, LOADS) == []
    with pytest.raises(IncompatibleTableError, match="can't be replaced"):
        append(spark, name, {"b": [make_offer("Other")]})
    assert read_table_rows(spark, name) == [*LOADED_ROWS, *PREEXISTING_ROWS]


@pytest.mark.parametrize(
    "definition, problem",
    [
        (None, "there is no table"),
        ("VIEW {} AS SELECT 1 AS store", "not a Parquet table"),
        (f"TABLE {{}} ({COLUMNS_DDL}) USING csv", "not a Parquet table"),
        (
            f"TABLE {{}} ({COLUMNS_DDL}) USING parquet CLUSTERED BY (store) INTO 2 BUCKETS",
            "without buckets",
        ),
        (
            f"TABLE {{}} ({COLUMNS_DDL}) USING parquet PARTITIONED BY (store)",
            "partitioned by store",
        ),
        (
            f"TABLE {{}} ({COLUMNS_DDL.replace('url string', 'url varchar(9)')}) USING parquet",
            "url is varchar",
        ),
        (
            "TABLE {} (store string, price float) USING parquet",
            "product is missing.*price is float",
        ),
    ],
)
def test_incompatible_table_is_rejected_before_any_write(
    spark, tmp_path, definition, problem
):
    table_name = f"unfit_{next(TABLE_COUNTER)}"
    data_dir = write_tables(
        tmp_path, page_captures=[make_capture(1, platform_card("Mesa"))]
    )
    if definition:
        spark.sql("CREATE " + definition.format(table_name))
    with pytest.raises(IncompatibleTableError, match=problem):
        snapshots.platform_snapshot(
            spark, data_dir, f"{tmp_path}/out", table=table_name
        )
    assert not (tmp_path / "out").exists()


def test_module_job_and_full_run_avoid_duplicates_given_only_table_name(
    spark, name, tmp_path
):
    shirt_html = '<div class="product-inner"><h3 class="product-title"><a href="/c">Camisa</a></h3></div>'
    pages = [
        make_capture(1, platform_card("Mesa")),
        make_capture(2, shirt_html, module="menswear"),
    ]
    snapshots.menswear_snapshot(
        spark, write_tables(tmp_path / "tables", page_captures=pages), table=name
    )
    snapshots.full_run_snapshot(spark, f"{tmp_path}/tables", table=name)
    assert [product for product, *_ in read_table_rows(spark, name)] == [
        "Camisa",
        "Mesa",
        "Owned",
    ]


def test_backfilled_offers_are_loaded_and_not_duplicated_by_per_store_run(
    spark, name, tmp_path
):
    pages = [
        make_capture(1, platform_card("Mesa")),
        make_capture(2, platform_card("Mesa"), site_id=2, store="Rival"),
    ]
    data_dir = write_tables(tmp_path / "tables", page_captures=pages)
    expected = [("Mesa", "2024-01-29", None)] * 2
    snapshots.omitted_offer_backfill(spark, data_dir, f"{tmp_path}/out", table=name)
    assert read_table_rows(spark, name) == [*expected, *PREEXISTING_ROWS]
    for per_store in (False, True):
        snapshots.full_run_snapshot(
            spark, data_dir, f"{tmp_path}/out", table=name, per_store=per_store
        )
        assert read_table_rows(spark, name) == [*expected, *PREEXISTING_ROWS]


def test_quarantine_replay_loads_recovered_offers(spark, name, tmp_path):
    pages = [make_capture(1, platform_card("Mesa") + platform_card("Cama", "1,299,00"))]
    snapshots.quarantine_replay(
        spark, write_tables(tmp_path / "tables", page_captures=pages), table=name
    )
    assert dict(spark.table(name).select("product", "price").collect()) == {
        "Cama": 1299,
        "Mesa": 100,
        "Owned": 100,
    }


def test_warehouse_refresh_uses_existing_table_rows_as_history(spark, name, tmp_path):
    card = {
        "card_id": 1,
        "run_id": 1,
        "site_id": 1,
        "module": "a/b",
        "store": "Shop",
        "page_no": 1,
        "pos": 1,
    }
    card |= {
        "name_raw": "Owned",
        "price_raw": "120",
        "captured_text": "01/30/2024 00:00:00",
    }
    rule = {
        "module": "a/b",
        "name_steps": [],
        "price_steps": [],
        "currency_marks": [],
        "default_currency": "$",
    }
    page = make_capture(1, platform_card("Owned", "90"), fetched_at=time_at(days=2))
    tables = {"raw_cards": [card], "cleaning_rules": [rule], "page_captures": [page]}
    data_dir = write_tables(
        tmp_path / "tables", offer_history=[make_offer("Unread")], **tables
    )
    snapshots.platform_snapshot(spark, data_dir, table=name)
    for modules in (None, ["mall"]):
        daily_summary_df = warehouse.warehouse_refresh(
            spark, data_dir, f"{tmp_path}/out", modules=modules, table=name
        )
        assert [row[2:] for row in sorted(daily_summary_df.collect())] == [
            (1, 0, 100, 0, 0),
            (1, 1, 120, 1, 0),
            (1, 1, 90, 0, 1),
        ]
    assert (
        len(read_table_rows(spark, name)) == 3
        and not (tmp_path / "out/warehouse").exists()
    )


def test_marketplace_load_into_existing_table_is_idempotent(spark, name, small_dir):
    for _ in range(2):
        loaded_count = marketplace.marketplace_snapshot(
            spark, small_dir, runs=[31], table=name
        ).count()
    load_counts_df = OfferTable.open(spark, name).read().groupBy("load").count()
    assert loaded_count and dict(load_counts_df.collect()) == {
        None: 1,
        "marketplace-31": loaded_count,
    }
