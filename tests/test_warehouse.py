"""Tests for archive imports, CSV exports and table merges. Malformed records are synthetic."""

import csv
import io
import math
import re
from datetime import UTC, date, datetime

import pyarrow.csv
import pytest
from pyspark.sql import functions as F

from shelfwatch.operators.history import split_valid_offers
from shelfwatch.operators.relational import split_by_time, union_all
from shelfwatch.plans import prices, prices_sql, warehouse, warehouse_sql
from shelfwatch.sinks import csv_export
from shelfwatch.sinks.actions import IncompleteJob
from shelfwatch.sinks.warehouse import Warehouse
from shelfwatch.sources.schemas import OFFER_SCHEMA
from shelfwatch.sources.tables import SchemaMismatchError, read_table
from tests.slow_snapshots import number
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    time_at,
    make_capture,
    make_df,
    load,
    make_offer,
    select_keys,
    platform_card,
    collect_rows,
    write_tables,
)

OFFER_DEDUP_COLUMNS = (
    "store",
    "product",
    "price",
    "price_no_discount",
    "url",
    "timestamp",
)


def parse_record(fields):
    row = dict(zip(["row_no", *OFFER_SCHEMA.names], fields, strict=True))
    timestamp = datetime.strptime(row["timestamp"], "%Y-%m-%d %H:%M:%S")
    has_valid_integers = re.fullmatch("[0-9]{1,18}", row["row_no"]) and re.fullmatch(
        "[0-9]{0,18}", row["installments"]
    )
    if str(timestamp) != row["timestamp"] or not has_valid_integers:
        raise ValueError(fields)
    parsers = {"row_no": int, "installments": int, "url": str}
    parsers |= dict.fromkeys(
        ["price", "price_no_discount", "installment_payment"], number
    )
    parsed_values = {
        name: parse(row[name]) if row[name] else None for name, parse in parsers.items()
    }
    return {**row, **parsed_values, "timestamp": timestamp.replace(tzinfo=UTC)}


def read_archive_reference(data_dir):
    valid_rows, error_file_ids = [], []
    for file in sorted(
        load(data_dir, "export_files"), key=lambda file: file["file_id"]
    ):
        # Mask lone carriage returns, which csv.reader would treat as record terminators.
        text = re.sub("\r(?!\n)", "<CR>", file["csv_text"] or "")
        for fields in filter(None, list(csv.reader(io.StringIO(text, newline="")))[1:]):
            try:
                valid_rows.append(
                    {
                        "file_id": file["file_id"],
                        **parse_record(
                            [field.replace("<CR>", "\r") for field in fields]
                        ),
                    }
                )
            except ValueError:
                error_file_ids.append(file["file_id"])
    return valid_rows, error_file_ids


def test_archive_import(spark, data_dir, tmp_path):
    valid_rows, error_file_ids = read_archive_reference(data_dir)
    assert valid_rows and error_file_ids
    assert_same_rows(
        warehouse.csv_archive_import(spark, data_dir, str(tmp_path)), valid_rows
    )
    assert (
        sorted(
            row.file_id
            for row in spark.read.parquet(f"{tmp_path}/bad_records").collect()
        )
        == error_file_ids
    )


def test_archive_import_accepts_long_records_and_rejects_unclosed_quotes(
    spark, tmp_path
):
    escaped_name = 'a ""b"", \n' * 20_000
    text = f'header\n1,S,"{escaped_name}",1,1,$,,0,,,2024-01-29 00:00:00\n2,S,x,1,1,$,,0,,,"2024-01-29 00:00:00'
    data_dir = write_tables(tmp_path, export_files=[{"file_id": 1, "csv_text": text}])
    assert [
        row["product"]
        for row in collect_rows(
            warehouse.csv_archive_import(spark, data_dir, f"{tmp_path}/out")
        )
    ] == [escaped_name.replace('""', '"')]
    assert (
        spark.read.parquet(f"{tmp_path}/out/bad_records").first().problem
        == "unclosed_quote"
    )


def test_archive_import_reads_csv_directory(spark, awkward_dir, tmp_path):
    for file in load(awkward_dir, "export_files"):
        (tmp_path / f"Shop {file['file_id']}.csv").write_bytes(
            (file["csv_text"] or "").encode()
        )
    imported_df = warehouse.csv_archive_import(
        spark, awkward_dir, archive_dir=str(tmp_path)
    )
    expected = [{**row, "file_id": 0} for row in read_archive_reference(awkward_dir)[0]]
    assert_same_rows(imported_df.withColumn("file_id", F.lit(0)), expected)


def test_backfill_inserts_missing_rows_once(spark, data_dir, tmp_path):
    history = load(data_dir, "offer_history")
    expected = []
    seen_keys = {tuple(row[name] for name in OFFER_DEDUP_COLUMNS) for row in history}
    for row in read_archive_reference(data_dir)[0]:
        if (key := tuple(row[name] for name in OFFER_DEDUP_COLUMNS)) not in seen_keys:
            seen_keys.add(key)
            expected.append(
                {name: value for name, value in row.items() if name != "row_no"}
            )
    assert_same_rows(
        warehouse.archive_backfill_merge(spark, data_dir, str(tmp_path)), expected
    )
    assert warehouse.archive_backfill_merge(spark, data_dir, str(tmp_path)).count() == 0
    assert Warehouse(spark, f"{tmp_path}/warehouse").read().count() == len(
        history
    ) + len(expected)


def test_warehouse_append_is_idempotent(spark, awkward_dir, tmp_path):
    warehouse.warehouse_append(spark, awkward_dir, str(tmp_path))
    rerun_df = warehouse.warehouse_append(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(rerun_df, awkward_dir, warehouse_sql.WAREHOUSE_APPEND)
    rejected_df = spark.read.parquet(f"{tmp_path}/bad_cards")
    assert (
        rejected_df.count()
        == rejected_df.filter("error IS NOT NULL").select("card_id").distinct().count()
        > 0
    )


def test_append_leaves_no_files_on_failure_or_schema_mismatch(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path))
    df = make_df(spark, "offer_history", [make_offer(price=1.0), make_offer(price=0.0)])
    with pytest.raises(SchemaMismatchError, match="price is string"):
        table.append("one", df.withColumn("price", F.lit("1")))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.append(
            "one", df.coalesce(1).withColumn("price", F.expr("rand() / price"))
        )
    assert (table.loads(), list(tmp_path.iterdir())) == ([], [])
    table.append("one", df)
    assert table.read().count() == 2


def test_daily_export_overwrites_only_target_day(spark, tmp_path):
    def list_exported_files():
        return sorted(
            f"{path.parent.name}/{path.name}"
            for path in tmp_path.glob("out/daily/2*/*.csv")
        )

    offers = [
        make_offer(),
        make_offer(store="a/b", timestamp=time_at(days=1)),
        make_offer(store="a%2Fb", timestamp=time_at(days=1)),
    ]
    both_days_dir = write_tables(tmp_path / "before", offer_history=offers)
    warehouse.daily_csv_export(
        spark, both_days_dir, f"{tmp_path}/out", date(2024, 1, 29)
    )
    warehouse.daily_csv_export(spark, both_days_dir, f"{tmp_path}/out")
    second_day_files = [
        "2024-01-30/a%252Fb_01302024.csv",
        "2024-01-30/a%2Fb_01302024.csv",
    ]
    assert list_exported_files() == ["2024-01-29/Shop_01292024.csv", *second_day_files]
    warehouse.daily_csv_export(
        spark,
        write_tables(tmp_path / "after", offer_history=offers[1:2]),
        f"{tmp_path}/out",
    )
    assert list_exported_files() == [
        "2024-01-29/Shop_01292024.csv",
        "2024-01-30/a%2Fb_01302024.csv",
    ]


def test_export_file_names_preserve_accents_and_escape_hidden_prefixes(spark, tmp_path):
    stems_by_store = {
        "Almacén & Cía.": "Almacén & Cía.",
        ".com": "%2Ecom",
        "_a_b": "%5Fa_b",
        "": "%",
        "a\tb": "a%09b",
    }
    offers = [
        make_offer(store=store, url=None, installments=None)
        for store in (*stems_by_store, "ñ" * 300)
    ]
    export_dir = tmp_path / "a b%"
    csv_export.export_by_store_and_day(
        make_df(spark, "offer_history", offers), str(export_dir)
    )
    assert {path.name for path in export_dir.iterdir()} > {
        f"{stem}_01292024.csv" for stem in stems_by_store.values()
    }
    assert_same_rows(
        csv_export.read_export(spark, str(export_dir)).drop("file_name"), offers
    )


def test_export_writes_one_file_per_store_and_leaves_no_stale_rows(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"})
    constant_columns = {
        field.name: F.lit(make_offer().get(field.name)).cast(field.dataType)
        for field in OFFER_SCHEMA
    }
    for row_count in (1_000_001, 3):
        df = spark.range(row_count).withColumns(
            {**constant_columns, "installments": F.col("id")}
        )
        csv_export.export_by_store_and_day(df, str(tmp_path))
        (path,) = tmp_path.iterdir()
        assert sorted(pyarrow.csv.read_csv(path)["installments"].to_pylist()) == list(
            range(row_count)
        )


def test_csv_export_round_trips_through_archive_import(spark, tmp_path):
    offers = [
        make_offer('a "b",\r\nc', 1e-7, url="/x", installments=-3),
        make_offer("", -math.inf, url=None, installments=None),
    ]
    csv_export.export_by_store_and_day(
        make_df(spark, "offer_history", offers), str(tmp_path)
    )
    assert_same_rows(
        warehouse.csv_archive_import(spark, "", archive_dir=str(tmp_path)).select(
            OFFER_SCHEMA.names
        ),
        offers,
    )


def test_backup_restores_all_offers_and_valid_archive_records(
    spark, data_dir, tmp_path
):
    def normalize_for_export(row):
        currencies = {
            name: row[name] or "" for name in ("price_currency", "installment_currency")
        }
        row_without_nans = {
            name: None if value != value else value for name, value in row.items()
        }
        return {
            **row_without_nans,
            **currencies,
            "url": row["url"] or None,
            "timestamp": row["timestamp"].replace(microsecond=0),
        }

    valid_rows, error_file_ids = read_archive_reference(data_dir)
    expected = [
        {"form": "export", **normalize_for_export(row)}
        for row in load(data_dir, "offer_history")
    ]
    expected += [
        {"form": "archive", **select_keys(row, *OFFER_SCHEMA.names)}
        for row in valid_rows
    ]
    assert_same_rows(
        warehouse.csv_backup_restore(spark, data_dir, str(tmp_path)), expected
    )
    unrestored = spark.read.parquet(f"{tmp_path}/unrestored").collect()
    assert sorted(row.file_name for row in unrestored) == sorted(
        f"archive-{file_id}.csv" for file_id in error_file_ids
    )


def test_refresh_loads_cards_and_pages_into_one_named_table(
    spark, tmp_path, monkeypatch, no_pauses
):
    def make_card(card_id, module, price):
        metadata = {"card_id": card_id, "run_id": 1, "module": module, "store": "Shop"}
        return {
            **metadata,
            "name_raw": "Mesa",
            "price_raw": price,
            "captured_text": "01/28/2024 00:00:00",
        }

    def run_refresh(cards, **options):
        rules = [{"module": name, **base_rule} for name in ("platform", "mall")]
        data_dir = write_tables(
            tmp_path / str(len(cards)), raw_cards=cards, cleaning_rules=rules, **tables
        )
        daily_stats = (
            warehouse.warehouse_refresh(spark, data_dir, table="all_offers", **options)
            .orderBy("day")
            .collect()
        )
        return [tuple(row)[2:] for row in daily_stats]

    def fail_page_loads(self, name, *args, **kwargs):
        attempted_loads.append(name)
        if name.startswith("pages"):
            raise OSError("made-up fault")
        original_replace(self, name, *args, **kwargs)

    base_rule = {
        "name_steps": [],
        "price_steps": [],
        "currency_marks": [],
        "default_currency": "$",
    }
    tables = {
        "offer_history": [make_offer(timestamp=time_at(days=-2))] * 2,
        "page_captures": [make_capture(1, platform_card("Mesa"))],
    }
    cards = [make_card(1, "platform", "120"), make_card(2, "mall", "130")]
    attempted_loads = []
    original_replace = Warehouse.replace
    with monkeypatch.context() as patch, pytest.warns(IncompleteJob, match="pages-1"):
        patch.setattr(Warehouse, "replace", fail_page_loads)
        assert run_refresh(cards[:1], output_dir=f"{tmp_path}/out") == [
            (2, 0, 200, 0, 0),
            (1, 1, 120, 1, 0),
        ]
    assert attempted_loads == ["run-1", *["pages-1"] * 5]
    assert run_refresh(cards, modules=["mall"]) == [
        (2, 0, 200, 0, 0),
        (2, 2, 250, 1, 0),
        (1, 1, 100, 0, 1),
    ]
    assert spark.table("all_offers").count() == 5
    with pytest.raises(ValueError, match="all_offers exists"):
        run_refresh(cards, output_dir=f"{tmp_path}/elsewhere")


def test_validation_classifies_each_row_as_valid_or_invalid(spark):
    offers = [
        make_offer(),
        make_offer(price_no_discount=None),
        make_offer(price=math.nan, url="/x"),
        make_offer(" ", price_currency=None),
    ]
    valid_df, invalid_df = split_valid_offers(make_df(spark, "offer_history", offers))
    assert valid_df.count() == 2
    assert sorted(row.rules for row in invalid_df.collect()) == [
        ["no_name", "unknown_currency", "no_url"],
        ["no_price"],
    ]


def test_relabelling_is_not_transitive_and_preserves_all_rows(
    spark, awkward_dir, tmp_path
):
    warehouse.history_relabel(spark, awkward_dir, str(tmp_path))
    history = load(awkward_dir, "offer_history")
    expected = [
        {**row, "store": "logo-2"} if row["store"] == "logo-1" else row
        for row in history
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/relabelled"), expected)


def test_compaction_overwrites_only_selected_run_partition(
    spark, awkward_dir, tmp_path
):
    def list_compacted_files():
        return {path for path in tmp_path.glob("compacted/run_id=*/*.parquet")}

    warehouse.history_compaction(spark, awkward_dir, str(tmp_path))
    files_before = list_compacted_files()
    compacted_df = warehouse.history_compaction(
        spark, awkward_dir, str(tmp_path), runs=[17]
    )
    assert {path.parent.name for path in files_before ^ list_compacted_files()} == {
        "run_id=17"
    }
    assert_matches_sql(compacted_df, awkward_dir, warehouse_sql.HISTORY_COMPACTION)


def test_current_offer_upsert_is_independent_of_batching(spark, awkward_dir, tmp_path):
    table = warehouse.current_offer_table(spark, str(tmp_path))
    history = load(awkward_dir, "offer_history")
    for start in (2, 0, 1, 0):
        warehouse.upsert_current_offers(
            table, make_df(spark, "offer_history", history[start::3])
        )
    assert_matches_sql(table.read(), awkward_dir, warehouse_sql.CURRENT_OFFER_UPSERT)


def test_merge_periods_handles_late_and_duplicate_batches(spark, awkward_dir, tmp_path):
    table = prices.period_table(spark, str(tmp_path))
    received_batches = []
    batches = split_by_time(
        read_table(spark, awkward_dir, "offer_history"), "timestamp", 3
    )
    for batch_index in (0, 2, 2, 1):
        received_batches.append(batches[batch_index])
        prices.merge_periods(table, batches[batch_index], union_all(*received_batches))
    assert_matches_sql(table.read(), awkward_dir, prices_sql.PRICE_INTERVALS)


def test_price_intervals_update_incrementally(spark, awkward_dir, tmp_path):
    initial_history = [
        row
        for row in load(awkward_dir, "offer_history")
        if row["timestamp"] < time_at(days=10, hours=1)
    ]
    prices.price_intervals(
        spark, write_tables(tmp_path, offer_history=initial_history), f"{tmp_path}/out"
    )
    for _ in range(2):
        intervals_df = prices.price_intervals(spark, awkward_dir, f"{tmp_path}/out")
        assert_matches_sql(intervals_df, awkward_dir, prices_sql.PRICE_INTERVALS)
