"""Jobs over the full history avoid unnecessary shuffles, sorts and memory use."""

import re
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shelfwatch.functions import batches
from shelfwatch.models import layout_rules, name_prices, price_forecast
from shelfwatch.operators import (
    competition,
    extraction,
    key_filter,
    marketplace,
    series,
)
from shelfwatch.plans import exports, prices, snapshots, warehouse
from shelfwatch.sinks import csv_export
from shelfwatch.sinks.releases import ReleaseStore
from shelfwatch.sources.csv_archive import read_archive_folder, read_archive_table
from shelfwatch.sources.schemas import OFFER_SCHEMA
from tests.support import (
    assert_same_rows,
    time_at,
    make_capture,
    get_executed_plan,
    make_df,
    load,
    make_offer,
    platform_card,
    write_tables,
)


@pytest.fixture
def written(monkeypatch, settings):
    """Capture the physical plan of every write during a test, one operator per line."""

    def make_write_spy(write):
        def write_spy(self, *args, **kwargs):
            plans.append(
                self._df._jdf.queryExecution().executedPlan().treeString().splitlines()
            )
            return write(self, *args, **kwargs)

        return write_spy

    plans = []
    settings({"spark.sql.maxMetadataStringLength": "5000"})
    for name in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, name, make_write_spy(getattr(DataFrameWriter, name))
        )
    return plans


@pytest.fixture
def history_dir(tmp_path):
    offers = [
        make_offer(name, 100.0 + day // 2, time_at(days=day))
        for name in ("Mesa", "Silla")
        for day in range(8)
    ]
    return write_tables(tmp_path / "tables", offer_history=offers)


def get_scan_stages(plans, table):
    """Return the operators from each scan of ``table`` up to the first shuffle."""
    scans = [
        plan[: n + 1]
        for plan in plans
        for n, line in enumerate(plan)
        if re.search(f"FileScan.*{table}", line)
    ]
    assert scans
    return ["".join("\n".join(lines).rpartition("Exchange")[1:]) for lines in scans]


def assert_no_split_is_sorted(plans, table="offer_history"):
    assert not any("Sort [" in stage for stage in get_scan_stages(plans, table))


def test_backup_is_written_without_shuffle(
    spark, history_dir, tmp_path, written, monkeypatch
):
    monkeypatch.setattr(csv_export, "ROWS_PER_BACKUP_FILE", 5)
    assert warehouse.csv_backup_restore(spark, history_dir, str(tmp_path)).count() == 16
    assert len(list((tmp_path / "backup").glob("*.csv"))) == 4
    assert not any(
        "Exchange" in stage for stage in get_scan_stages(written, "offer_history")
    )


def test_archive_with_skewed_file_sizes_is_read_in_parallel(spark, tmp_path):
    record = b'"Shop","Mesa",1.0,1.0,"$",,0.0,"",,2024-01-29 00:00:00\n'
    cores = spark.sparkContext.defaultParallelism
    for i in range(12 * cores):
        (tmp_path / f"{i:06d}.csv").write_bytes(
            csv_export.HEADER + record * (i >= 12 * cores - 12)
        )
    partition_ids = (
        read_archive_folder(spark, str(tmp_path))
        .select(F.spark_partition_id())
        .collect()
    )
    assert len(partition_ids) == 12 and len(set(partition_ids)) >= min(2, cores)


def test_folder_and_table_readers_match_on_valid_and_malformed_records(
    spark, awkward_dir, tmp_path
):
    # The malformed names are synthetic test data.
    names = [
        "a",
        '"a""b"',
        '"a"b',
        'a"b',
        '"\r\n"',
        "a\rb",
        "a\x00b",
        "a,b",
        "",
        '""',
        "NULL",
        "﻿a",
        '"open',
    ]
    records = [f"1,Shop,{name},1.0,1.0,$,,0.0,,,2024-01-29 00:00:00" for name in names]
    texts = [
        newline.join(["head", "﻿" + records[0], "", *records])
        for newline in ("\n", "\r\n")
    ]
    texts += [file["csv_text"] or "" for file in load(awkward_dir, "export_files")]
    texts = [
        text
        for text in texts
        if not text.removeprefix("﻿").startswith(",".join(OFFER_SCHEMA.names))
    ]
    files = [
        {"file_id": n, "file_name": f"{n}.csv", "csv_text": text}
        for n, text in enumerate(texts)
    ]
    for file in files:
        (tmp_path / file["file_name"]).write_bytes(file["csv_text"].encode())
    expected = read_archive_table(make_df(spark, "export_files", files)).drop("file_id")
    assert_same_rows(
        read_archive_folder(spark, str(tmp_path)).drop("file_id"), expected
    )


@pytest.mark.parametrize("words", [1, 1000])
def test_compaction_shuffles_only_candidates_and_is_exact_for_any_bitmap(
    spark, tmp_path, written, monkeypatch, words
):
    monkeypatch.setattr(key_filter, "BITMAP_WORDS", words)
    offers = [
        make_offer(f"Mesa {i % 300}", timestamp=time_at(seconds=i)) for i in range(400)
    ]
    offers += [make_offer("Silla", price) for price in (0.0, -0.0, None, float("nan"))]
    table = warehouse.history_compaction(
        spark, write_tables(tmp_path / "in", offer_history=offers), str(tmp_path)
    )
    assert dict(table.groupBy("copies").count().collect()) == {1: 200, 2: 102}
    assert "REBALANCE" not in "".join(written[-1])
    assert written[-1][0].startswith("AdaptiveSparkPlan") and "Union" in written[-1][1]
    assert sum("ArrowEvalPython [is_marked" in line for line in written[-1]) == 2


def test_daily_closes_are_chunk_size_invariant_and_avoid_map_side_sort(
    spark, awkward_dir, settings, monkeypatch
):
    offers = spark.read.parquet(f"{awkward_dir}/offer_history.parquet")
    assert_no_split_is_sorted([get_executed_plan(series.compute_daily_closes(offers))])
    expected = series.compute_daily_closes(offers, with_list_price=True).toArrow()
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    monkeypatch.setattr(series, "CHUNK_BYTES", 1)
    assert_same_rows(
        series.compute_daily_closes(offers, with_list_price=True), expected
    )


def test_initial_refresh_skips_store_join(spark, history_dir, tmp_path, written):
    offers = spark.read.parquet(f"{history_dir}/offer_history.parquet")
    assert (
        warehouse._refresh_price_changes(offers, str(tmp_path / "changes")).count() == 6
    )
    assert not any("Join" in line for plan in written for line in plan)


def test_history_is_partitioned_by_time_without_shuffle(
    spark, history_dir, tmp_path, written
):
    table = warehouse._open_warehouse(spark, history_dir, str(tmp_path))
    assert_same_rows(table.read(), load(history_dir, "offer_history"))
    assert not any(
        "Exchange" in stage for stage in get_scan_stages(written, "offer_history")
    )
    files = (tmp_path / "warehouse").rglob("*.parquet")
    assert [
        len(pq.ParquetFile(file).read()["timestamp"].unique()) for file in files
    ] == [1] * 8


def test_large_load_shuffles_only_candidate_duplicates_with_same_result(
    spark, awkward_dir, written, monkeypatch
):
    expected = snapshots.full_run_snapshot(spark, awkward_dir).toArrow()
    monkeypatch.setattr("shelfwatch.operators.offers.MANY_CARDS", 0)
    assert_same_rows(snapshots.full_run_snapshot(spark, awkward_dir), expected)
    assert any(
        "ArrowEvalPython [is_marked" in line for plan in written for line in plan
    )


def test_daily_quotes_are_shuffled_only_once(spark):
    quotes = [
        ("A", "Mesa", 4.0),
        ("A", "MESA", 2.0),
        ("B", "mesa", 2.0),
        ("C", "Mesa", 5.0),
        ("D", "Mesa", 9.0),
    ]
    quotes += [("A", "Silla", 1.0), ("A", "SILLA", 2.0), ("B", "Cama", 3.0)]
    best_quotes = competition.get_best_quotes(
        make_df(
            spark, "offer_history", [make_offer(n, p, store=s) for s, n, p in quotes]
        )
    )
    assert (
        sum(
            bool(re.search(r"Exchange hash.*day#", line))
            for line in get_executed_plan(best_quotes)
        )
        == 1
    )
    assert list(map(tuple, best_quotes.collect())) == [
        ("mesa", "$", date(2024, 1, 29), 4, 2.0, 3.5, 9.0, "A")
    ]


def measure_output_batch_sizes(spark, monkeypatch, transform):
    """Pass one batch of twelve large pages to ``transform``'s mapInArrow function and return the output batch sizes."""

    def map_in_arrow_spy(self, function, schema):
        sizes.extend(
            map(len, function(iter([pa.concat_batches(self.toArrow().to_batches())])))
        )
        return map_in_arrow(self, function, schema)

    pages = [
        make_capture(n, platform_card("Mesa") + " " * 300_000, page_no=n)
        for n in range(1, 13)
    ]
    captures = make_df(spark, "page_captures", pages).withColumn("search_id", F.lit(1))
    sizes = []
    map_in_arrow = type(captures).mapInArrow
    monkeypatch.setattr(type(captures), "mapInArrow", map_in_arrow_spy)
    transform(captures)
    return sizes


def test_card_batches_are_bounded_by_html_size(spark, monkeypatch):
    sizes = measure_output_batch_sizes(
        spark,
        monkeypatch,
        lambda pages: extraction.parse_final_pages(pages, extraction.get_layouts()),
    )
    assert sum(sizes) == 12 and max(sizes) <= 2


def test_price_intervals_avoid_map_side_sort(spark, history_dir, tmp_path, written):
    assert prices.price_intervals(spark, history_dir, str(tmp_path)).count() == 8
    assert_no_split_is_sorted(written)


def test_forecast_avoids_map_side_sort(spark, history_dir, tmp_path, written):
    assert (
        price_forecast.price_change_forecast(spark, history_dir, str(tmp_path)).count()
        == 2
    )
    assert_no_split_is_sorted(written)


def test_stale_release_files_are_moved_in_parallel(spark, tmp_path, written):
    releases = ReleaseStore(spark, str(tmp_path / "releases"))
    for price in (1.0, 2.0):
        releases.publish(
            make_df(spark, "offer_history", [make_offer(price=price)]), str(tmp_path)
        )
    assert [row.price for row in releases.read().collect()] == [2.0]
    assert len(list((tmp_path / "releases").rglob("*.csv"))) == 1
    assert "REPARTITION_BY_NUM" in "".join(written[-1])


def test_single_file_export_avoids_sort_and_shuffle(
    spark, history_dir, tmp_path, written
):
    assert (
        exports.single_file_export(spark, history_dir, str(tmp_path))
        .agg(F.sum("offers"))
        .first()[0]
        == 16
    )
    (plan,) = written
    assert not re.search(r"Exchange|Sort \[", "".join(plan).rpartition("MapInArrow")[2])


def test_marketplace_card_batches_are_bounded_by_html_size(spark, monkeypatch):
    sizes = measure_output_batch_sizes(spark, monkeypatch, marketplace.result_cards)
    assert sum(sizes) == 12 and max(sizes) <= 2


def test_median_prices_avoid_map_side_sort(spark, history_dir, tmp_path, written):
    offers, rates = (
        spark.read.parquet(f"{history_dir}/{name}.parquet")
        for name in ("offer_history", "fx_rates")
    )
    assert dict(
        name_prices.compute_median_prices(offers, rates, str(tmp_path)).collect()
    ) == {"Mesa": 101.5, "Silla": 101.5}
    assert_no_split_is_sorted(written)


def test_element_batches_are_bounded_by_html_size(spark, monkeypatch):
    sizes = measure_output_batch_sizes(
        spark,
        monkeypatch,
        lambda pages: layout_rules._extract_unparsed_elements(pages, {}),
    )
    assert sum(sizes) == 12 and max(sizes) <= 2


def test_store_index_avoids_map_side_sort(spark, history_dir, written):
    assert_no_split_is_sorted(
        [get_executed_plan(prices.store_price_index(spark, history_dir))]
    )


def test_repricing_avoids_map_side_sort(spark, history_dir, written):
    assert_no_split_is_sorted(
        [get_executed_plan(prices.repricing_frequency(spark, history_dir))]
    )


def test_load_into_existing_table_avoids_shuffle(spark, tmp_path, written):
    pages = [
        make_capture(
            n, platform_card(f"Mesa {n}"), page_no=n, fetched_at=time_at(days=n % 2)
        )
        for n in range(1, 5)
    ]
    existing = make_df(spark, "offer_history", [make_offer()]).withColumn(
        "day", F.lit(date(2024, 1, 29))
    )
    existing.write.saveAsTable(
        "unshuffled_offers", "parquet", partitionBy="day", path=str(tmp_path / "table")
    )
    input_dir = write_tables(tmp_path / "in", page_captures=pages)
    snapshots.platform_snapshot(
        spark, input_dir, str(tmp_path / "out"), table="unshuffled_offers"
    )
    daily_counts = spark.table("unshuffled_offers").groupBy("day").count()
    assert dict(daily_counts.collect()) == {date(2024, 1, 29): 3, date(2024, 1, 30): 2}
    (load_plan,) = (plan for plan in map("".join, written) if "shelfwatch_load" in plan)
    assert "Exchange" not in load_plan


@pytest.fixture
def small_chunks(settings, monkeypatch):
    """Use one row per chunk so each task processes multiple chunks, as it would on a large history."""
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    monkeypatch.setattr(series, "CHUNK_BYTES", 1)


def test_incremental_update_resorts_only_open_periods(
    spark, history_dir, tmp_path, small_chunks, monkeypatch
):
    def validity_periods_spy(closes, earlier=None):
        if earlier is not None:
            end_dates.extend(row.valid_to for row in earlier.collect())
        return validity_periods(closes, earlier)

    end_dates = []
    validity_periods = series.validity_periods
    monkeypatch.setattr(series, "validity_periods", validity_periods_spy)
    periods = prices.price_intervals(spark, history_dir, str(tmp_path)).select(
        "product", "price", "closes"
    )
    expected = [
        (name, 100.0 + step, 2) for name in ("Mesa", "Silla") for step in range(4)
    ]
    assert sorted(map(tuple, periods.collect())) == expected
    assert end_dates == [None, None]


def test_forecast_deduplicates_materialized_examples(
    spark, history_dir, tmp_path, monkeypatch
):
    def materialize_spy(*args, **kwargs):
        materialized = materialize(*args, **kwargs)
        if "changed" in materialized.columns:
            examples.extend(materialized.collect())
        return materialized

    examples = []
    materialize = price_forecast.materialize
    monkeypatch.setattr(price_forecast, "materialize", materialize_spy)
    forecast = price_forecast.price_change_forecast(spark, history_dir, str(tmp_path))
    assert dict(forecast.select("product", "changed").collect()) == {
        "Mesa": False,
        "Silla": False,
    }
    assert len(examples) == 8
    assert sorted((row.product or "", row["count"]) for row in examples) == [
        *[("", 2)] * 6,
        ("Mesa", 1),
        ("Silla", 1),
    ]


def test_median_prices_are_exact_for_small_and_large_groups_across_chunks(
    spark, tmp_path, small_chunks, monkeypatch
):
    monkeypatch.setattr("shelfwatch.operators.medians.FEW_VALUES", 3)
    quotes = {
        "Mesa": [1.0, 2.0, 4.0, 8.0, 9.0, 9.0],
        "Silla": [5.0, 5.0, 7.0, 8.0],
        "Cama": [None],
    }
    offers = [
        make_offer(name, price, time_at(days=day))
        for name, daily_prices in quotes.items()
        for day, price in enumerate(daily_prices)
    ]
    tables = make_df(spark, "offer_history", offers * 2), make_df(spark, "fx_rates", [])
    medians = name_prices.compute_median_prices(*tables, str(tmp_path))
    assert sorted(map(tuple, medians.collect())) == [
        ("Cama", None),
        ("Mesa", 6.0),
        ("Silla", 6.0),
    ]


def test_store_index_is_correct_across_chunks(spark, history_dir, small_chunks):
    daily_rows = sorted(prices.store_price_index(spark, history_dir).collect())
    assert [row.matched for row in daily_rows] == [0] + [2] * 7
    assert [row.price_index for row in daily_rows] == pytest.approx(
        [100 + day // 2 for day in range(8)]
    )


def test_repricing_is_correct_across_chunks(spark, history_dir, small_chunks):
    monthly_stats = sorted(prices.repricing_frequency(spark, history_dir).collect())
    assert [(row.comparisons, row.rises, row.cuts) for row in monthly_stats] == [
        (4, 2, 0),
        (10, 4, 0),
    ]
    assert [row.median_size for row in monthly_stats] == pytest.approx(
        [1 / 100, (1 / 101 + 1 / 102) / 2]
    )


@pytest.fixture
def loads_dir(tmp_path, settings, small_chunks, monkeypatch):
    """Write a history of multi-chunk loads in load order, sized for 12 tasks in a session with 1 shuffle partition."""
    settings({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr("shelfwatch.operators.relational.ROWS_PER_TASK", 10)
    price_by_day = {-31: 100.0, -30: 100.0, -28: 125.0, -27: 50.0}
    offers = [
        make_offer(f"Mesa {n}", price, time_at(days=day))
        for day, price in price_by_day.items()
        for n in range(30)
    ]
    return write_tables(tmp_path / "tables", offer_history=offers)


def count_list_sort_tasks(plans):
    (stage,) = (
        stage
        for stage in get_scan_stages(plans, "offer_history")
        if "MapInArrow" in stage
    )
    return int(re.match(r"Exchange hashpartitioning\(.*, (\d+)\)", stage)[1])


def test_median_prices_scale_sort_partitions_with_history_size(
    spark, loads_dir, tmp_path, written
):
    offers, rates = (
        spark.read.parquet(f"{loads_dir}/{name}.parquet")
        for name in ("offer_history", "fx_rates")
    )
    medians = name_prices.compute_median_prices(offers, rates, str(tmp_path))
    assert dict(medians.collect()) == {f"Mesa {n}": 100.0 for n in range(30)}
    assert count_list_sort_tasks(written) >= 12


def test_yearly_closes_distribute_series_and_colocate_their_years(spark, loads_dir):
    yearly_closes = series.collect_yearly_closes(
        spark.read.parquet(f"{loads_dir}/offer_history.parquet")
    )
    product_partitions = yearly_closes.select(
        "product", F.spark_partition_id()
    ).collect()
    assert (
        len(product_partitions) == 60
        and product_partitions[::2] == product_partitions[1::2]
    )
    assert len({partition_id for _, partition_id in product_partitions}) > 6


def test_median_prices_scan_only_unpriced_offers_for_names_and_keep_all_products(
    spark, tmp_path, written
):
    offers = [
        make_offer("Mesa"),
        make_offer("Mesa", None),
        make_offer("Silla", price_currency="U$S"),
        make_offer("Cama", None),
    ]
    offers += [
        make_offer("Banco", price_currency=None),
        make_offer("Sofá", float("nan")),
        make_offer("Baúl", 0.0),
    ]
    history = spark.read.parquet(
        f"{write_tables(tmp_path / 'in', offer_history=offers)}/offer_history.parquet"
    )
    medians = name_prices.compute_median_prices(
        history, make_df(spark, "fx_rates", []), str(tmp_path)
    )
    unpriced = [(name, None) for name in ("Banco", "Baúl", "Cama", "Silla", "Sofá")]
    assert sorted(map(tuple, medians.collect())) == sorted([("Mesa", 100.0), *unpriced])
    (stage,) = get_scan_stages([get_executed_plan(medians)], "offer_history")
    assert re.search("Filter NOT.*price_currency", stage)


def test_store_index_scales_sort_partitions_with_history_size(
    spark, loads_dir, written
):
    index = prices.store_price_index(spark, loads_dir)
    assert count_list_sort_tasks([get_executed_plan(index)]) >= 12
    daily_rows = sorted(index.collect())
    assert [row.matched for row in daily_rows] == [0, 30, 30, 30]
    assert [row.price_index for row in daily_rows] == pytest.approx([100, 100, 125, 50])


def test_repricing_scales_sort_partitions_with_history_size(spark, loads_dir, written):
    monthly_stats = prices.repricing_frequency(spark, loads_dir)
    assert count_list_sort_tasks([get_executed_plan(monthly_stats)]) >= 12
    assert sorted(map(tuple, monthly_stats.collect())) == [
        ("Shop", date(2023, 12, 1), 30, 0, 0, None),
        ("Shop", date(2024, 1, 1), 60, 30, 30, pytest.approx((0.25 + 0.6) / 2)),
    ]


def test_store_index_shuffles_load_as_one_compressed_row_per_store(
    spark, tmp_path, monkeypatch
):
    def repartition_spy(self, *args):
        shuffle_inputs.append(self.toArrow())
        return repartition(self, *args)

    keys = [(store, f"Mesa de comedor {i}") for store in "ABC" for i in range(500)]
    offers = [
        make_offer(name, 100.0 + day, time_at(days=day), store)
        for day in range(2)
        for store, name in keys
    ]
    shuffle_inputs = []
    dataframe_cls = type(spark.range(0))
    repartition = dataframe_cls.repartition
    monkeypatch.setattr(dataframe_cls, "repartition", repartition_spy)
    daily_rows = sorted(
        prices.store_price_index(
            spark, write_tables(tmp_path, offer_history=offers)
        ).collect()
    )
    assert [(row.matched, row.price_index) for row in daily_rows] == [
        (0, 100),
        (500, pytest.approx(101)),
    ] * 3
    (shuffle_input,) = shuffle_inputs
    assert len(shuffle_input) <= 3 and shuffle_input.nbytes < 16 * len(offers)


@pytest.mark.parametrize("large_types", ["false", "true"])
def test_daily_closes_merge_across_chunks_for_large_small_and_null_stores(
    spark, small_chunks, settings, monkeypatch, large_types
):
    settings({"spark.sql.execution.arrow.useLargeVarTypes": large_types})
    monkeypatch.setattr("shelfwatch.operators.relational.ROWS_PER_TASK", 160)
    keys = [(store, f"Mesa {i}") for store in ("Large", None) for i in range(5)]
    keys += [("Large", None), ("Small", "Mesa 0"), ("Small", None)]
    quotes = [
        (-31, 1, 7.0),
        (0, 2, 3.0),
        (0, 1, 1.0),
        (0, 2, 2.0),
        (0, 2, 2.0),
        (1, 0, 5.0),
    ]
    offers = [
        make_offer(name, price, time_at(days=d, hours=h), store)
        for d, h, price in quotes
        for store, name in keys
    ]
    closes = series.compute_daily_closes(
        make_df(spark, "offer_history", offers)
    ).select("store", "product", "day", "price")
    expected = [
        (*key, time_at(days=d).date(), price)
        for key in keys
        for d, price in [(-31, 7.0), (0, 2.0), (1, 5.0)]
    ]
    assert sorted(map(tuple, closes.collect()), key=str) == sorted(expected, key=str)


def test_map_chunks_interleaves_output_with_reading_next_chunk():
    def read_batches():
        for i in range(7):
            events.append("read")
            yield pa.record_batch({"number": [i]})

    events = []
    for result in batches.map_chunks(
        read_batches(), 24, lambda chunk: (chunk[n : n + 1] for n in range(len(chunk)))
    ):
        events.extend(result["number"].to_pylist())
    assert events == [*["read"] * 4, 0, "read", 1, "read", 2, "read", 3, 4, 5, 6]


@pytest.mark.parametrize("broadcast_bytes, shuffles", [("-1", 2), ("10m", 1)])
def test_repricing_shuffles_price_changes_by_band_only_once(
    spark, tmp_path, settings, broadcast_bytes, shuffles
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    quotes = [100.0, 110.0, 110.0, 55.0, 66.0, 132.0]
    offers = [
        make_offer("Mesa", price, time_at(days=3 + d), store)
        for store in ("A", None)
        for d, price in enumerate(quotes)
    ]
    monthly_stats = prices.repricing_frequency(
        spark, write_tables(tmp_path, offer_history=offers)
    )
    # Expect one shuffle for the price changes and another for the median bands, unless those are broadcast.
    assert (
        sum(
            bool(re.search(r"- Exchange hash.*band", line))
            for line in get_executed_plan(monthly_stats)
        )
        == shuffles
    )
    expected = (date(2024, 2, 1), 5, 3, 1, pytest.approx((0.2 + 0.5) / 2))
    assert {row.store: row[1:] for row in monthly_stats.collect()} == {
        "A": expected,
        None: expected,
    }
