"""Tests for the physical plan properties that let jobs scale to large, skewed inputs."""

import re

import pytest
from pyspark.sql import functions as F

from shelfwatch.operators import discovery, extraction, offers
from shelfwatch.operators.relational import explode_range, keep_first, join_summary
from shelfwatch.plans import crawl, market, prices, warehouse
from shelfwatch.shops.modules import ALL_MODULES, MODULES
from shelfwatch.sources.tables import read_table
from tests.support import get_executed_plan


def find_column_scans(plan, column):
    return [
        line
        for line in plan
        if "FileScan" in line and f"{column}:" in line.partition("ReadSchema")[2]
    ]


@pytest.fixture(autouse=True)
def whole_plans(settings):
    settings(
        {
            "spark.sql.maxMetadataStringLength": "5000",
            "spark.sql.debug.maxToStringFields": "500",
        }
    )


@pytest.fixture
def captures(spark, sample_dir, settings):
    """Read page captures in small input splits to match a large table's partition count per core."""
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    return read_table(spark, sample_dir, "page_captures")


def test_html_is_scanned_once_for_all_modules_and_never_shuffled(
    spark, sample_dir, captures
):
    sites_df = read_table(spark, sample_dir, "site_catalog")
    subcategories_df = spark.createDataFrame(
        discovery.subcategories(captures, sites_df).toArrow()
    )
    plan = get_executed_plan(
        offers.validate_cards(captures, ALL_MODULES, sites_df, subcategories_df)
    )
    (scan_node,) = find_column_scans(plan, "html")
    (parse_node,) = (line for line in plan if "MapInArrow" in line)
    assert not any(
        "Exchange" in line
        for line in plan[plan.index(parse_node) : plan.index(scan_node)]
    )


def test_single_module_filters_are_pushed_down(captures):
    plan = get_executed_plan(
        extraction.parse_final_pages(
            captures, extraction.get_layouts([MODULES["mall"]])
        )
    )
    pushed_filters = [
        line.partition("PushedFilters")[2] for line in find_column_scans(plan, "module")
    ]
    assert pushed_filters and all(
        "EqualTo(module,mall)" in line and "EqualTo(kind,list)" in line
        for line in pushed_filters
    )


@pytest.mark.parametrize(
    "job", [crawl.page_gate, crawl.retry_resolution, crawl.open_paging_extent]
)
def test_status_jobs_prune_html_column(spark, sample_dir, job):
    plan = get_executed_plan(job(spark, sample_dir))
    assert find_column_scans(plan, "status") and not find_column_scans(plan, "html")


@pytest.mark.parametrize(
    "job",
    [
        prices.price_changes,
        prices.repricing_frequency,
        prices.prices_in_pesos,
        prices.store_price_index,
        prices.market_price_index,
        prices.top_discounts,
        market.cheapest_store,
        market.price_cut_responses,
        market.closest_competitors,
        warehouse.assortment_changes,
    ],
)
def test_history_jobs_scan_once_prune_url_and_avoid_cross_joins(spark, small_dir, job):
    plan = get_executed_plan(job(spark, small_dir))
    assert len(find_column_scans(plan, "product")) == 1 and not find_column_scans(
        plan, "url"
    )
    assert not any(
        re.search("CartesianProduct|NestedLoop|BatchEvalPython", line) for line in plan
    )


@pytest.mark.parametrize(
    "job",
    [
        prices.price_changes,
        prices.price_outliers,
        prices.sale_episodes,
        prices.inflated_list_prices,
    ],
)
def test_price_series_shuffle_once_for_dedup_and_once_for_ordering(
    spark, small_dir, job
):
    assert (
        sum("Exchange" in line for line in get_executed_plan(job(spark, small_dir)))
        == 2
    )


def test_keep_first_applies_partial_limit_before_shuffle(spark):
    df = spark.range(10_000, numPartitions=4).withColumn("key", F.col("id") % 2)
    plan = "\n".join(get_executed_plan(keep_first(df, ["key"], ["id"])))
    assert re.search(r"(?s)Exchange.*WindowGroupLimit[^\n]*Partial", plan)


def test_join_summary_allows_skew_join_optimization(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(90_000, numPartitions=6).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )
    joined_df = join_summary(
        skewed_df, skewed_df.groupBy("key").count(), ["key"]
    ).selectExpr("max(count)", "sum(id)")
    assert any("skew=true" in line for line in get_executed_plan(joined_df))
    assert joined_df.first()[0] == 30_000


def test_explode_range_distributes_large_range_across_partitions(spark):
    pages_df = explode_range(spark.range(1), F.lit(1), F.lit(200_000), "page_no")
    stats = pages_df.selectExpr(
        "count(DISTINCT page_no)", "count(*)", "max(page_no)"
    ).first()
    assert tuple(stats) == (200_000,) * 3
    assert pages_df.select(F.spark_partition_id()).distinct().count() >= min(
        2, spark.sparkContext.defaultParallelism
    )
