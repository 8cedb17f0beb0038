"""Test consistent hashing against a row-by-row reference and check that resharding moves few rows."""

from bisect import bisect_left
from collections import Counter
from itertools import chain

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfwatch.llm.ring_sharding import HashRing, write_shards
from tests.llm.corpus import index_by_doc_id, make_documents_df, make_edge_case_texts
from tests.support import group_rows, collect_rows


def make_numbered_documents(spark, count):
    return spark.range(count).selectExpr("id AS doc_id", "'text ' || id % 3 AS text")


def reference_ring_walk(spark, ring, rows, existing_rows=()):
    """Return each row's expected (home shard, shard, slot) by traversing the ring node by node."""
    shards_df = spark.range(ring.shards).selectExpr("int(id) AS shard")
    nodes = sorted((node.point, node.shard) for node in ring.nodes(shards_df).collect())
    capacities = ring.capacities(len(rows) + len(existing_rows))
    loads = Counter(row["shard"] for row in existing_rows)
    assignments = {}

    def iter_shards_clockwise(row):
        start = bisect_left(nodes, (row["position"],))
        return (nodes[i][1] for i in chain(range(start, len(nodes)), range(start)))

    pending, full_shards = sorted(rows, key=lambda row: row["ticket"]), set()
    while pending:
        for row in pending:
            shard = next(
                shard
                for shard in iter_shards_clockwise(row)
                if shard not in full_shards
            )
            if loads[shard] < capacities[shard]:
                assignments[row["ticket"]] = (
                    next(iter_shards_clockwise(row)),
                    shard,
                    loads[shard],
                )
                loads[shard] += 1
        pending = [row for row in pending if row["ticket"] not in assignments]
        full_shards = {
            shard for shard in range(ring.shards) if loads[shard] >= capacities[shard]
        }
    return [assignments[row["ticket"]] for row in rows]


def assert_matches_ring_walk(spark, ring, rows, existing_rows=()):
    assert [
        (row["home_shard"], row["shard"], row["slot"]) for row in rows
    ] == reference_ring_walk(spark, ring, rows, existing_rows)


@pytest.mark.parametrize(
    "ring, count",
    [
        (HashRing(7, 16), 3001),
        (HashRing(5, 1, slack=0.2), 400),
        (HashRing(16), 5),
        (HashRing(1), 9),
    ],
)
def test_shard_assignments_match_reference(spark, tmp_path, ring, count):
    rows = collect_rows(
        write_shards(make_numbered_documents(spark, count), f"{tmp_path}/shards", ring)
    )
    assert sorted(row["doc_id"] for row in rows) == list(range(count))
    assert_matches_ring_walk(spark, ring, rows)
    loads = [sum(row["shard"] == shard for row in rows) for shard in range(ring.shards)]
    assert max(loads) <= count * (1 + ring.slack) / ring.shards + 1
    assert ring.slack or max(loads) - min(loads) <= 1
    assert {path.name for path in tmp_path.glob("shards/*/")} == {
        f"shard={row['shard']}" for row in rows
    }
    for path in tmp_path.glob("shards/*/*.parquet"):
        slots = pq.ParquetFile(path).read()["slot"].to_pylist()
        assert slots == sorted(slots)


def test_resharding_moves_few_rows_and_is_independent_of_partitioning(
    spark, tmp_path, settings
):
    def assign_shards(count, num_shards):
        sharded_df = write_shards(
            make_numbered_documents(spark, count).repartition(num_shards),
            f"{tmp_path}/shards",
            HashRing(num_shards),
        )
        return {
            doc_id: (row["shard"], row["slot"])
            for doc_id, row in index_by_doc_id(sharded_df).items()
        }

    def compute_moved_fraction(after):
        return sum(
            after[doc_id][0] != shard for doc_id, (shard, _) in before.items()
        ) / len(before)

    before = assign_shards(20_000, 8)
    assert compute_moved_fraction(assign_shards(20_000, 9)) < 1.5 / 9
    assert compute_moved_fraction(assign_shards(20_200, 8)) < 0.01
    settings({"spark.sql.shuffle.partitions": "37"})
    assert assign_shards(20_000, 8) == before


@pytest.mark.parametrize(
    "ring, loads",
    [(HashRing(3), [121, 120, 120]), (HashRing(5), [100, 100, 100])],
    ids=["same", "grown"],
)
def test_incremental_write_appends_slots_to_shards_with_capacity(
    spark, tmp_path, ring, loads
):
    existing_df = spark.range(-300, 0).selectExpr(
        "id AS doc_id", "int(pmod(id, 3)) AS shard", "(id + 300) DIV 3 AS slot"
    )
    new_rows = collect_rows(
        write_shards(
            make_numbered_documents(spark, 61),
            f"{tmp_path}/added",
            ring,
            after=existing_df,
        )
    )
    assert sorted(row["doc_id"] for row in new_rows) == list(range(61))
    assert_matches_ring_walk(spark, ring, new_rows, collect_rows(existing_df))
    shards = group_rows([*collect_rows(existing_df), *new_rows], "shard")
    assert all(
        sorted(row["slot"] for row in group) == list(range(len(group)))
        for group in shards.values()
    )
    assert [len(shards[shard,]) for shard in range(3)] == loads
    with pytest.raises(ValueError, match="shards that the ring lacks"):
        write_shards(
            make_numbered_documents(spark, 1),
            f"{tmp_path}/refused",
            HashRing(2),
            after=existing_df,
        )


def test_skewed_key_overflows_to_other_shards(spark, tmp_path):
    key_expr = (
        "CASE WHEN id < 1200 THEN 7 WHEN id < 1500 THEN NULL ELSE id END AS doc_id"
    )
    input_df = spark.range(2000).selectExpr(key_expr, "string(id % 2) AS text")
    rows = collect_rows(write_shards(input_df, f"{tmp_path}/shards", HashRing(4)))
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
        map(tuple, input_df.collect())
    )
    assert Counter(row["shard"] for row in rows) == dict.fromkeys(range(4), 500)
    assert len({row["home_shard"] for row in group_rows(rows, "doc_id")[7,]}) == 1
    assert_matches_ring_walk(spark, HashRing(4), rows)


def test_preserves_edge_case_texts_and_handles_column_name_conflicts(spark, tmp_path):
    extra_columns = {
        name: F.lit(name)
        for name in (
            "row",
            "span",
            "load",
            "first",
            "cell",
            "count",
            "a.b",
            "Slot",
            "shard",
        )
    }
    input_df = make_documents_df(spark, make_edge_case_texts()).withColumns(
        {**extra_columns, "tags": F.create_map(F.lit("k"), F.lit(1))}
    )
    sharded_df = write_shards(input_df, f"{tmp_path}/shards", HashRing(2))
    assert sharded_df.columns == [
        *input_df.drop("slot", "shard").columns,
        "position",
        "ticket",
        "home_shard",
        "slot",
        "shard",
    ]
    rows = index_by_doc_id(sharded_df)
    assert [rows[i]["text"] for i in range(len(rows))] == make_edge_case_texts()
    assert all(
        row["span"] == "span" and row["a.b"] == "a.b" and row["shard"] in (0, 1)
        for row in rows.values()
    )


def test_handles_empty_input_and_rejects_invalid_ring_config(spark, tmp_path):
    assert (
        write_shards(
            make_numbered_documents(spark, 0), f"{tmp_path}/shards", HashRing(3)
        ).count()
        == 0
    )
    for config in ({"shards": 0}, {"shards": 1 << 20}, {"shards": 2, "slack": -0.1}):
        with pytest.raises(ValueError, match="a ring needs"):
            HashRing(**config)
