"""Test source mixing: target sizes, guaranteed copies and sampling."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwatch.llm.source_mixing import apply_mix, assign_cyclic_weights, plan_mix
from tests.support import assert_same_rows, group_rows, collect_rows


def run_mix(documents_df, weights, **options):
    weights = documents_df.sparkSession.createDataFrame(
        list(weights.items()), "source string, weight double"
    )
    return collect_rows(
        apply_mix(documents_df, plan_mix(documents_df, weights, **options))
    )


def test_redistributes_excess_from_capped_sources(spark):
    counts = {"tiny": 1, "small": 10, "large": 59, None: 20, "unlisted": 10}
    rows = [
        (i, source, 10) for source, count in counts.items() for i in range(count)
    ] + [(None, "large", None)]
    documents_df = spark.createDataFrame(rows, "doc_id bigint, source string, size int")
    sources = group_rows(
        run_mix(documents_df, {"tiny": 5.0, "small": 2.5, "large": 1.0, None: 1.0}),
        "source",
    )
    actual = {
        name: (group[0]["target"], {row["copies"] for row in group})
        for (name,), group in sources.items()
    }
    expected = {
        "tiny": (30, {3}),
        "small": (300, {3}),
        "large": (335, {0, 1}),
        None: (335, {1, 2}),
    }
    assert actual == {**expected, "unlisted": (0, {0})}


def test_sampling_rates_match_inclusion_probabilities(spark):
    documents_df = spark.range(12_000).selectExpr(
        "id AS doc_id", "'hot' AS source", "int(pow(8, id % 4)) AS size"
    )
    rows = run_mix(documents_df, {"hot": 1.0}, share=0.95)
    assert abs(sum(row["taken"] for row in rows) - rows[0]["target"]) <= 256
    probabilities = {
        size: group[0]["inclusion"]
        for (size,), group in group_rows(rows, "size").items()
    }
    assert probabilities[512] == 1 and probabilities[64] == pytest.approx(
        8 * probabilities[1]
    )
    for (size,), group in group_rows(rows, "size").items():
        assert np.mean([row["copies"] for row in group]) == pytest.approx(
            probabilities[size], abs=0.025
        )
    assert_same_rows(
        run_mix(documents_df.repartition(7), {"hot": 1.0}, share=0.95), rows
    )


def test_weights_cycle_by_code_point_with_null_last(spark):
    documents_df = spark.createDataFrame(
        [(name,) for name in ("é", None, "a", "B", "a")], "source string"
    )
    assert dict(assign_cyclic_weights(documents_df, (5, 2, 1)).collect()) == {
        "B": 5,
        "a": 2,
        "é": 1,
        None: 5,
    }


def test_sample_matches_reference_pareto_sampling(spark):
    documents_df = spark.range(600).selectExpr(
        "id AS doc_id", "string(id % 3) AS source", "1 + id * id % 997 AS size"
    )
    documents_df = documents_df.withColumn(
        "hash", F.xxhash64(F.lit(0), "doc_id", "size")
    )
    for group in group_rows(
        run_mix(documents_df, {"0": 5.0, "1": 2.0, "2": 1.0}), "source"
    ).values():
        full_copies, remainder = divmod(
            group[0]["target"], sum(row["size"] for row in group)
        )
        low, high = 0, 1
        for _ in range(60):
            scale = (low + high) / 2
            below_target = (
                sum(row["size"] * min(scale * row["size"] ** 0.5, 1) for row in group)
                < remainder
            )
            low, high = (scale, high) if below_target else (low, scale)

        def compute_pareto_key(row):
            draw = row["hash"] % 2**64 / 2**64
            probability = min(scale * row["size"] ** 0.5, 1)
            return draw / (1 - draw) * (1 - probability) / probability

        ranked = sorted(group, key=compute_pareto_key)
        count = min(
            range(len(group) + 1),
            key=lambda n: abs(sum(row["size"] for row in ranked[:n]) - remainder),
        )
        assert [row["copies"] for row in ranked] == [
            full_copies + (rank < count) for rank in range(len(group))
        ]
