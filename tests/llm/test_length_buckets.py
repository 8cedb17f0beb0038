"""Test bucket lengths against exhaustive search and verify batch invariants."""

import random
from collections import Counter
from itertools import combinations

from hypothesis import given
from hypothesis import strategies as st

from shelfwatch.llm.length_buckets import bucket_batches, find_optimal_buckets
from tests.support import assert_same_rows, group_rows, collect_rows


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**9), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_buckets_minimize_padding(histogram, n_buckets):
    def compute_padding(buckets):
        return sum(
            n * (min(bound for bound in buckets if bound >= length) - length)
            for length, n in histogram.items()
        )

    actual = find_optimal_buckets(histogram, n_buckets)
    candidates = combinations(histogram, min(n_buckets, len(histogram)) - 1)
    assert len(actual) <= n_buckets and compute_padding(actual) == min(
        compute_padding([*bounds, max(histogram)]) for bounds in candidates
    )


def test_batches_fill_token_budget_and_preserve_all_tokens(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(12)
    lengths = [(i, 7 if i % 3 == 0 else rng.randint(1, 120)) for i in range(900)]
    lengths += [(5000, 1000), (5000, 1000), (None, 3), (5001, 0), (5002, None)]
    docs_df = spark.createDataFrame(lengths, "doc_id bigint, n_tokens int")
    rows = collect_rows(
        bucket_batches(docs_df, max_length=100, n_buckets=4, token_budget=450)
    )

    copies = group_rows(rows, "doc_id", "copy")
    packed_lengths = Counter(
        (doc_id, sum(row["n_tokens"] for row in chunks))
        for (doc_id, _), chunks in copies.items()
    )
    assert packed_lengths == Counter(
        (doc_id, length or 0) for doc_id, length in lengths
    )
    assert all(
        sorted(row["start"] for row in chunks) == list(range(0, 100 * len(chunks), 100))
        for chunks in copies.values()
    )

    batches = group_rows(rows, "batch_id", "bucket_length")
    assert {row["doc_id"] for row in batches.pop((None, None))} == {5001, 5002}
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, length), batch in batches.items():
        assert sorted(row["slot"] for row in batch) == list(range(len(batch)))
        assert all(row["padding"] == length - row["n_tokens"] >= 0 for row in batch)
        assert len(batch) == 450 // length or (
            len(batch) < 450 // length and (batch_id + 1, length) not in batches
        )
    assert_same_rows(bucket_batches(docs_df.repartition(3), 100, 4, 450), rows)


def test_padding_ties_prefer_shorter_buckets():
    assert find_optimal_buckets({1: 1, 2: 1, 3: 1}, 2) == [1, 3]
