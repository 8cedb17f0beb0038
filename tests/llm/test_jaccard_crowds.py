"""Test recall and linear scaling on large groups of near-duplicates whose original is not in the corpus."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwatch.llm import jaccard_crowds, jaccard_verification, key_bitmap
from shelfwatch.llm.jaccard_join import jaccard_components, jaccard_links
from tests.llm.corpus import make_documents_df


def make_text_variant(variant_id, edit_positions, length=100):
    return " ".join(
        f"own{variant_id}" if position in edit_positions else f"word{position}"
        for position in range(length)
    )


@pytest.fixture
def moves(monkeypatch):
    """Record how many sets each verification step shuffles to an anchor or a tile."""

    def with_row_count(step):
        def wrapper(*args):
            counts.append((df := step(*args)).count())
            return df

        return wrapper

    counts = []
    for name in ("_with_anchors", "_tiles"):
        monkeypatch.setattr(
            jaccard_verification,
            name,
            with_row_count(getattr(jaccard_verification, name)),
        )
    return counts


def test_splitting_large_groups_preserves_all_links(spark, monkeypatch, moves):
    monkeypatch.setattr(jaccard_crowds, "CROWD_MEMBERS", 50)
    monkeypatch.setattr(jaccard_crowds, "PAIRS_PER_MOVE", 0)
    rng = random.Random(1)
    texts = [
        make_text_variant(
            i, rng.sample(range(400), rng.randint(1, 3)), 400 + (i % 40 == 0)
        )
        for i in range(300)
    ]
    shingle_sets = [
        set(zip(words, words[1:], words[2:])) for words in map(str.split, texts)
    ]
    expected = {
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if 100 * len(x & y) >= 97 * len(x | y)
    }
    _, links_df = jaccard_links(make_documents_df(spark, texts), width=3, percent=97)
    assert {(link.class_id, link.other_id) for link in links_df.collect()} == expected
    assert len(moves) > 2 and moves[1] > 0


def test_shuffled_rows_scale_linearly_with_group_size(spark, moves):
    edit_positions = [*range(5, 45), *range(55, 95)] * 50
    texts = [
        make_text_variant(doc_id, [position])
        for doc_id, position in enumerate(edit_positions)
    ]
    components_df = jaccard_components(
        make_documents_df(spark, texts), width=3, percent=90
    ).select("doc_id", "component_id")
    assert dict(components_df.collect()) == {
        doc_id: 40 * (position > 50) for doc_id, position in enumerate(edit_positions)
    }
    assert sum(moves) < 5 * len(texts)


@pytest.mark.parametrize("max_words, strangers", [(1 << 22, 0.03), (4, 1)])
def test_bitmap_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, max_words, strangers
):
    monkeypatch.setattr(key_bitmap, "MAX_WORDS", max_words)
    hashes = np.array(spark.range(6000).select(F.xxhash64("id")).collect()).ravel()
    might_contain = key_bitmap.build_bitmap_filter(spark.range(1000), F.xxhash64("id"))(
        hashes
    )
    assert might_contain[:1000].all() and might_contain[1000:].mean() <= strangers
