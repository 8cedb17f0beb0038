"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfwatch.llm import jaccard_verification
from shelfwatch.llm.arrays import build_shingle_sets
from shelfwatch.llm.jaccard_join import jaccard_components, jaccard_links
from shelfwatch.llm.jaccard_signatures import SizeBands
from tests.llm.corpus import (
    index_by_doc_id,
    make_documents_df,
    ascii_lower,
    random_words,
    make_edge_case_texts,
    split_words,
)


def get_shingles(text, width):
    words = split_words(ascii_lower(text))
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def make_adversarial_texts():
    """Generate near-duplicate groups, an edit chain, texts spanning size bands or sharing a passage, and tiny texts."""
    rng = random.Random(4)
    texts = make_edge_case_texts()

    def apply_random_edits(words, num_edits):
        words = list(words)
        for _ in range(num_edits):
            i = rng.randrange(len(words))
            words[i : i + rng.randint(0, 1)] = rng.choices(
                ["the", "of"], k=rng.randint(0, 1)
            )
        return words

    for length in (12, 40, 90, 200):
        base = random_words(rng, length)
        texts += [
            " ".join(apply_random_edits(base, rng.randint(0, 1 + length // 20)))
            for _ in range(50)
        ]
    chain_words = random_words(rng, 150)
    texts += [
        " ".join(chain_words := apply_random_edits(chain_words, 3)) for _ in range(40)
    ]
    prefix_source = random_words(rng, 400)
    passage = random_words(rng, 80)
    texts += [" ".join(prefix_source[: int(1.105**step)]) for step in range(60)]
    texts += [
        " ".join(passage + random_words(rng, rng.randint(1, 30))) for _ in range(60)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(80)]
    rng.shuffle(texts)
    return texts


def brute_force_links(texts, width, percent):
    shingle_sets = [get_shingles(text, width) for text in texts]
    class_ids = [
        shingle_sets.index(shingles) if shingles else i
        for i, shingles in enumerate(shingle_sets)
    ]
    links = {}
    for left, right in combinations(
        sorted({i for i in class_ids if shingle_sets[i]}), 2
    ):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if 100 * overlap >= percent * (
            union_size := len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            links[left, right] = overlap / union_size
    return shingle_sets, class_ids, links


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(jaccard_verification, "TILE_SHINGLES", 8000)


@pytest.mark.parametrize("width, percent", [(3, 90), (2, 55)])
def test_links_match_brute_force(spark, small_tiles, width, percent):
    texts = make_adversarial_texts()
    _, class_ids, expected = brute_force_links(texts, width, percent)
    members_df, links_df = jaccard_links(
        make_documents_df(spark, texts), width, percent
    )
    assert {
        doc_id: row["class_id"] for doc_id, row in index_by_doc_id(members_df).items()
    } == dict(enumerate(class_ids))
    assert sorted(map(tuple, links_df.collect())) == sorted(
        (*pair, similarity) for pair, similarity in expected.items()
    )


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_connected_components_match_brute_force(spark, small_tiles, width, percent):
    texts = make_adversarial_texts()
    shingle_sets, roots, links = brute_force_links(texts, width, percent)
    for pair in links:
        low, high = sorted(roots[node] for node in pair)
        roots = [low if root == high else root for root in roots]
    rows = index_by_doc_id(
        jaccard_components(make_documents_df(spark, texts), width, percent)
    )
    assert [rows[i]["component_id"] for i in range(len(texts))] == roots
    assert [rows[i]["n_shingles"] for i in range(len(texts))] == list(
        map(len, shingle_sets)
    )


@given(
    st.lists(st.none() | st.text("aAbé\x00 \n ", max_size=40), max_size=8),
    st.integers(1, 5),
)
def test_shingle_hashes_preserve_intersection_sizes(texts, width):
    hashes, offsets = build_shingle_sets(pa.array(texts, pa.string()), width)
    actual = [hashes[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    expected = [get_shingles(text, width) for text in texts]
    assert all(doc_hashes == sorted(set(doc_hashes)) for doc_hashes in actual)
    assert [len(set(a) & set(b)) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@given(st.integers(1, 10**6), st.floats(0, 1), st.integers(30, 100))
def test_similar_sizes_share_a_band_with_enough_segments(small_size, growth, percent):
    large_size = small_size + int(growth * (small_size * 100 // percent - small_size))
    bands = SizeBands(percent)
    set_indices, band_ids = bands.visits(np.array([small_size, large_size]))
    band = band_ids[set_indices == 1][0]
    distance = (small_size + large_size) * (100 - percent) // (100 + percent)
    assert band in band_ids[set_indices == 0]
    assert all(
        distance <= bands.reach(size, band) < bands.segments[band]
        for size in (small_size, large_size)
    )
