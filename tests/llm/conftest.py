"""Shared dataset fixtures for the corpus tests."""

import math
import random

import pytest

from tests.llm.corpus import make_edge_case_documents, write_corpus

LABELS = [
    {"doc_id": doc_id, "toxic": None if doc_id % 37 == 1 else int(doc_id % 5 == 0)}
    for doc_id in range(150)
]


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write a corpus with edge-case values and unique IDs."""
    rng = random.Random(3)
    vectors = [
        [rng.choice([-0.5, 0, 0.001, 0.5]) for _ in range(3)] for _ in range(260)
    ]
    vectors[50], vectors[100], vectors[7], vectors[8] = (
        None,
        [1, None, 1],
        [9, math.inf, 9],
        [9, math.nan, 9],
    )
    embeddings = [
        {
            "vec_id": i - 50,
            "embedding": vector and vector + [0] * 61,
            "label": (0, 1, 9, 9, 1, 0, None)[i % 7],
        }
        for i, vector in enumerate(vectors)
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        make_edge_case_documents(),
        LABELS,
        embeddings,
    )


@pytest.fixture(scope="session")
def repeated_dir(tmp_path_factory):
    """Write a corpus with duplicate rows, an ID shared by two texts, and null IDs."""
    rows = make_edge_case_documents()[:150]
    rows += [
        *rows[:20],
        {**rows[31], "doc_id": 32},
        {**rows[41], "doc_id": None},
        {"doc_id": None},
    ]
    embeddings = [
        {"vec_id": vec_id, "embedding": [0.5, i]}
        for i, vec_id in enumerate([0, 0, 1, 1, None, 50])
    ]
    labels = [*LABELS, *LABELS[:9], {"doc_id": None, "toxic": 1}]
    return write_corpus(
        tmp_path_factory.mktemp("repeated-corpus"), rows, labels, embeddings
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))
