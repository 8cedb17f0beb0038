"""Test that padded batches contain their sequences' token IDs in slot order."""

import numpy as np

from shelfwatch.llm.queries import load_word_encoder
from shelfwatch.llm.token_batches import (
    to_id_matrix,
    build_padded_batches,
    build_token_sequences,
)
from tests.llm.corpus import make_documents_df, make_edge_case_documents
from tests.support import group_rows, collect_rows


def test_batches_are_padded_matrices_within_token_budget(spark):
    rows = make_edge_case_documents()[:30]
    encoder = load_word_encoder()
    rows += [
        rows[0],
        {**rows[1], "doc_id": 2},
        {**rows[3], "doc_id": None},
        {"doc_id": 99, "text": None},
    ]
    sequences_df = build_token_sequences(
        make_documents_df(spark, rows),
        encoder,
        max_length=64,
        n_buckets=3,
        token_budget=300,
    )
    rows_by_batch = group_rows(collect_rows(sequences_df), "batch_id")
    assert sum(
        row["start"] == 0 for group in rows_by_batch.values() for row in group
    ) == len(rows)

    for batch in collect_rows(
        build_padded_batches(sequences_df, encoder.id_type, pad_id=258)
    ):
        group, matrix = sorted(
            rows_by_batch.pop((batch["batch_id"],)), key=lambda row: row["slot"]
        ), to_id_matrix(batch)
        assert matrix.size <= 300
        assert matrix.tolist() == [
            [*np.frombuffer(row["ids"], "<u2"), *[258] * row["padding"]]
            for row in group
        ]
        assert list(zip(batch["doc_ids"], batch["lengths"])) == [
            (row["doc_id"], row["n_tokens"]) for row in group
        ]
    assert not rows_by_batch
