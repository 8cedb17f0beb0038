"""Test every job on realistic, edge-case (including conflicting columns), duplicate and empty inputs."""

import math
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfwatch.llm import queries, queries_sql
from shelfwatch.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import (
    index_by_doc_id,
    reconstruct_documents,
    run_sql,
    split_words,
)
from tests.support import assert_same_rows, group_rows, load

PER_DOCUMENT_JOBS = (
    queries.near_duplicate_groups,
    queries.text_likelihoods,
    queries.quality_report,
    queries.document_languages,
    queries.source_mix,
    queries.toxicity_scores,
    queries.document_licenses,
)
JOBS = (
    *(
        *PER_DOCUMENT_JOBS,
        queries.token_export,
        queries.training_batches,
        queries.document_shards,
    ),
    *(queries.nearest_embeddings, queries.embedding_clusters, queries.training_triples),
)
parametrize_tables = pytest.mark.parametrize("tables", ["sample", "odd"])


@pytest.fixture(scope="module")
def folders(sample_dir, odd_dir, repeated_dir, empty_dir):
    return {
        "sample": sample_dir,
        "odd": odd_dir,
        "repeated": repeated_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def result(spark, folders):
    """Run jobs concurrently in one Spark session, since small jobs spend most of their time waiting."""
    pool = ThreadPoolExecutor(6)
    futures = {
        (job, name): pool.submit(
            lambda job, folder: job(spark, folder).toArrow(), job, folder
        )
        for job in JOBS
        for name, folder in folders.items()
    }
    yield lambda job, tables: futures[job, tables].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def token_ids(folders):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER_FILE))

    def encode(tables):
        rows = sorted(load(folders[tables], "documents"), key=lambda row: row["doc_id"])
        encodings = tokenizer.encode_batch(
            [row["text"] or "" for row in rows], add_special_tokens=False
        )
        return {
            row["doc_id"]: [*encoding.ids, 1] for row, encoding in zip(rows, encodings)
        }

    return encode


@parametrize_tables
@pytest.mark.parametrize(
    "job, statement",
    [
        pytest.param(
            queries.near_duplicate_groups,
            queries_sql.NEAR_DUPLICATE_GROUPS,
            id="groups",
        ),
        pytest.param(
            queries.quality_report, queries_sql.TEXT_STATISTICS, id="statistics"
        ),
        pytest.param(
            queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS, id="neighbours"
        ),
        pytest.param(
            queries.text_likelihoods, queries_sql.WORD_SCORES, id="word_scores"
        ),
        pytest.param(
            queries.embedding_clusters, queries_sql.EMBEDDING_CLUSTERS, id="clusters"
        ),
        pytest.param(
            queries.training_triples, queries_sql.TRAINING_TRIPLES, id="triples"
        ),
    ],
)
def test_matches_sql(result, folders, job, statement, tables):
    expected = run_sql(folders[tables], statement)
    actual = result(job, tables).select(expected.column_names)
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_empty_output(result, job):
    assert len(result(job, "empty")) == 0
    assert result(job, "empty").column_names == result(job, "sample").column_names


@pytest.mark.parametrize("tables", ["odd", "repeated"])
@pytest.mark.parametrize("job", PER_DOCUMENT_JOBS)
def test_returns_one_row_per_input_row(result, folders, job, tables):
    expected = Counter(row["doc_id"] for row in load(folders[tables], "documents"))
    assert Counter(result(job, tables)["doc_id"].to_pylist()) == expected


@pytest.mark.parametrize("job", [*PER_DOCUMENT_JOBS, queries.token_export])
def test_duplicate_rows_get_identical_results(result, job):
    rows = group_rows(result(job, "repeated").to_pylist(), "doc_id")
    for doc_id in range(20):
        assert_same_rows(rows[doc_id,][:1], rows[doc_id,][1:])


def test_nearest_embeddings_deduplicates_vector_ids(result):
    actual = sorted(
        tuple(row.values())[:3]
        for row in result(queries.nearest_embeddings, "repeated").to_pylist()
    )
    assert actual == [(0, 1, 1), (0, 2, 50), (50, 1, 1), (50, 2, 0)]


def test_quality_filter_agrees_with_labels(result, sample_dir):
    rows = index_by_doc_id(result(queries.quality_report, "sample"))
    labeled_rows = [
        (label["quality"], rows[label["doc_id"]])
        for label in load(sample_dir, "labels")
    ]
    assert (
        np.mean(
            [
                row["kept"]
                for is_good, row in labeled_rows
                if is_good and not row["base_failed"]
            ]
        )
        > 0.97
    )
    assert np.mean([row["kept"] for is_good, row in labeled_rows if not is_good]) < 0.2
    assert not any(row["kept"] and row["base_failed"] for row in rows.values())


def test_context_mixing_compresses_holdout_texts(result):
    holdout_rows = [
        row
        for row in result(queries.text_likelihoods, "sample").to_pylist()
        if row["held_out"]
    ]
    assert np.median([row["bits_per_byte"] for row in holdout_rows]) < 2.4
    assert all(
        -math.inf < score < 0
        for score in result(queries.text_likelihoods, "odd")["score"].to_pylist()
    )


@parametrize_tables
def test_language_detection_accuracy_on_holdout(result, folders, tables):
    rows = index_by_doc_id(result(queries.document_languages, tables))
    is_correct = []
    for document in load(folders[tables], "documents"):
        row = rows[document["doc_id"]]
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert (row["lang_pred"] != "und") == any(
            map(str.isalpha, document["text"] or "")
        )
        assert 0 <= row["score"] <= 1
        if row["held_out"] and document["lang"] and document["text"]:
            is_correct.append(row["lang_pred"] == document["lang"])
    assert np.mean(is_correct) > 0.98


@parametrize_tables
def test_toxicity_recall_and_false_positive_rate_on_holdout(result, folders, tables):
    rows = index_by_doc_id(result(queries.toxicity_scores, tables))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows.values()
    )
    labeled_rows = [
        (label["toxic"], rows[label["doc_id"]])
        for label in load(folders[tables], "labels")
    ]
    assert (
        np.mean(
            [
                row["predicted"]
                for toxic, row in labeled_rows
                if row["held_out"] and toxic == 1
            ]
        )
        > 0.8
    )
    assert (
        np.mean(
            [
                row["predicted"]
                for toxic, row in labeled_rows
                if row["held_out"] and toxic == 0
            ]
        )
        < 0.03
    )


@parametrize_tables
def test_source_mix_approximates_target_sizes(result, folders, tables):
    rows = result(queries.source_mix, tables).to_pylist()
    sizes = Counter()
    for document in load(folders[tables], "documents"):
        sizes[document["source"]] += len(split_words(document["text"]))
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}, {}
    while unallocated := [name for name in names if name not in targets]:
        scale = (sizes.total() - sum(targets.values())) / sum(
            weights[name] for name in unallocated
        )
        capped = {
            name: 3 * sizes[name]
            for name in unallocated
            if scale * weights[name] > 3 * sizes[name]
        }
        targets |= capped or {name: scale * weights[name] for name in unallocated}
    for (name,), group in group_rows(rows, "source").items():
        assert group[0]["source_size"] == sizes[name] and group[0][
            "target"
        ] == pytest.approx(targets[name])
        assert (
            abs(sum(row["taken"] for row in group) - targets[name])
            <= max(row["size"] for row in group) / 2 + 1e-6
        )
        assert all(0 <= row["taken"] <= 3 * row["size"] for row in group)


@parametrize_tables
def test_exported_tokens_match_reference_tokenizer(result, token_ids, tables):
    expected, start = [], 0
    for doc_id, ids in token_ids(tables).items():
        checksum = zlib.crc32(np.array(ids, "<u4").tobytes())
        expected.append(
            {
                "doc_id": doc_id,
                "start": start,
                "n_tokens": len(ids),
                "ids_crc32": checksum,
            }
        )
        start += len(ids)
    assert_same_rows(result(queries.token_export, tables), expected)


@parametrize_tables
def test_batches_preserve_all_tokens(result, token_ids, tables):
    rows_by_doc = group_rows(
        result(queries.training_batches, tables).to_pylist(), "doc_id"
    )
    counts = {
        doc_id: sum(row["n_tokens"] for row in rows)
        for (doc_id,), rows in rows_by_doc.items()
    }
    assert counts == {doc_id: len(ids) for doc_id, ids in token_ids(tables).items()}
    reconstructed = reconstruct_documents(
        result(queries.training_batches, tables).to_pylist()
    )
    assert reconstructed == {
        (doc_id, tuple(ids)): 1 for doc_id, ids in token_ids(tables).items()
    }


@pytest.mark.parametrize("tables", ["sample", "odd", "repeated"])
def test_shards_are_balanced_and_contain_each_document_once(result, folders, tables):
    rows = result(queries.document_shards, tables).to_pylist()
    texts = (
        (row["doc_id"], (row["text"] or "").encode())
        for row in load(folders[tables], "documents")
    )
    expected = Counter(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts
    )
    assert (
        Counter((row["doc_id"], row["size"], row["text_crc32"]) for row in rows)
        == expected
    )
    for shard in range(16):
        slots = sorted(row["slot"] for row in rows if row["shard"] == shard)
        assert slots == list(range(len(rows) // 16 + (shard < len(rows) % 16)))


def test_detects_license_notices_without_false_positives(result, sample_dir):
    license_phrases = {
        "Apache-2.0": "apache license, version 2.0",
        "CC-BY-NC-4.0": "cc by-nc 4.0",
        "GPL-3.0": "gnu general public license, version 3",
        "LicenseRef-Proprietary": "all rights reserved",
        "MIT": "under the mit license",
    }
    rows = index_by_doc_id(result(queries.document_licenses, "sample"))
    for document in load(sample_dir, "documents"):
        text = " ".join(document["text"].lower().split())
        matched = [name for name, phrase in license_phrases.items() if phrase in text]
        non_proprietary = [name for name in matched if name != "LicenseRef-Proprietary"]
        assert rows[document["doc_id"]]["licenses"] == (non_proprietary or matched)
