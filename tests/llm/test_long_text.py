"""Test that every text job processes a 20 MB document in full. Its closing insults and license notice are synthetic."""

import random
import zlib

import numpy as np
import pytest

from shelfwatch.llm import queries
from tests.llm.conftest import LABELS
from tests.llm.corpus import make_edge_case_documents, random_prose, write_corpus
from tests.support import submit_jobs

LONG_DOC_ID = 1000
PAGE = (
    "\n".join(random_prose(random.Random(line), 4, "south") for line in range(1000))
    + "\n"
)
NUM_PAGES = 1 + 20_000_000 // len(PAGE.encode())
ENDING = "You dimwit. What a blockhead. A numbskull.\nReleased under the MIT License."
NUM_WORDS = NUM_PAGES * len(PAGE.split()) + len(ENDING.split())
EXPECTED = {
    queries.text_likelihoods: {"n_tokens": NUM_WORDS + 1},
    queries.quality_report: {
        "n_words": NUM_WORDS,
        "n_dup_lines": 1000 * (NUM_PAGES - 1),
    },
    queries.document_licenses: {"licenses": ["MIT"]},
    queries.near_duplicate_groups: {"component_id": LONG_DOC_ID},
    queries.document_languages: {"lang_pred": "south"},
    queries.toxicity_scores: {"predicted": 1, "n_toxic_sentences": 3},
    queries.source_mix: {"size": NUM_WORDS},
    queries.document_shards: {"size": NUM_PAGES * len(PAGE.encode()) + len(ENDING) + 1},
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    rows = [
        *make_edge_case_documents()[:150],
        {"doc_id": LONG_DOC_ID, "text": PAGE * NUM_PAGES + ENDING},
    ]
    data_dir = write_corpus(tmp_path_factory.mktemp("long-text"), rows, LABELS)
    yield from submit_jobs(
        spark, data_dir, [*EXPECTED, queries.token_export, queries.training_batches]
    )


def get_long_doc_rows(results, job):
    return [
        row for row in results[job].result().to_pylist() if row["doc_id"] == LONG_DOC_ID
    ]


@pytest.mark.parametrize("job", EXPECTED)
def test_job_processes_full_text(results, job):
    (row,) = get_long_doc_rows(results, job)
    assert {name: row[name] for name in EXPECTED[job]} == EXPECTED[job]


def test_export_and_training_batches_have_same_token_ids(results):
    (export_row,), sequences = (
        get_long_doc_rows(results, job)
        for job in (queries.token_export, queries.training_batches)
    )
    token_ids = np.frombuffer(
        b"".join(row["ids"] for row in sorted(sequences, key=lambda row: row["start"])),
        "<u2",
    )
    assert (len(token_ids), zlib.crc32(token_ids.astype("<u4"))) == (
        export_row["n_tokens"],
        export_row["ids_crc32"],
    )
    assert len(token_ids) > NUM_WORDS
