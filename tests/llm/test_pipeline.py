"""Test the pipeline end to end and each stage in isolation on edge-case input."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfwatch.llm.queries import load_word_encoder
from tests.llm.corpus import make_documents_df, reconstruct_documents
from tests.support import assert_same_rows, load, collect_rows

STAGES = dict(corpus_pipeline.STAGES)


def ids(rows):
    return Counter(row["doc_id"] for row in rows)


@pytest.fixture(scope="module")
def alone(spark, odd_dir, repeated_dir, empty_dir):
    """Run each stage in isolation on each input table and return the output rows keyed by (stage name, directory)."""

    def run_stage(name, data_dir):
        return (
            STAGES[name](
                spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
            )
            .toArrow()
            .to_pylist()
        )

    with ThreadPoolExecutor(6) as pool:
        cases = [
            (name, data_dir)
            for name in STAGES
            for data_dir in (odd_dir, repeated_dir, empty_dir)
        ]
        return dict(zip(cases, pool.map(run_stage, *zip(*cases))))


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_retained_rows_are_unchanged_regardless_of_column_names(
    alone, odd_dir, repeated_dir, name
):
    for data_dir in (odd_dir, repeated_dir):
        input_rows = {tuple(row.items()) for row in load(data_dir, "documents")}
        assert (
            set() < {tuple(row.items()) for row in alone[name, data_dir]} <= input_rows
        )


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_produces_empty_output(alone, empty_dir, name):
    assert alone[name, empty_dir] == []


def test_filters_drop_expected_documents(alone, odd_dir):
    dropped = {
        name: set(ids(load(odd_dir, "documents")) - ids(alone[name, odd_dir]))
        for name in STAGES
    }
    assert {-1, -2, -3, -4, -9, 777} <= dropped["language"] and not dropped[
        "language"
    ] & set(range(150))
    assert dropped["toxicity"] == set(range(0, 150, 5))
    assert dropped["near_duplicates"] == {2**62, -6, -10}


def test_stages_handle_duplicate_rows(alone, repeated_dir):
    assert ids(alone["near_duplicates", repeated_dir]) == {
        **dict.fromkeys(set(range(150)) - {32}, 1),
        None: 2,
    }
    assert all(
        count % 2 == 0
        for doc_id, count in ids(alone["mixing", repeated_dir]).items()
        if doc_id in range(20)
    )
    assert ids(alone["packing", repeated_dir]) == ids(load(repeated_dir, "documents"))


def test_deduplication_keeps_min_non_null_text_per_id(spark, empty_dir):
    rows = [
        {"doc_id": 1, "text": text, "source": source}
        for text in (None, "b", "a")
        for source in "yx"
    ]
    deduplicated_df = corpus_pipeline.drop_near_duplicates(
        spark, make_documents_df(spark, rows), empty_dir
    )
    assert [(row.text, row.source) for row in deduplicated_df.collect()] == [("a", "x")]


def test_run_restores_session_config(spark, empty_dir, monkeypatch):
    def capture_config(session, docs, folder):
        snapshots.append(
            [session.conf.get(name, None) for name in corpus_pipeline.BATCH_SETTINGS]
        )
        return docs

    session, snapshots = spark.newSession(), []
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("noting", capture_config)])
    capture_config(session, corpus_pipeline.run(session, empty_dir), empty_dir)
    assert all(snapshots[0]) and not any(snapshots[1])


def test_language_filter_keeps_unlabeled_documents_with_letters(spark, empty_dir):
    filtered_df = corpus_pipeline.keep_identified(
        spark, make_documents_df(spark, ["words", "123"]), empty_dir
    )
    assert [row.text for row in filtered_df.collect()] == ["words"]


def test_preserves_user_configured_batch_sizes(spark, settings, empty_dir):
    overridden_key, *default_keys = corpus_pipeline.BATCH_SETTINGS
    settings({overridden_key: "1m"})
    corpus_pipeline.keep_identified(
        spark, make_documents_df(spark, ["words"]), empty_dir
    )
    assert spark.conf.get(overridden_key) == "1m"
    assert all(
        spark.conf.get(name) == str(corpus_pipeline.BATCH_SETTINGS[name])
        for name in default_keys
    )


def test_run_matches_sequential_stage_execution(spark, odd_dir, tmp_path):
    with ThreadPoolExecutor(1) as pool:
        pipeline_future = pool.submit(
            lambda: collect_rows(corpus_pipeline.run(spark, odd_dir))
        )
        docs_df, outputs = spark.read.parquet(f"{odd_dir}/documents.parquet"), {}
        for name, stage in STAGES.items():
            stage(spark, docs_df, odd_dir).write.parquet(str(tmp_path / name))
            docs_df = spark.read.parquet(str(tmp_path / name))
            outputs[name] = collect_rows(docs_df)
    assert_same_rows(pipeline_future.result(), outputs["packing"])
    assert (
        set(ids(outputs["mixing"]))
        < set(ids(outputs["near_duplicates"]))
        < set(ids(outputs["toxicity"]))
    )
    assert 1 < max(ids(outputs["mixing"]).values()) <= 3
    assert ids(row for row in outputs["packing"] if row["start"] == 0) == ids(
        outputs["mixing"]
    )
    tokenizer = Tokenizer.from_str(load_word_encoder().definition)
    mixed_rows = outputs["mixing"]
    encodings = tokenizer.encode_batch(
        [row["text"] for row in mixed_rows], add_special_tokens=False
    )
    expected = Counter(
        (row["doc_id"], (*encoding.ids, 1))
        for row, encoding in zip(mixed_rows, encodings)
    )
    assert reconstruct_documents(outputs["packing"]) == expected
