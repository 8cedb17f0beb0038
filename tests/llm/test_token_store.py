"""Test the token store's file layout, perfect hash index and lookup by key."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfwatch.llm import arrays
from shelfwatch.llm.perfect_hash import PerfectHash
from shelfwatch.llm.token_store import TokenStore, read_token_store, write_token_store
from shelfwatch.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from tests.llm.corpus import (
    index_by_doc_id,
    make_documents_df,
    make_edge_case_texts,
    random_prose,
)


@given(st.sets(st.integers(0, 2**64 - 1), max_size=300))
def test_hash_is_minimal_and_perfect(keys):
    keys = np.array(list(keys), np.uint64)
    perfect_hash, bytes_read = PerfectHash.from_bytes(
        PerfectHash.build(keys).to_bytes() + b"and more"
    )
    assert sorted(perfect_hash.slots(keys)) == list(range(len(keys)))
    assert bytes_read == len(perfect_hash.to_bytes())


def test_hash_uses_few_bits_per_key():
    assert (
        8 * len(PerfectHash.build(np.arange(100_000, dtype=np.uint64)).to_bytes())
        < 3.5 * 100_000
    )


@pytest.mark.parametrize(
    "name, end_id, by_word, id_type",
    [
        ("word_bpe_49k.json", 1, True, "<u2"),
        ("byte_bpe_50k.json", 70_000, False, "<u4"),
    ],
)
def test_round_trip_with_multiple_shards_and_index_parts(
    spark, settings, tmp_path, name, end_id, by_word, id_type
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(10)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    path = tmp_path / "a store"
    texts = dict(
        zip(
            rng.sample(range(-500, 500), 200),
            [*make_edge_case_texts(), *(random_prose(rng, 3) for _ in range(200))],
        )
    )
    expected = {
        key: [*tokenizer.encode(texts[key] or "", add_special_tokens=False).ids, end_id]
        for key in sorted(texts)
    }
    documents_df = make_documents_df(
        spark, [{"doc_id": key, "text": text} for key, text in texts.items()]
    )
    write_token_store(
        documents_df,
        str(path),
        TextEncoder(resolve_tokenizer_path(name), end_id, by_word),
        keys_per_part=2,
    )

    shards = sorted((path / "shards").iterdir())
    assert len(shards) > 1
    assert np.concatenate(
        [np.fromfile(shard, id_type) for shard in shards]
    ).tolist() == sum(expected.values(), [])
    store = TokenStore(str(path))
    assert len(store) == len(expected) and all(
        store[key].tolist() == ids for key, ids in expected.items()
    )
    with pytest.raises(KeyError):
        store[12_345]
    rows = index_by_doc_id(
        read_token_store(spark.range(-600, 600).toDF("doc_id"), str(path))
    )
    assert {
        key: np.frombuffer(row["ids"], "<u4").tolist() for key, row in rows.items()
    } == expected


def test_write_fully_overwrites_existing_store(spark, tmp_path):
    encoder = TextEncoder(resolve_tokenizer_path("word_bpe_49k.json"), 1)
    path = str(tmp_path / "store")
    write_token_store(make_documents_df(spark, ["old", "older"]), path, encoder)
    write_token_store(
        make_documents_df(spark, [{"doc_id": 1}, {"doc_id": 1}, {"doc_id": None}]),
        path,
        encoder,
    )
    rows = read_token_store(spark.range(2).toDF("doc_id"), path).collect()
    assert [(row.doc_id, row.start, row.n_tokens) for row in rows] == [(1, 1, 1)]


def test_by_word_mode_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="white space"):
        TextEncoder(resolve_tokenizer_path("byte_bpe_50k.json"), 1, by_word=True)


def test_words_are_computed_once_until_cache_is_full(monkeypatch):
    cache, computed = {}, []

    def to_uppercase(words):
        computed.extend(words.to_pylist())
        return pa.array([word.upper() for word in words.to_pylist()], pa.string())

    for words in ("ab", "bca", "dc"):
        assert arrays.compute_with_cache(
            cache, pa.array(list(words)), to_uppercase
        ).to_pylist() == list(words.upper())
        monkeypatch.setattr(arrays, "MEMO_BYTES", 0)
    assert computed == list("abcdc")
