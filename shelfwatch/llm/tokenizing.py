"""Tokenize texts using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from shelfwatch.llm.arrays import (
    lengths_to_offsets,
    compute_with_cache,
    split_words,
    chunk_texts,
    unpack_lists,
)
from shelfwatch.llm.frames import with_text_features

TEXT_CHUNK_BYTES = 8 << 20
# While encoding, the tokenizer uses about 100 times the text's size in memory.
TOKENIZER_CHUNK_BYTES = 64 << 10
PROBE_TEXT = (
    " It's  a\tprobe,\nof 12 words:\r\n\x0bwhite\x0cspace é \u0301x MAY matter. "
)

EncodeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class TextEncoder:
    """Tokenizer wrapper that appends ``end_id`` to every text. Null texts are treated as empty.

    Set ``by_word`` for a tokenizer that splits on whitespace and discards it. The ids are identical,
    but each worker encodes a word only once, which is several times faster.
    """

    def __init__(self, path: str, end_id: int, by_word: bool = False) -> None:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        text_encoding, *word_encodings = tokenizer.encode_batch_fast(
            [PROBE_TEXT, *PROBE_TEXT.split()], add_special_tokens=False
        )
        if by_word and text_encoding.ids != [
            token for encoding in word_encodings for token in encoding.ids
        ]:
            raise ValueError(
                f"{path} encodes white space, so it can't be applied by word"
            )
        self.definition = tokenizer.to_str()
        self.end_id = end_id
        self.by_word = by_word
        self.id_type = np.dtype(
            "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        )

    def for_tasks(self, spark: SparkSession) -> EncodeFn:
        """Return a function that encodes texts into token ids and offsets. Executors don't need the tokenizer file."""
        # Workers reuse broadcast values across tasks, so this also caches the tokenizer and the encoded words.
        cache = spark.sparkContext.broadcast({"definition": self.definition})
        end_id = self.end_id
        by_word = self.by_word
        id_type = self.id_type

        def tokenize(texts: pa.Array) -> pa.Array:
            if "tokenizer" not in cache.value:
                os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
                cache.value["tokenizer"] = Tokenizer.from_str(cache.value["definition"])
            arrays = [pa.array([], pa.list_(pa.from_numpy_dtype(id_type)))]
            for chunk in chunk_texts(texts, TOKENIZER_CHUNK_BYTES):
                encodings = cache.value["tokenizer"].encode_batch_fast(
                    texts[chunk].to_pylist(), add_special_tokens=False
                )
                id_lists = [encoding.ids for encoding in encodings]
                ids = np.fromiter(chain.from_iterable(id_lists), id_type)
                arrays.append(
                    pa.ListArray.from_arrays(
                        lengths_to_offsets(list(map(len, id_lists))), ids
                    )
                )
            return pa.concat_arrays(arrays)

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            if by_word:
                words, text_offsets = split_words(texts)
                dict_array = words.dictionary_encode()
                ids, offsets = unpack_lists(
                    compute_with_cache(
                        cache.value, dict_array.dictionary, tokenize
                    ).take(dict_array.indices)
                )
                offsets = offsets[text_offsets]
            else:
                ids, offsets = unpack_lists(tokenize(texts.fill_null("")))
            return np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                len(offsets)
            )

        return encode


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def encode_texts(
    documents: DataFrame, encoder: TextEncoder, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` and ``ids``, a binary column of token ids in the encoder's ``id_type``. Does not shuffle.

    Duplicate texts within a chunk, such as adjacent copies in a data mix, are encoded only once.
    """
    encode = encoder.for_tasks(documents.sparkSession)

    def encode_distinct(texts: pa.Array) -> list[pa.Array]:
        dict_array = texts.fill_null("").dictionary_encode()
        ids, offsets = encode(dict_array.dictionary)
        buffers = [None, pa.py_buffer(ids.itemsize * offsets), pa.py_buffer(ids)]
        payloads = pa.Array.from_buffers(
            pa.large_binary(), len(dict_array.dictionary), buffers
        )
        return [
            pa.array(np.diff(offsets)).take(dict_array.indices),
            payloads.take(dict_array.indices),
        ]

    return with_text_features(
        documents,
        text_col,
        encode_distinct,
        "n_tokens bigint, ids binary",
        TEXT_CHUNK_BYTES,
    )
