"""Unigram language model with Laplace smoothing, used as the baseline for ``context_mixing`` scores.

Each text is tokenized into ASCII-lowercased words followed by an end token. The vocabulary grows
with the corpus, so it stays in a DataFrame. Only a bounded set of the most frequent words is
broadcast; the remaining words are counted per text and joined to the vocabulary.

Edge cases: a null text is treated as empty and has only the end token. Texts are never truncated.
Duplicate rows are all counted, and each gets an output row. Empty input produces empty output.
Without training data, every token is out of vocabulary and has probability 1.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.arrays import (
    lengths_to_offsets,
    list_sums,
    offsets_to_parent_indices,
    split_words,
)
from shelfwatch.llm.frames import (
    with_text_features,
    ddl_to_arrow_schema,
    map_text_chunks,
    materialize_shared,
    workspace,
)

TEXT_CHUNK_BYTES = 8 << 20
# Words are never empty, so the empty string cannot collide with one.
END_TOKEN = ""


def word_scores(
    documents: DataFrame,
    train_df: DataFrame,
    broadcast_bytes: int = 8 << 20,
    beside: Sequence[tuple[Callable[[pa.Array], Sequence], str]] = (),
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known``, ``train_tokens`` and ``word_score``.

    ``word_score`` sums log10((count + 1) / (total_tokens + vocab_size + 1)) over the tokens, using
    counts from the ``text`` of ``train_df``. ``broadcast_bytes`` does not affect the result. ``documents``
    needs at least one other column; these are passed through unless an output column has the same name.
    ``beside`` lists extra (text feature function, output DDL) pairs to compute in the same pass.
    """
    with workspace(documents.sparkSession) as checkpoint:
        chunk_counts = map_text_chunks(
            train_df.select("text"),
            _count_words,
            "word string, count bigint",
            TEXT_CHUNK_BYTES,
        )
        word_counts = checkpoint(
            chunk_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        # Bucket the counts on a log scale, so there are at most a few hundred buckets.
        bucket = F.floor(4 * F.log2("count"))
        buckets = word_counts.groupBy(bucket.alias("frequency")).agg(
            F.sum("count").alias("tokens"),
            F.count("*").alias("words"),
            F.expr("sum(octet_length(word) + 12) AS size"),
        )
        buckets = sorted(buckets.collect(), reverse=True)
        total_tokens = sum(row.tokens for row in buckets)
        vocab_size = sum(row.words for row in buckets)
        num_broadcast = np.searchsorted(
            np.cumsum([row.size for row in buckets]), broadcast_bytes, side="right"
        )
        is_frequent = (
            bucket >= buckets[num_broadcast - 1].frequency
            if num_broadcast
            else F.lit(False)
        )
        frequent_words = word_counts.filter(is_frequent).toArrow().combine_chunks()

        packed = documents.select(
            F.struct(*documents.drop("text")).alias("carried"), "text"
        )
        score_ddl = "n_tokens bigint, known bigint, logs double, others array<struct<word: string, uses: bigint>>"

        def score_texts(texts: pa.Array) -> list:
            return [
                *(column for compute, _ in beside for column in compute(texts)),
                *_score_frequent_words(texts, frequent_words),
            ]

        partial_scores = with_text_features(
            packed,
            "text",
            score_texts,
            ", ".join([*(ddl for _, ddl in beside), score_ddl]),
            TEXT_CHUNK_BYTES,
        )
        partial_scores = checkpoint(
            partial_scores.drop("text").withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        rare_scores = (
            partial_scores.select("row", F.inline("others"))
            .join(word_counts.filter(~is_frequent), "word")
            .groupBy("row")
            .agg(
                F.sum("uses").alias("rare_known"),
                F.expr("sum(uses * log10(count + 1)) AS rare_logs"),
            )
        )
        output_cols = {
            **{
                name: F.col(name)
                for _, ddl in beside
                for name in ddl_to_arrow_schema(ddl).names
            },
            "n_tokens": F.col("n_tokens"),
            "n_known": F.expr("known + coalesce(rare_known, 0)"),
            "train_tokens": F.lit(total_tokens).cast("bigint"),
            "word_score": F.expr(
                f"logs + coalesce(rare_logs, 0) - n_tokens * log10({total_tokens + vocab_size + 1})"
            ),
        }
        passthrough_cols = documents.drop("text", *output_cols).columns
        result = partial_scores.join(rare_scores, "row", "left").select(
            *(F.col("carried")[name].alias(name) for name in passthrough_cols),
            *(expr.alias(name) for name, expr in output_cols.items()),
        )
        return materialize_shared(result, "word_scores")


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, each token's index into it, and the token offsets of the texts."""
    words, offsets = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    token_ids = np.insert(
        encoded.indices.to_numpy(), offsets[1:], len(encoded.dictionary)
    )
    return (
        pa.concat_arrays([encoded.dictionary, pa.array([END_TOKEN], words.type)]),
        token_ids,
        offsets + np.arange(len(offsets)),
    )


def _count_words(batch: pa.RecordBatch) -> list:
    vocab, token_ids, _ = _tokenize(batch["text"])
    return [vocab, np.bincount(token_ids)]


def _score_frequent_words(texts: pa.Array, frequent_words: pa.Table) -> list:
    vocab, token_ids, offsets = _tokenize(texts)
    counts = (
        frequent_words["count"]
        .take(pc.index_in(vocab, frequent_words["word"]))
        .fill_null(0)
        .to_numpy()
    )
    log_counts = np.log10(counts + 1.0)[token_ids]
    rare_offsets = lengths_to_offsets(log_counts == 0)[offsets]
    packed_keys, rare_counts = np.unique(
        offsets_to_parent_indices(rare_offsets) << 32 | token_ids[log_counts == 0],
        return_counts=True,
    )
    rare_entries = pa.StructArray.from_arrays(
        [vocab.take(packed_keys & 0xFFFFFFFF), rare_counts], ["word", "uses"]
    )
    rare_words = pa.ListArray.from_arrays(
        np.searchsorted(packed_keys >> 32, np.arange(len(offsets))), rare_entries
    )
    return [
        np.diff(offsets),
        np.diff(offsets - rare_offsets),
        list_sums(log_counts, offsets),
        rare_words,
    ]
