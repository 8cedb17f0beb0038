"""Score toxicity with a sentence-level support vector machine (SVM) and a subsequence string kernel.

The kernel of two sentences is the sum of ``string_kernel`` over their distinct words. A Nystroem
approximation maps it to explicit features, so the SVM is linear and a sentence's margin is a sum over
its words. Each word is compared with the landmarks only once per worker. Punctuation inside words is
stripped and spaced-out letters are joined ('i.d.i.o.t', 'i d i o t'); the kernel itself tolerates
inserted, missing and swapped characters. A text's score comes from its two most toxic sentences and
its most toxic window, so surrounding clean text cannot lower it. ``toxicity_training`` fits the model.

Edge cases: a text that is null or has no words is scored as an empty sentence. Texts are never
truncated. Rows are scored independently, including duplicates. Output columns overwrite input
columns of the same name. Empty input produces empty output.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfwatch.llm.arrays import (
    to_utf8_bytes,
    lengths_to_offsets,
    list_sums,
    offsets_to_parent_indices,
    compute_with_cache,
    split_words,
)
from shelfwatch.llm.frames import with_text_features
from shelfwatch.llm.string_kernel import LandmarkIndex

TEXT_CHUNK_BYTES = 8 << 20
# Margins are clipped to this magnitude, beyond which a sentence is clearly clean or toxic.
MARGIN_LIMIT = 1.5
# A sliding window covers the sentences that start within this many words.
WINDOW_WORDS = 400


@dataclass(frozen=True)
class ToxicityModel:
    """Landmark words and their weights, the SVM bias, and the calibration weights for ``compute_text_features``."""

    landmarks: tuple[str, ...]
    weights: np.ndarray
    bias: float
    calibration: np.ndarray


class SentenceBatch:
    """A batch of texts split into sentences, each represented as a set of words.

    ``codes`` are indices into ``vocabulary``. ``edges`` holds each sentence's offset into ``codes``,
    and ``text_edges`` holds each text's offset into the sentences. A sentence ends at a line break
    or at a word ending in '.', '!' or '?'.
    """

    def __init__(self, texts: pa.Array) -> None:
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "\n", ""
        )
        tokens, token_offsets = _join_spaced_letters(
            *split_words(pc.replace_substring(terminated_texts, "\n", " . "))
        )
        data, byte_offsets = to_utf8_bytes(tokens)
        sentence_indices = lengths_to_offsets(
            np.isin(data[byte_offsets[1:] - 1], list(b".!?"))
        )
        raw_words = tokens.dictionary_encode()
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(raw_words.dictionary), r"[^\p{L}\p{N}]+", ""
        ).dictionary_encode()
        pair_keys = np.sort(
            sentence_indices[:-1] << 32
            | normalized.indices.to_numpy()[raw_words.indices.to_numpy()]
        )
        pair_keys = pair_keys[np.diff(pair_keys, prepend=-1) > 0]
        self.vocabulary = normalized.dictionary
        self.codes = pair_keys & 0xFFFFFFFF
        self.edges = lengths_to_offsets(np.bincount(pair_keys >> 32))
        self.text_edges = sentence_indices[token_offsets]

    def margins(self, word_weights: np.ndarray, bias: float) -> np.ndarray:
        return bias + list_sums(word_weights[self.codes].astype(np.float64), self.edges)

    def highest(self, values: np.ndarray) -> np.ndarray:
        """Return the index of the highest-valued sentence of each text."""
        text_indices = offsets_to_parent_indices(self.text_edges)
        max_indices = np.flatnonzero(
            values == np.maximum.reduceat(values, self.text_edges[:-1])[text_indices]
        )
        return max_indices[np.searchsorted(max_indices, self.text_edges[:-1])]


def compute_text_features(
    sentences: SentenceBatch, margins: np.ndarray, bias: float
) -> np.ndarray:
    """Return per-text features: an intercept, the top two margins, and log1p of the highest window score."""
    top_indices = sentences.highest(margins)
    other_margins = margins.copy()
    other_margins[top_indices] = bias
    top_margins = np.maximum(
        [margins[top_indices], other_margins[sentences.highest(other_margins)]], bias
    ).clip(-MARGIN_LIMIT, MARGIN_LIMIT)
    prefix_sums = np.append(
        0, (margins - max(bias, -0.5)).clip(0, MARGIN_LIMIT).cumsum()
    )
    ends = np.searchsorted(sentences.edges, sentences.edges[:-1] + WINDOW_WORDS)
    window_scores = (
        prefix_sums[
            np.minimum(
                ends, sentences.text_edges[1:].repeat(np.diff(sentences.text_edges))
            )
        ]
        - prefix_sums[:-1]
    )
    max_window_scores = np.maximum.reduceat(window_scores, sentences.text_edges[:-1])
    return np.column_stack(
        [np.ones(len(top_indices)), *top_margins, np.log1p(max_window_scores)]
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``toxicity`` (0 to 1), ``worst_margin`` and ``n_toxic_sentences``. Does not shuffle."""
    # Workers reuse broadcast values across tasks, so this acts as a per-worker cache of word weights.
    cache = documents.sparkSession.sparkContext.broadcast({})

    def compute_word_weights(words: pa.Array) -> pa.Array:
        return pa.array(
            LandmarkIndex(pa.array(model.landmarks, pa.string())).weigh(
                words, model.weights
            )
        )

    def score_texts(texts: pa.Array) -> list[np.ndarray]:
        sentences = SentenceBatch(texts)
        margins = sentences.margins(
            compute_with_cache(
                cache.value, sentences.vocabulary, compute_word_weights
            ).to_numpy(),
            model.bias,
        )
        logits = np.einsum(
            "te,e->t",
            compute_text_features(sentences, margins, model.bias),
            model.calibration,
        )
        toxic_counts = list_sums(
            (margins > max(model.bias, 0)).astype(np.int64), sentences.text_edges
        )
        return [
            0.5 + 0.5 * np.tanh(logits / 2),
            margins[sentences.highest(margins)],
            toxic_counts,
        ]

    output_ddl = "toxicity double, worst_margin double, n_toxic_sentences bigint"
    return with_text_features(
        documents, text_col, score_texts, output_ddl, TEXT_CHUNK_BYTES
    )


def _join_spaced_letters(
    tokens: pa.Array, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Merge runs of three or more single ASCII letters into one word. The last may have trailing punctuation."""
    data, byte_offsets = to_utf8_bytes(tokens)
    lengths = np.diff(byte_offsets)
    starts_with_letter = (data[byte_offsets[:-1]] | 32) - np.uint8(ord("a")) < 26
    is_letter = starts_with_letter & (lengths == 1)
    can_end_run = is_letter | starts_with_letter & (lengths == 2) & np.isin(
        data[byte_offsets[1:] - 1], list(b".,;:!?")
    )
    triple_starts = np.flatnonzero(is_letter[:-2] & is_letter[1:-1] & can_end_run[2:])
    is_boundary = np.ones(len(byte_offsets), bool)
    is_boundary[triple_starts + 1] = is_boundary[triple_starts + 2] = False
    joined = pa.LargeStringArray.from_buffers(
        is_boundary.sum() - 1,
        pa.py_buffer(byte_offsets[is_boundary]),
        pa.py_buffer(data),
    )
    return joined, lengths_to_offsets(is_boundary)[offsets]
