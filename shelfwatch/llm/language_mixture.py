"""Language identification for multilingual documents, based on Lui, Lau and Baldwin (2014).

Each language is modelled as a distribution of hashed character n-grams, counted over all training
texts. Texts are tokenised into *pieces*: words, with long words split further so that scripts without
spaces are weighted by length. Each piece gets a per-language likelihood from its n-grams, and
expectation-maximisation (EM) estimates each document's mixture proportions. Languages are added in
descending order of proportion, and the set with the highest penalised likelihood is selected.

Edge cases: null texts and texts without letters are labelled 'und' with confidence 0, as is every
text if the model has no languages. Training rows with a null language are skipped; there is no
limit on the number of labels. Texts are never truncated. Ties go to the language that sorts first.
Rows are classified independently, including duplicates. Output columns overwrite input columns of
the same name. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.arrays import (
    lengths_to_offsets,
    padded_code_points,
    list_sums,
    concat_ranges,
    split_words,
)
from shelfwatch.llm.frames import with_text_features, map_text_chunks, workspace

UNDETERMINED_LANGUAGE = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
# Interpolation weight of the mean distribution, so that an unseen n-gram doesn't rule out a language.
SMOOTHING_WEIGHT = 0.02
# Fraction of pieces assumed to be noise drawn from all languages, such as names and typos.
NOISE_SHARE = 4e-4
# Words longer than WORD_BYTES are treated as unsegmented text and split into pieces of typical word size.
WORD_BYTES = 24
PIECE_BYTES = 6
EM_STEPS = 8
# Base chunk size for text processing. At inference it is divided by the number of languages.
TEXT_CHUNK_BYTES = 16 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Sparse n-gram model: sorted ``languages`` and their hash ``buckets``, with per-language offsets in ``edges``.

    A bucket's gain is its log-likelihood ratio against a language that has only the smoothing mass there.
    Each stored bucket represents ``2 ** merged`` adjacent buckets.
    """

    languages: tuple[str, ...]
    edges: np.ndarray
    buckets: np.ndarray
    gains: np.ndarray
    merged: int

    def tables(self) -> Iterator[np.ndarray]:
        """Yield a dense bucket-to-gain lookup table for each language."""
        for start, end in pairwise(self.edges):
            table = np.zeros(
                (1 << BUCKET_BITS - self.merged, 1 << self.merged), np.float32
            )
            table[self.buckets[start:end]] = self.gains[start:end, None]
            table[0, 0] = 0
            yield table.ravel()


def fit_language_model(
    training_df: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    max_cells: int = 1 << 23,
) -> LanguageModel:
    """Fit a language model from the n-gram counts of all labelled texts.

    The model is broadcast and takes one eight-byte cell per observed (language, bucket) pair. Adjacent
    buckets are merged while the cell count exceeds ``max_cells``. No language or n-gram is dropped.
    """
    labelled_df = training_df.select(
        F.col(text_col).alias("text"), F.col(language_col).alias("lang")
    ).filter("lang IS NOT NULL")
    languages = sorted(
        row.lang for row in labelled_df.select("lang").distinct().collect()
    )

    def count_ngrams(batch: pa.RecordBatch) -> list[np.ndarray]:
        cells, counts = [], []
        for language in pc.unique(batch["lang"]):
            word_counts = pc.value_counts(
                split_words(batch["text"].filter(pc.equal(batch["lang"], language)))[0]
            )
            buckets, offsets = _hash_ngrams_to_buckets(word_counts.field("values"))
            weights = (
                word_counts.field("counts")
                .to_numpy()
                .astype(np.float64)
                .repeat(np.diff(offsets))
            )
            bucket_counts = sum(
                np.bincount(row, weights, 1 << BUCKET_BITS) for row in buckets
            )
            bucket_counts[0] = 0
            cells.append(
                np.flatnonzero(bucket_counts)
                + (languages.index(language.as_py()) << BUCKET_BITS)
            )
            counts.append(bucket_counts[bucket_counts > 0].astype(np.int64))
        return [np.concatenate(cells), np.concatenate(counts)]

    def aggregate_counts(cells_df: DataFrame, shift: int) -> DataFrame:
        return cells_df.groupBy(F.shiftright("cell", shift).alias("cell")).agg(
            F.sum("n").alias("n")
        )

    totals_df, bits = (
        aggregate_counts(
            map_text_chunks(
                labelled_df,
                count_ngrams,
                "cell bigint, n bigint",
                TEXT_CHUNK_BYTES // 2,
            ),
            0,
        ),
        BUCKET_BITS,
    )
    with workspace(training_df.sparkSession) as materialize:
        while (
            bits
            and len(languages) << bits > max_cells
            and (totals_df := materialize(totals_df)).count() > max_cells
        ):
            totals_df, bits = aggregate_counts(totals_df, 1), bits - 1
        cells, counts = (
            column.to_numpy() for column in totals_df.toArrow().sort_by("cell").columns
        )
    language_ids = cells >> bits
    buckets = (cells % (1 << bits)).astype(np.int32)
    frequencies = counts / np.bincount(language_ids, counts)[language_ids]
    smoothing_mass = (
        SMOOTHING_WEIGHT
        * np.bincount(buckets, frequencies)[buckets]
        / max(len(languages), 1)
    )
    gains = np.log1p((1 - SMOOTHING_WEIGHT) * frequencies / smoothing_mass).astype(
        np.float32
    )
    offsets = np.searchsorted(language_ids, np.arange(len(languages) + 1))
    return LanguageModel(tuple(languages), offsets, buckets, gains, BUCKET_BITS - bits)


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    penalty: float = 12.0,
    text_col: str = "text",
) -> DataFrame:
    """Add ``languages`` (language and share pairs, largest share first), ``language`` and ``confidence``.

    Each additional language must raise the log-likelihood by ``penalty`` plus half the log of the
    piece count. ``confidence`` is the primary language's share for a multilingual text, and its
    posterior probability for a monolingual text.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))
    language_names = model.languages

    def identify_batch(texts: pa.Array) -> list:
        shares = np.zeros((len(texts), len(language_names) + 1))
        confidence = np.zeros(len(texts))
        if language_names:
            likelihoods, offsets = compute_piece_likelihoods(
                texts, LanguageModel(**broadcast_model.value)
            )
            non_empty_rows = np.flatnonzero(np.diff(offsets))
            shares[non_empty_rows, 1:], confidence[non_empty_rows] = select_languages(
                likelihoods, np.diff(offsets)[non_empty_rows], penalty
            )
        labels = pa.array([UNDETERMINED_LANGUAGE, *language_names])
        order = np.argsort(-shares, axis=1, kind="stable")
        shares = np.take_along_axis(shares, order, axis=1)
        detected = pa.StructArray.from_arrays(
            [labels.take(order[shares > 0]), shares[shares > 0]], ["language", "share"]
        )
        languages = pa.ListArray.from_arrays(
            lengths_to_offsets((shares > 0).sum(axis=1)), detected
        )
        return [languages, labels.take(order[:, 0]), confidence]

    output_schema = "languages array<struct<language: string, share: double>>, language string, confidence double"
    return with_text_features(
        documents,
        text_col,
        identify_batch,
        output_schema,
        TEXT_CHUNK_BYTES // max(len(language_names), 4),
    )


def select_languages(
    likelihoods: np.ndarray, lengths: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's language shares and the confidence in its primary language.

    ``likelihoods`` has shape (languages, pieces); ``lengths`` holds the piece count of each text.
    """
    offsets = lengths_to_offsets(lengths)
    text_indices = np.arange(len(lengths))
    monolingual_scores = list_sums(np.log(likelihoods), offsets).astype(np.float64)
    best_scores = monolingual_scores.max(axis=0)
    shares = np.zeros_like(monolingual_scores)
    shares[monolingual_scores.argmax(axis=0), text_indices] = 1
    confidence = 1 / np.exp(monolingual_scores - best_scores).sum(axis=0)

    proportions, full_mixture_scores = _fit_proportions_em(
        likelihoods, lengths, np.ones_like(monolingual_scores)
    )
    ranks = np.argsort(np.argsort(-proportions, axis=0, kind="stable"), axis=0)
    language_penalty = penalty + 0.5 * np.log(lengths)
    for n_extra in range(1, len(likelihoods)):
        # Skip texts that can't improve: the full mixture's likelihood is an approximate upper bound for any subset.
        candidates = np.flatnonzero(
            full_mixture_scores - (n_extra - 0.5) * language_penalty > best_scores
        )
        if not len(candidates):
            break
        candidate_likelihoods = likelihoods.take(
            concat_ranges(offsets[candidates], lengths[candidates]), axis=1
        )
        fitted_shares, log_likelihood = _fit_proportions_em(
            candidate_likelihoods,
            lengths[candidates],
            (proportions * (ranks <= n_extra))[:, candidates],
        )
        penalised_scores = log_likelihood - n_extra * language_penalty[candidates]
        improved = penalised_scores > best_scores[candidates]
        best_scores[candidates[improved]], shares[:, candidates[improved]] = (
            penalised_scores[improved],
            fitted_shares[:, improved],
        )
        confidence[candidates[improved]] = fitted_shares[:, improved].max(axis=0)
    return shares.T, confidence


def _fit_proportions_em(
    likelihoods: np.ndarray, lengths: np.ndarray, initial_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return EM-fitted proportions and their log-likelihood. Languages with zero initial weight stay at zero."""
    offsets = lengths_to_offsets(lengths)
    proportions = initial_weights / initial_weights.sum(axis=0)
    for _ in range(EM_STEPS):
        mixture_likelihoods = np.einsum(
            "lw,lw->w",
            likelihoods,
            proportions.astype(np.float32).repeat(lengths, axis=1),
        )
        proportions = proportions * list_sums(
            likelihoods / mixture_likelihoods, offsets
        )
        proportions = np.where(
            initial_weights > 0,
            np.maximum(proportions / proportions.sum(axis=0), 1e-12),
            0,
        )
    return proportions, list_sums(np.log(mixture_likelihoods), offsets)


def compute_piece_likelihoods(
    texts: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return unnormalised per-language likelihoods of the pieces containing a letter, and per-text offsets."""
    words, text_offsets = split_words(texts)
    encoded_words = words.dictionary_encode()
    buckets, word_offsets = _hash_ngrams_to_buckets(encoded_words.dictionary)
    byte_lengths = pc.binary_length(encoded_words.dictionary).to_numpy()
    word_ids = encoded_words.indices.to_numpy()
    piece_counts = np.where(byte_lengths > WORD_BYTES, byte_lengths // PIECE_BYTES, 1)
    piece_starts = word_offsets[:-1].repeat(piece_counts) + concat_ranges(
        0, piece_counts
    ) * (np.diff(word_offsets) / piece_counts).repeat(piece_counts)
    piece_offsets = np.append(piece_starts.astype(np.int64), word_offsets[-1])

    log_likelihoods = np.stack(
        [
            list_sums(sum(map(table.take, buckets)), piece_offsets)
            for table in model.tables()
        ]
    )
    # Rescale because each letter is counted once per n-gram length.
    likelihoods = np.exp(
        (log_likelihoods - log_likelihoods.max(axis=0)) / MAX_NGRAM_LENGTH
    )
    likelihoods += NOISE_SHARE * (likelihoods.mean(axis=0) - likelihoods)
    has_letter = list_sums(buckets[0], piece_offsets) > 0
    word_piece_offsets = lengths_to_offsets(has_letter)[
        lengths_to_offsets(piece_counts)
    ]
    piece_counts = np.diff(word_piece_offsets)[word_ids]
    return (
        likelihoods[:, has_letter].take(
            concat_ranges(word_piece_offsets[word_ids], piece_counts), axis=1
        ),
        lengths_to_offsets(piece_counts)[text_offsets],
    )


def _hash_ngrams_to_buckets(words: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the bucket of the n-gram ending at each character (one array per length), and per-word offsets.

    Non-letters are boundaries and may only start or end an n-gram. Bucket 0 means no valid n-gram.
    """
    code_points, offsets = padded_code_points(pc.utf8_lower(words))
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    code_points = np.where(is_letter, code_points, ord(" "))
    hashes = np.zeros_like(code_points)
    has_valid_interior = np.ones_like(is_letter)
    buckets = []
    for lag in range(MAX_NGRAM_LENGTH):
        hashes = ((hashes ^ hashes >> 15) + np.roll(code_points, lag)) * np.uint32(
            0x9E3779B1
        )
        is_valid = (
            has_valid_interior if lag > 1 else is_letter | np.roll(is_letter, lag)
        )
        buckets.append(
            (np.maximum(hashes >> 32 - BUCKET_BITS, 1) * is_valid).astype(np.intp)
        )
        has_valid_interior = (
            has_valid_interior & np.roll(is_letter, lag) if lag else has_valid_interior
        )
    return buckets, offsets
