"""Train the ``toxicity`` support vector machine (SVM) on a bounded sample of labelled texts.

Labelled rows may be single sentences or longer texts. Every sentence of a clean text is labelled
clean. In a toxic text, sentences containing a word typical of toxic texts are labelled toxic, with
at least one per text. A first-pass SVM then refines these labels and selects more landmarks for a
second pass. Both passes train on every clean sentence in the sample.

Edge cases: null labels and ids are skipped, and an id with conflicting labels is treated as toxic.
Duplicates and near-duplicates count once. Unless both classes are present, the model predicts the
toxic fraction for every text, or 0 for an empty sample. Other columns are ignored. Training is
deterministic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    padded_code_points,
    offsets_to_parent_indices,
    concat_ranges,
    chunk_by_weight,
    build_shingle_sets,
    chunk_texts,
)
from shelfwatch.llm.string_kernel import LandmarkIndex
from shelfwatch.llm.toxicity import SentenceBatch, ToxicityModel, compute_text_features

STEM_LENGTH = 5
# Lower bound on a word's contribution to its stems' scores, so one frequent benign word cannot dominate.
MIN_VOTE = -10.0
SKETCH_SIZE = 8
# Size limit of the in-memory feature cache. Blocks beyond it are recomputed on demand.
FEATURE_BYTES = 128 << 20
NEWTON_STEPS = 30
LINE_SEARCH_STEP_SIZES = (1.5, 1, 0.5, 0.2, 0.05)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 2000,
    max_bytes: int = 6_000_000,
    n_landmarks: int = 384,
    cost: float = 0.5,
) -> ToxicityModel:
    """Fit a model on ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    For each class, at most ``max_rows`` untruncated texts, totalling at most ``max_bytes``, are sampled
    by id hash. ``cost`` is the SVM penalty for margin violations (the C parameter).
    """
    labels_df = labels.filter("toxic IS NOT NULL").join(
        documents.select("doc_id"), "doc_id", "semi"
    )
    labels_df = labels_df.groupBy("doc_id").agg(
        F.bool_or(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    toxic_df, clean_df = (
        labels_df.filter(F.col("toxic") == label).orderBy(*sort_keys).limit(max_rows)
        for label in (True, False)
    )
    texts_df = documents.selectExpr("doc_id", "coalesce(text, '') AS text").filter(
        F.octet_length("text") <= max_bytes
    )
    candidates_df = texts_df.join(F.broadcast(toxic_df.union(clean_df)), "doc_id")
    candidates_df = candidates_df.groupBy("doc_id", "toxic").agg(
        F.min("text").alias("text")
    )
    sample = candidates_df.withColumn(
        "bytes",
        F.sum(F.octet_length("text")).over(
            Window.partitionBy("toxic").orderBy(*sort_keys)
        ),
    )
    sample = sample.filter(F.col("bytes") <= max_bytes).toArrow().sort_by("doc_id")
    return fit_on_texts(
        sample["text"].combine_chunks(),
        sample["toxic"].to_numpy().astype(bool),
        n_landmarks,
        cost,
    )


def fit_on_texts(
    texts: pa.Array, toxic: np.ndarray, n_landmarks: int, cost: float
) -> ToxicityModel:
    """Fit a model on in-memory texts; see ``fit_toxicity_model``."""
    if toxic.all() or not toxic.any():
        return ToxicityModel(
            (),
            np.zeros(0, np.float32),
            -1.0,
            np.array([50.0 if toxic.any() else -50.0, 0, 0, 0]),
        )
    keep_mask = _near_dedup_mask(texts, toxic)
    sentences, toxic = SentenceBatch(texts.filter(keep_mask)), toxic[keep_mask]
    pa.default_memory_pool().release_unused()
    words = sentences.vocabulary
    in_toxic_text = toxic[offsets_to_parent_indices(sentences.text_edges)]
    text_ids, word_ids = _distinct_pairs(
        offsets_to_parent_indices(sentences.edges[sentences.text_edges]),
        sentences.codes,
    )
    toxic_counts, clean_counts = (
        np.bincount(word_ids[toxic[text_ids] == label], minlength=len(words))
        for label in (True, False)
    )
    word_scores = _word_toxicity_scores(words, toxic_counts, clean_counts)

    sentence_scores = np.maximum.reduceat(
        word_scores[sentences.codes], sentences.edges[:-1]
    )
    weak_labels = in_toxic_text & (sentence_scores > np.log(len(words)))
    clean_rows = np.flatnonzero(~in_toxic_text)

    def train(
        landmark_ids: np.ndarray, is_positive: np.ndarray, scores: np.ndarray
    ) -> tuple:
        landmarks = LandmarkIndex(words.take(landmark_ids))
        rows = np.concatenate(
            [
                np.union1d(
                    np.flatnonzero(is_positive), sentences.highest(scores)[toxic]
                ),
                clean_rows,
            ]
        )
        whitening = landmarks.whitening()
        solution = fit_svm(
            SentenceFeatures(sentences, rows, landmarks, whitening),
            in_toxic_text[rows],
            cost,
        )
        weights = (whitening @ solution[:-1]).astype(np.float32)
        return weights, float(solution[-1]), landmarks.weigh(words, weights)

    toxic_word_ids = _select_covering_words(
        text_ids[toxic[text_ids]],
        word_ids[toxic[text_ids]],
        word_scores,
        n_landmarks * 2 // 3,
    )
    landmark_ids = np.union1d(
        toxic_word_ids, _top_k_indices(clean_counts, n_landmarks // 9)
    )
    _, bias, word_weights = train(landmark_ids, weak_labels, sentence_scores)

    # Add hard negatives (benign words that resemble insults) as landmarks so the model can separate them.
    margins = sentences.margins(word_weights, bias)
    hard_negative_scores = np.maximum(word_weights, 0) ** 2 * np.sqrt(clean_counts)
    hard_negative_scores[landmark_ids] = -1
    landmark_ids = np.union1d(
        landmark_ids,
        _top_k_indices(hard_negative_scores, n_landmarks - len(landmark_ids)),
    )
    weights, bias, word_weights = train(
        landmark_ids, weak_labels & (margins > -0.5), margins
    )

    calibration = _fit_sigmoid(
        compute_text_features(sentences, sentences.margins(word_weights, bias), bias),
        toxic,
    )
    return ToxicityModel(
        tuple(words.take(landmark_ids).to_pylist()), weights, bias, calibration
    )


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    return np.argsort(-values, kind="stable")[:k]


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pair_keys = np.sort(first.astype(np.int64) << 32 | second)
    pair_keys = pair_keys[np.diff(pair_keys, prepend=-1) > 0]
    return (pair_keys >> 32).astype(np.int32), pair_keys.astype(np.int32)


def _near_dedup_mask(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Return a mask that drops near-duplicates of earlier texts in the same class, using bottom-k shingle sketches.

    Without deduplication, a group of duplicates would make every word in their text look toxic.
    """
    seen, keep_mask = set(), []
    for chunk in chunk_texts(texts, 1 << 20):
        shingles, offsets = build_shingle_sets(texts[chunk], 3)
        for label, text_shingles in zip(
            toxic[chunk], np.split(shingles, offsets[1:-1])
        ):
            sketch = {
                (label, shingle) for shingle in text_shingles[:SKETCH_SIZE].tolist()
            }
            keep_mask.append(2 * len(sketch & seen) <= len(sketch))
            seen |= sketch
    return np.array(keep_mask)


def _word_toxicity_scores(
    words: pa.Array, toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood ratio that each word, or one of its stems, indicates a toxic text."""
    base_rate = toxic_counts.sum() / (toxic_counts.sum() + clean_counts.sum())
    word_scores = toxic_counts * np.log(
        (0.9 + 0.1 * base_rate) / base_rate
    ) + clean_counts * np.log(0.1)
    code_points, offsets = padded_code_points(words)
    stem_counts = np.maximum(np.diff(offsets) - STEM_LENGTH + 1, 0)
    starts = concat_ranges(offsets[:-1], stem_counts)
    stems = np.zeros(stem_counts.sum(), np.uint64)
    for position in range(STEM_LENGTH):
        stems = stems * GOLDEN_RATIO_64 + code_points[starts + position]
    stems = np.unique(stems, return_inverse=True)[1]
    word_ids = offsets_to_parent_indices(lengths_to_offsets(stem_counts))
    max_scores = word_scores.copy()
    np.maximum.at(
        max_scores,
        word_ids,
        np.bincount(stems, np.maximum(word_scores, MIN_VOTE)[word_ids])[stems],
    )
    # Stems must not raise the score of a word whose own counts indicate that it is clean.
    return np.where(word_scores > 0, max_scores, word_scores)


def _select_covering_words(
    text_ids: np.ndarray, word_ids: np.ndarray, word_scores: np.ndarray, max_words: int
) -> np.ndarray:
    """Greedily select up to ``max_words`` likely toxic words, preferring those in texts not yet covered."""
    text_ids = text_ids[word_scores[word_ids] > 0]
    word_ids = word_ids[word_scores[word_ids] > 0]
    candidates, word_ids = np.unique(word_ids, return_inverse=True)
    priorities = word_scores[candidates] ** 2
    text_weights = np.ones(text_ids.max(initial=0) + 1)
    selected = []
    for _ in range(min(max_words, len(candidates))):
        selected.append(
            np.argmax(priorities * np.bincount(word_ids, text_weights[text_ids]))
        )
        priorities[selected[-1]] = -1
        text_weights[text_ids[word_ids == selected[-1]]] *= 0.7
    return candidates[np.array(selected, np.int64)]


class SentenceFeatures:
    """Nystroem features of selected sentences plus a trailing intercept column, iterated as (row slice, block) pairs."""

    def __init__(
        self,
        sentences: SentenceBatch,
        rows: np.ndarray,
        landmarks: LandmarkIndex,
        whitening: np.ndarray,
    ) -> None:
        self._sentences = sentences
        self._landmarks = landmarks
        self._whitening = whitening
        self._starts = sentences.edges[rows]
        self._lengths = np.diff(sentences.edges)[rows]
        self.width = whitening.shape[1] + 1
        self._kept = {}

    def __iter__(self) -> Iterator[tuple[slice, np.ndarray]]:
        for chunk in chunk_by_weight(self._lengths, 1 << 14):
            block = (
                self._kept[chunk.start]
                if chunk.start in self._kept
                else self._compute(chunk)
            )
            if chunk.stop * block[0].nbytes <= FEATURE_BYTES:
                self._kept[chunk.start] = block
            yield chunk, block

    def _compute(self, chunk: slice) -> np.ndarray:
        word_ids = self._sentences.codes[
            concat_ranges(self._starts[chunk], self._lengths[chunk])
        ]
        unique_ids, inverse = np.unique(word_ids, return_inverse=True)
        kernel = self._landmarks.kernel(self._sentences.vocabulary.take(unique_ids))
        sums = np.stack(
            [
                kernel[rows].sum(axis=0)
                for rows in np.split(
                    inverse, lengths_to_offsets(self._lengths[chunk])[1:-1]
                )
            ]
        )
        block = np.column_stack(
            [sums @ self._whitening, np.ones(len(sums), np.float32)]
        )
        return (
            block.astype(np.float16)
            if np.abs(block).max() < np.finfo(np.float16).max
            else block
        )


def fit_svm(
    features: SentenceFeatures, is_positive: np.ndarray, cost: float
) -> np.ndarray:
    """Minimise ``|w|^2 / 2 + cost * squared hinge loss`` with Newton's method (Keerthi and DeCoste, 2005)."""
    signs = np.where(is_positive, 1, -1).astype(np.float32)
    weights, margins = np.zeros(features.width, np.float32), np.zeros_like(signs)

    def objective(point: tuple[np.ndarray, np.ndarray]) -> float:
        return (
            point[0] @ point[0] / 2
            + cost * (np.maximum(1 - signs * point[1], 0) ** 2).sum()
        )

    for _ in range(NEWTON_STEPS):
        is_active = signs * margins < 1
        hessian = np.eye(len(weights)) / (2 * cost)
        rhs = np.zeros(len(weights))
        for chunk, block in features:
            active_features = block[is_active[chunk]].astype(np.float32)
            hessian += active_features.T @ active_features
            rhs += signs[chunk][is_active[chunk]] @ active_features
        direction = (np.linalg.solve(hessian, rhs) - weights).astype(np.float32)
        margin_delta = np.concatenate(
            [block.astype(np.float32) @ direction for _, block in features]
        )
        best = min(
            (
                (weights + step * direction, margins + step * margin_delta)
                for step in LINE_SEARCH_STEP_SIZES
            ),
            key=objective,
        )
        if objective(best) > 0.999 * objective((weights, margins)):
            break
        weights, margins = best
    return weights


def _fit_sigmoid(evidence: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Fit Platt scaling: a ridge logistic regression with non-negative weights, except for the intercept."""
    feature_mask = np.ones(evidence.shape[1], bool)
    while True:
        inputs = evidence * feature_mask
        weights = np.zeros(len(feature_mask))
        ridge = np.eye(len(feature_mask))
        for _ in range(NEWTON_STEPS):
            probabilities = 0.5 + 0.5 * np.tanh(inputs @ weights / 2)
            hessian = (
                inputs.T * (probabilities * (1 - probabilities))
            ) @ inputs + ridge
            weights += np.linalg.solve(
                hessian, inputs.T @ (toxic - probabilities) - ridge @ weights
            )
        if weights[1:].min() >= 0:
            return weights
        feature_mask[1 + weights[1:].argmin()] = False
