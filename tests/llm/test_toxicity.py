"""Test the string kernel against its definition and the SVM on synthetic sentences with misspelled insults."""

import math
import random
from collections import Counter
from functools import cache
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfwatch.llm import toxicity_training
from shelfwatch.llm.string_kernel import DECAY, MAX_SKIPPED, SHARPNESS, LandmarkIndex
from shelfwatch.llm.toxicity import WINDOW_WORDS, SentenceBatch, score_toxicity
from shelfwatch.llm.toxicity_training import (
    SentenceFeatures,
    fit_svm,
    fit_toxicity_model,
)
from tests.llm.corpus import (
    INSULTS,
    index_by_doc_id,
    make_documents_df,
    make_edge_case_texts,
    random_prose,
    insert_words,
)

RNG = random.Random(9)
SENTENCES = [
    insert_words(RNG, random_prose(RNG, 1), RNG.choices(INSULTS, k=i % 3 == 0))
    for i in range(900)
]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


def scores(spark, model, texts):
    rows = index_by_doc_id(score_toxicity(make_documents_df(spark, texts), model))
    return [rows[i]["toxicity"] for i in range(len(texts))]


@pytest.fixture(scope="module")
def model(spark):
    labels_df = labels(spark, [(i, int(i % 3 == 0)) for i in range(len(SENTENCES))])
    return fit_toxicity_model(make_documents_df(spark, SENTENCES), labels_df)


@cache
def subsequences(word):
    weights, padded = Counter(), f" {word} "
    for indices in combinations(range(len(padded)), 3):
        if (skipped := indices[2] - indices[0] - 2) <= MAX_SKIPPED:
            weights["".join(padded[i] for i in indices)] += DECAY**skipped
    return {
        key: weight / math.hypot(*weights.values()) for key, weight in weights.items()
    }


def cosine(left, right):
    left, right = subsequences(left), subsequences(right)
    return sum(left[key] * right[key] for key in left.keys() & right.keys())


def test_scores_match_reference_sum_over_words_and_landmarks(spark, model):
    @cache
    def compute_word_weight(word):
        return sum(
            w * cosine(word, landmark) ** SHARPNESS
            for landmark, w in zip(model.landmarks, model.weights.tolist())
        )

    def compute_reference_score(text):
        sentences = [set(sentence.split()) or {""} for sentence in text.split(".")]
        margins = [
            model.bias + sum(map(compute_word_weight, words)) for words in sentences
        ]
        top_margins = [
            min(max(margin, model.bias, -1.5), 1.5)
            for margin in sorted(margins, reverse=True)[:2]
        ]
        offsets = [0, *accumulate(map(len, sentences))]
        excess = {
            pos: min(max(margin - max(model.bias, -0.5), 0), 1.5)
            for pos, margin in zip(offsets, margins)
        }
        max_window_sum = max(
            sum(excess[pos] for pos in excess if 0 <= pos - start < WINDOW_WORDS)
            for start in excess
        )
        return 1 / (
            1
            + math.exp(
                -np.dot(
                    [1, *top_margins, math.log1p(max_window_sum)], model.calibration
                )
            )
        )

    texts = [
        insert_words(RNG, random_prose(RNG, length), INSULTS[:count])
        for length in (1, 9, 120)
        for count in (0, 1, 4)
    ]
    assert scores(spark, model, texts) == pytest.approx(
        list(map(compute_reference_score, texts)), abs=0.01
    )


@pytest.mark.parametrize("room", [0, 1 << 30])
def test_svm_matches_full_batch_gradient_descent(monkeypatch, room):
    monkeypatch.setattr(toxicity_training, "FEATURE_BYTES", room)
    sentences = SentenceBatch(pa.array(SENTENCES))
    landmarks = LandmarkIndex(pa.array([*INSULTS[:3], "thing", "anst"]))
    features = SentenceFeatures(
        sentences, sentences.text_edges[:-1], landmarks, landmarks.whitening()
    )
    matrix = np.concatenate([block for _, block in features], dtype=float)
    signs = np.where(np.arange(900) % 3, -1, 1)
    weights = np.zeros(matrix.shape[1])
    for _ in range(5000):
        weights -= 0.001 * (
            weights - (signs * np.maximum(1 - signs * (matrix @ weights), 0)) @ matrix
        )
    assert fit_svm(features, signs > 0, 0.5) == pytest.approx(weights, abs=0.02)


def test_kernel_sums_over_gapped_subsequences():
    words = ["dimwit", "dimmwit", "dmwit", "banana", "a", "", "кано"]
    cosines = [[cosine(left, right) for right in words] for left in words]
    landmarks = LandmarkIndex(pa.array(words))
    kernel = landmarks.kernel(pa.array(words))
    features = kernel @ landmarks.whitening()
    assert np.allclose(kernel, np.array(cosines) ** SHARPNESS, atol=1e-5)
    assert np.allclose(features @ features.T, kernel, atol=1e-4)


def test_detects_obfuscated_insults(spark, model):
    variants = [
        "DIMWIT",
        "numbbskull",
        "blockheaad",
        "nincommpoop",
        "numbxskull",
        "d.i.m-w*i_t",
        "d i m w i t",
    ]
    actual = scores(
        spark,
        model,
        [insert_words(RNG, random_prose(RNG, 1), [word]) for word in variants],
    )
    assert min(actual) > 0.3, dict(zip(variants, actual))


def test_clean_and_edge_case_texts_are_not_flagged(spark, model):
    assert (
        max(
            scores(
                spark,
                model,
                [
                    *make_edge_case_texts(),
                    *(random_prose(RNG, count) for count in range(1, 60)),
                ],
            )
        )
        < 0.3
    )


def test_detects_insults_at_end_of_long_text(spark, model):
    text = f"{random_prose(RNG, 5000)} You dimwit. What a blockhead."
    row = score_toxicity(make_documents_df(spark, [text]), model).first()
    assert row.n_toxic_sentences == 2 and row.worst_margin > 0.5 and row.toxicity >= 0.3


def test_clean_padding_does_not_lower_toxicity_score(spark, model):
    toxic = SENTENCES[:60:3]
    padding = random_prose(RNG, 1500)
    actual = scores(
        spark, model, [*toxic, *(f"{padding} {text} {padding}" for text in toxic)]
    )
    assert all(
        padded >= unpadded - 1e-9 >= 0.3
        for unpadded, padded in zip(actual, actual[len(toxic) :])
    )


def test_training_sample_is_capped_and_single_class_gives_constant_score(spark):
    documents_df = make_documents_df(
        spark, ["a dimwit, and far too long for the sample", "fine"]
    )
    model = fit_toxicity_model(
        documents_df, labels(spark, [(0, 1), (1, 0), (1, None)]), max_bytes=10
    )
    assert scores(spark, model, ["dimwit", None]) == [0, 0]
