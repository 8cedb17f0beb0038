"""Test language identification and mixture proportions on synthetic texts."""

import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfwatch.llm.language_mixture import (
    fit_language_model,
    identify_languages,
    compute_piece_likelihoods,
    select_languages,
)
from tests.llm.corpus import (
    SYLLABLES,
    index_by_doc_id,
    make_documents_df,
    random_words,
    random_prose,
)

RNG = random.Random(8)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        {"text": random_prose(RNG, 30, lang), "lang": lang}
        for lang in SYLLABLES
        for _ in range(10)
    ]
    return fit_language_model(
        make_documents_df(spark, [*rows, {"text": "unlabelled", "lang": None}])
    )


def test_recovers_language_shares_and_ignores_noise_words(spark, model):
    mixtures = [
        {"east": 5},
        {"north": 140, "south": 60},
        {"south": 100, "east": 60, "north": 40},
    ]
    texts = [
        " ".join(" ".join(random_words(RNG, n, lang)) for lang, n in mixture.items())
        for mixture in mixtures
    ]
    rows = index_by_doc_id(
        identify_languages(
            make_documents_df(spark, [*texts, f"{random_prose(RNG, 30)} кано"]), model
        )
    )
    for i, mixture in enumerate([*mixtures, {"north": 1}]):
        shares = [count / sum(mixture.values()) for count in mixture.values()]
        assert [prediction["language"] for prediction in rows[i]["languages"]] == list(
            mixture
        )
        assert [
            prediction["share"] for prediction in rows[i]["languages"]
        ] == pytest.approx(shares, abs=0.02)
        assert (rows[i]["language"], rows[i]["confidence"]) == (
            [*mixture][0],
            pytest.approx(shares[0], abs=0.02),
        )


def test_long_text_is_not_truncated(spark, model):
    text = f"{random_prose(RNG, 3000, 'north')} {random_prose(RNG, 5000, 'south')}"
    assert (
        identify_languages(make_documents_df(spark, [text]), model).first().language
        == "south"
    )


def test_handles_texts_with_no_letters_or_unseen_letters(spark, model):
    rows = index_by_doc_id(
        identify_languages(
            make_documents_df(spark, [None, "", "12 + 3 ²", "字"]), model
        )
    )
    assert [
        (rows[i]["language"], rows[i]["confidence"], rows[i]["languages"])
        for i in range(3)
    ] == [("und", 0, [])] * 3
    assert rows[3]["language"] in SYLLABLES


def test_empty_model_predicts_undetermined(spark):
    docs_df = make_documents_df(spark, ["some text"])
    assert (
        identify_languages(docs_df, fit_language_model(docs_df)).first().language
        == "und"
    )


def test_language_selection_matches_exhaustive_search(model):
    def compute_penalized_log_likelihood(pieces, langs):
        shares = dict.fromkeys(langs, 1 / len(langs))
        for _ in range(50):
            marginals = [
                sum(shares[lang] * piece[lang] for lang in langs) for piece in pieces
            ]
            shares = {
                lang: sum(shares[lang] * p[lang] / m for p, m in zip(pieces, marginals))
                / len(pieces)
                for lang in langs
            }
        return sum(map(math.log, marginals)) - (len(langs) - 1) * (
            12 + math.log(len(pieces)) / 2
        )

    rng = random.Random(1)
    subsets = [langs for size in (1, 2, 3) for langs in combinations(range(3), size)]
    for _ in range(40):
        words = [
            word
            for lang in SYLLABLES
            for word in random_words(rng, rng.choice([1, 2, 3, 10, 30]), lang)
        ]
        likelihoods, offsets = compute_piece_likelihoods(
            pa.array([" ".join(words)]), model
        )
        shares, _ = select_languages(likelihoods, np.diff(offsets), 12)
        assert tuple(np.flatnonzero(shares[0])) == max(
            subsets,
            key=lambda langs: compute_penalized_log_likelihood(
                likelihoods.T.tolist(), langs
            ),
        )


def test_weights_unspaced_script_by_length_and_breaks_ties_alphabetically(spark):
    def make_cjk_text(length):
        return "".join(chr(RNG.randrange(0x4E00, 0x5000)) for _ in range(length))

    shared_text = random_prose(RNG, 200)
    rows = [
        {"text": make_cjk_text(5000), "lang": "han"},
        {"text": shared_text, "lang": "twin"},
        {"text": shared_text, "lang": "north"},
    ]
    texts = [
        f"{make_cjk_text(5000)} thing anst",
        f"whered {make_cjk_text(40)} thing anst",
        f"{random_prose(RNG, 9)} {make_cjk_text(4)}",
    ]
    predictions = index_by_doc_id(
        identify_languages(
            make_documents_df(spark, texts),
            fit_language_model(make_documents_df(spark, rows)),
        )
    )
    assert [predictions[i]["language"] for i in range(3)] == ["han", "han", "north"]
    assert predictions[0]["confidence"] > 0.99


@pytest.mark.parametrize("max_cells", [1 << 23, 40_000])
def test_learns_300_languages_within_model_size_limit(spark, max_cells):
    def make_text(lang_index):
        letters = [chr(0x4E00 + 3 * lang_index + offset) for offset in range(3)]
        return " ".join("".join(rng.choices(letters, k=4)) for _ in range(40))

    rng = random.Random(3)
    rows = [
        {"text": make_text(lang_index), "lang": f"l{lang_index}"}
        for lang_index in range(300)
    ]
    model = fit_language_model(make_documents_df(spark, rows), max_cells=max_cells)
    predictions = index_by_doc_id(
        identify_languages(
            make_documents_df(spark, list(map(make_text, range(300)))), model
        )
    )
    assert len(model.gains) <= max_cells and (model.merged > 0) == (max_cells == 40_000)
    assert [predictions[i]["language"] for i in range(300)] == [
        row["lang"] for row in rows
    ]
