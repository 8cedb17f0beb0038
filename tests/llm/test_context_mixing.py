"""Tests that the byte-level model yields valid probabilities, learns from the corpus and adapts to each text."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shelfwatch.llm import context_mixing
from shelfwatch.llm.context_mixing import (
    ContextModel,
    compute_code_lengths,
    fit_context_model,
    score_texts,
)
from shelfwatch.llm.word_counts import word_scores
from tests.llm.corpus import (
    index_by_doc_id,
    make_documents_df,
    ascii_lower,
    make_edge_case_texts,
    random_prose,
    split_words,
)
from tests.support import assert_same_rows

RNG = random.Random(7)
TRAINING = [random_prose(RNG, 40) for _ in range(300)]
HELD_OUT = [random_prose(RNG, 40) for _ in range(20)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_context_model(make_documents_df(spark, TRAINING), table_bits=20)


def bits_per_byte(texts, model, **options):
    lengths, bits = compute_code_lengths(pa.array(texts, pa.string()), model, **options)
    return bits.sum() / lengths.sum()


def test_next_byte_probabilities_sum_to_one(model):
    ngrams = int.from_bytes(b"ng th", "little") + (np.arange(256) << 40)
    log_odds = (
        context_mixing._compute_gram_log_odds(ngrams, model)[:-1, 0]
        / context_mixing.SCALE
    )
    assert (1 / (1 + np.exp(-log_odds))).prod(axis=1).sum() == pytest.approx(1)


def test_in_distribution_text_has_lower_bits_per_byte(model):
    assert (
        bits_per_byte(HELD_OUT, model)
        < 1.8
        < 5
        < bits_per_byte([text[::-1] for text in HELD_OUT], model)
    )


def test_trained_mixer_outperforms_unweighted_average(model):
    untrained = ContextModel(model.orders, model.odds, np.zeros_like(model.parameters))
    assert bits_per_byte(HELD_OUT, model, rate=0) < bits_per_byte(
        HELD_OUT, untrained, rate=0
    )


def test_weights_adapt_to_out_of_distribution_text(model):
    reversed_texts = [" ".join(HELD_OUT)[::-1]]
    assert bits_per_byte(reversed_texts, model) < 0.9 * bits_per_byte(
        reversed_texts, model, rate=0
    )


def test_score_is_independent_of_other_rows(spark, model):
    texts = [*make_edge_case_texts(), *HELD_OUT]
    rows = index_by_doc_id(score_texts(make_documents_df(spark, texts), model))
    for doc_id, text in enumerate(texts):
        assert rows[doc_id]["bits_per_byte"] == pytest.approx(
            bits_per_byte([text], model), rel=1e-4
        )


def test_model_is_independent_of_partitioning(spark, model):
    refitted = fit_context_model(
        make_documents_df(spark, TRAINING[::-1]).repartition(5), table_bits=20
    )
    assert (refitted.odds == model.odds).all() and np.allclose(
        refitted.parameters, model.parameters
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    model = fit_context_model(make_documents_df(spark, []), table_bits=10)
    assert bits_per_byte(["Any text", None], model) == pytest.approx(8)


def test_word_scores_are_independent_of_broadcast_size(spark):
    texts = make_documents_df(spark, [*HELD_OUT, None])
    training = make_documents_df(spark, TRAINING[:30])
    expected = word_scores(texts, training)
    assert_same_rows(word_scores(texts, training, broadcast_bytes=2000), expected)
    assert_same_rows(word_scores(texts, training, broadcast_bytes=0), expected)


def spelt(text):
    return " ".join(split_words(ascii_lower(text))).encode() + b"\n"


def get_bit_contexts(data, offset, model):
    """Yield each bit of the byte at ``offset`` with its tree node and each corpus predictor's slot and check bits."""
    history = b"\n" * 6 + data[max(offset - 6, 0) : offset]
    context_hashes = [
        context_mixing._hash_context_to_slot(
            int.from_bytes(history[-order:], "little"), order
        )
        for order in model.orders
    ]
    for bit_index in range(8):
        node = data[offset] + 256 >> 8 - bit_index
        yield data[offset] >> 7 - bit_index & 1, node, [
            ((context_hash + node) % len(model.odds), context_hash >> 25)
            for context_hash in context_hashes
        ]


def reference_bit_cost(text, model):
    """Compute the reference code length of ``text`` bit by bit, accumulating log loss and weight updates."""
    data = spelt(text)
    mixer = context_mixing.Mixer(len(model.orders), model.parameters)
    total_bits = 0
    weights = np.tile([0] * len(model.orders) + [0, 0.1, 1, 1], (8, 1))
    pending_updates = np.zeros_like(weights)
    next_byte_by_context = {}
    match_lengths = {5: 0, 24: 0}
    for offset, byte in enumerate(data):
        contexts = {
            order: (bytes(order) + data)[offset : offset + order]
            for order in match_lengths
        }
        for bit_index, (bit, node, slots) in enumerate(
            get_bit_contexts(data, offset, model)
        ):
            inputs = [
                (int(model.odds[slot]) >> 6)
                / 16
                * (model.odds[slot] & 63 == check_bits)
                for slot, check_bits in slots
            ]
            gated_weights = (
                mixer.weights[node]
                + mixer.weights[256 + 8 * np.count_nonzero(inputs) + bit_index]
                + 1 / len(inputs)
            )
            log_odds = gated_weights @ inputs + np.interp(
                gated_weights @ inputs, range(-12, 13), mixer.knots[26 * node :][:25]
            )
            for order, context in contexts.items():
                prediction = next_byte_by_context.get(context, -256) + 256
                match_level = min(match_lengths[order].bit_length(), 7)
                predicted_sign = (prediction >> 8 - bit_index == node) * (
                    2 * (prediction >> 7 - bit_index & 1) - 1
                )
                inputs += (
                    [predicted_sign, 0]
                    if match_level < 3
                    else [0, predicted_sign * (match_level - 2)]
                )
            probability = 1 / (1 + math.exp(-log_odds - weights[bit_index] @ inputs))
            total_bits -= math.log2(probability if bit else 1 - probability)
            pending_updates[bit_index] += (
                context_mixing.ADAPTATION_RATE * (bit - probability) * np.array(inputs)
            )
        for order, context in contexts.items():
            match_lengths[order], next_byte_by_context[context] = (
                match_lengths[order] + 1
            ) * (next_byte_by_context.get(context) == byte), byte
        if (offset + 1) % context_mixing.BLOCK_BYTES == 0:
            weights, pending_updates = weights + pending_updates, np.zeros_like(weights)
    return total_bits


def test_scores_match_reference_implementation(model):
    texts = [
        None,
        "A",
        HELD_OUT[0],
        HELD_OUT[1][:300] * 3,
        "qzx " * 200,
        "É\x00\x00\x00\x00\x00 😀\n\t" * 30,
    ]
    _, bits = compute_code_lengths(pa.array(texts), model)
    assert bits == pytest.approx(
        [reference_bit_cost(text, model) for text in texts], rel=1e-3
    )


def test_slot_stores_log_odds_of_most_frequent_context(spark):
    model = fit_context_model(make_documents_df(spark, TRAINING[:4]), table_bits=14)
    counts = defaultdict(Counter)
    for data in map(spelt, TRAINING[:4]):
        for bit, _, slots in (
            bit_context
            for offset in range(len(data))
            for bit_context in get_bit_contexts(data, offset, model)
        ):
            for slot, check_bits in slots:
                counts[slot].update([check_bits, (check_bits, bit)])
    for slot, slot_counts in counts.items():
        log_odds, check_bits = divmod(int(model.odds[slot]), 64)
        assert slot_counts[check_bits] == max(slot_counts.values())
        assert log_odds == round(
            16
            * math.log(
                (slot_counts[check_bits, 1] + 0.4) / (slot_counts[check_bits, 0] + 0.4)
            )
        )
    assert 0.5 < model.load == pytest.approx(len(counts) / 2**14, abs=0.01)


def test_repetitive_text_has_low_bits_per_byte(model):
    assert bits_per_byte(["qzx " * 20_000], model) < 0.2
    assert bits_per_byte([HELD_OUT[0] * 10], model) < 0.2 * bits_per_byte(
        HELD_OUT[:1], model
    )
