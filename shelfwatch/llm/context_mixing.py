"""A byte-level language model based on online logistic context mixing (Mahoney, 2005).

Each text is normalized by lowercasing ASCII letters, joining its words with single spaces and
appending an end-of-text byte. Every bit is then predicted in five steps:

1. Each *corpus predictor* hashes the last few bytes and the bits of the current byte to a slot that
   stores the log odds of a 1 over the whole training corpus. On a hash collision the most frequent
   context keeps the slot, and check bits let lookups of the other contexts detect the mismatch.
2. The *mixer* computes a weighted sum of these log odds, with weights gated by the bits seen so far and
   by the number of predictors that found their context. It is trained by online gradient descent.
3. An *adaptive probability map*, trained along with the mixer, refines the mixed log odds.
4. Each *text predictor* is a match model over the current text. It also hashes the last bytes, and
   predicts the byte that last followed them, with a confidence that grows with the match length.
5. A second mixer adds all predictors to the refined log odds. Its weights are gated by bit position and
   by whether a text predictor is on a match streak, and take a gradient step after every block.

Each text starts from the same state, so no score depends on other rows or on partitioning.

Edge cases: a null text is treated as empty and costs only its end-of-text byte. Texts are never
truncated. Duplicate rows are all counted and get the same score. Result columns replace input
columns of the same name. Without training texts a byte costs eight bits until the text repeats
itself. Empty input produces empty output.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    to_utf8_bytes,
    lengths_to_offsets,
    sliding_uint64,
    splitmix64,
    split_words,
)
from shelfwatch.llm.frames import with_text_features, map_text_chunks, workspace

TEXT_CHUNK_BYTES = 6 << 20
# A slot has 16 bits: log odds in units of 1 / SLOT_SCALE, then the highest bits of its context's 31-bit hash.
SLOT_SCALE = 16
CHECK_BITS = 6
# During scoring, log odds are stored as 16-bit integers in units of 1 / SCALE.
SCALE = 256
PSEUDO_COUNT = 0.4
# One in MIXER_FOLDS texts is held out to train the mixer, against counts from the remaining texts.
MIXER_FOLDS = 16
GRAMS_PER_MIXER = 100_000
GRAMS_PER_STEP = 256
GRAMS_PER_CHUNK = 4096
MIXER_LEARNING_RATE = 0.04
# The probability map has a knot at every integer log odds within plus or minus this limit.
PROBABILITY_MAP_LIMIT = 12
BLOCK_BYTES = 256
TEXTS_PER_STEP = 16
# Number of inverse probabilities multiplied per log call. Must divide BLOCK_BYTES, and the product must fit in a double.
BITS_PER_LOG = 16
ADAPTATION_RATE = 0.0003
# Maps each text predictor's context length to its initial weights (off streak, on streak).
TEXT_PREDICTORS = {5: (0.0, 0.1), 24: (1.0, 1.0)}
# A predictor's level is the bit length of its count of consecutive correct bytes, capped at NUM_LEVELS - 1.
NUM_LEVELS = 8
STREAK_LEVEL = 3
# A predictor's outcome is the number of leading bits it predicted correctly, or this sentinel for an unseen context.
NO_PREDICTION = 9
NUM_STATES = NUM_LEVELS * (NO_PREDICTION + 1)

SCORES_SCHEMA = (
    "n_bytes bigint, bits double, bits_per_byte double, log10_probability double"
)


class Mixer:
    """Gated mixer weights and an adaptive probability map, stored as views of one parameter vector."""

    def __init__(
        self, num_predictors: int, parameters: np.ndarray | None = None
    ) -> None:
        num_weights = (256 + 8 * (num_predictors + 1)) * num_predictors
        self.parameters = np.zeros(
            num_weights + 256 * (2 * PROBABILITY_MAP_LIMIT + 2), np.float32
        )
        self.parameters[:] = 0 if parameters is None else parameters
        self.weights, self.knots = (
            self.parameters[:num_weights].reshape(-1, num_predictors),
            self.parameters[num_weights:],
        )

    def predict(self, inputs: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the refined log odds of each bit."""
        return self._refine(self._mix(inputs, self._gates(inputs, nodes)), nodes)[0]

    def gradient(
        self,
        inputs: np.ndarray,
        nodes: np.ndarray,
        bits: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Return the log-likelihood gradient, using mixed log odds for the weights and refined log odds for the map."""
        gates = self._gates(inputs, nodes)
        mixed = self._mix(inputs, gates)
        refined, knots, fraction = self._refine(mixed, nodes)
        mixed_error, refined_error = (
            counts[:, None] * (bits - 0.5 - 0.5 * np.tanh(odds / 2))
            for odds in (mixed, refined)
        )
        indices = [
            gate[..., None] * inputs.shape[-1] + np.arange(inputs.shape[-1])
            for gate in gates
        ]
        indices += [self.weights.size + knots, self.weights.size + knots + 1]
        grads = [mixed_error[..., None] * inputs] * len(gates) + [
            refined_error * (1 - fraction),
            refined_error * fraction,
        ]
        return sum(
            np.bincount(idx.ravel(), grad.ravel(), len(self.parameters))
            for idx, grad in zip(indices, grads)
        )

    def _gates(self, inputs: np.ndarray, nodes: np.ndarray) -> list[np.ndarray]:
        num_active = sum(
            inputs[..., predictor] != 0 for predictor in range(inputs.shape[-1])
        )
        return [nodes, 256 + 8 * num_active + np.arange(8)]

    def _mix(self, inputs: np.ndarray, gates: list[np.ndarray]) -> np.ndarray:
        weights = sum(self.weights.take(gate, axis=0) for gate in gates) + np.float32(
            1 / inputs.shape[-1]
        )
        return np.einsum("gbp,gbp->gb", weights, inputs)

    def _refine(
        self, mixed: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        position = (
            mixed.clip(-PROBABILITY_MAP_LIMIT, PROBABILITY_MAP_LIMIT)
            + PROBABILITY_MAP_LIMIT
        )
        lower = np.floor(position)
        knots = nodes * (2 * PROBABILITY_MAP_LIMIT + 2) + lower.astype(np.int64)
        fraction = position - lower
        return (
            mixed
            + self.knots[knots] * (1 - fraction)
            + self.knots[knots + 1] * fraction,
            knots,
            fraction,
        )


@dataclass(frozen=True)
class ContextModel:
    """The corpus predictors' context lengths, their shared hash table, and the first mixer's parameters."""

    orders: tuple[int, ...]
    odds: np.ndarray
    parameters: np.ndarray

    @property
    def load(self) -> float:
        """The hash table's load factor. Near 1, rare contexts are lost to collisions and a larger table would help."""
        return np.count_nonzero(self.odds) / len(self.odds)


def fit_context_model(
    training_df: DataFrame,
    orders: Sequence[int] = (1, 2, 3, 4, 5),
    table_bits: int = 24,
    text_col: str = "text",
) -> ContextModel:
    """Collect bit counts from all training texts and train the mixer.

    A *gram* is a byte and its longest context, packed into an integer. Spark counts the grams of
    the corpus and hashes them into ``2 ** table_bits`` slots, which bounds the model's size.
    """
    if not orders or not 0 <= min(orders) <= max(orders) <= 6:
        raise ValueError("orders must be from 0 to 6")
    orders = tuple(orders)

    def count_grams(batch: pa.RecordBatch) -> list[np.ndarray]:
        folds = [
            batch["text"].filter(pc.equal(batch["tunes"], is_tuning))
            for is_tuning in (False, True)
        ]
        (grams, counts), (tuning_grams, tuning_counts) = (
            _count_grams(fold, max(orders)) for fold in folds
        )
        return [
            np.append(grams, tuning_grams),
            np.append(counts, tuning_counts),
            np.append(np.zeros_like(counts), tuning_counts),
        ]

    with workspace(training_df.sparkSession) as materialize_fn:
        texts_df = training_df.select(
            F.col(text_col).alias("text"),
            (F.xxhash64(text_col) % MIXER_FOLDS == 0).alias("tunes"),
        )
        counts_df = map_text_chunks(
            texts_df,
            count_grams,
            "gram bigint, n bigint, n_tuning bigint",
            TEXT_CHUNK_BYTES,
        )
        grams_df = materialize_fn(
            counts_df.groupBy("gram").agg(
                F.sum("n").alias("n"), F.sum("n_tuning").alias("n_tuning")
            )
        )
        odds, non_tuning_odds = _build_log_odds_tables(
            grams_df, orders, 1 << table_bits
        )
        return ContextModel(
            orders,
            odds,
            _train_mixer(grams_df.filter("n_tuning > 0"), orders, non_tuning_odds),
        )


def score_texts(
    documents_df: DataFrame, model: ContextModel, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes``, total ``bits``, ``bits_per_byte`` and ``log10_probability`` columns without a shuffle."""
    return with_text_features(
        documents_df,
        text_col,
        make_text_scorer(documents_df.sparkSession, model),
        SCORES_SCHEMA,
        TEXT_CHUNK_BYTES,
    )


def make_text_scorer(
    spark: SparkSession, model: ContextModel
) -> Callable[[pa.Array], list[np.ndarray]]:
    """Return a function that computes the ``SCORES_SCHEMA`` columns for a batch of texts on the executors."""
    odds_broadcast = spark.sparkContext.broadcast(model.odds)
    orders = model.orders
    parameters = model.parameters

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        lengths, bits = compute_code_lengths(
            texts, ContextModel(orders, odds_broadcast.value, parameters)
        )
        return [lengths, bits, bits / lengths, -bits * math.log10(2)]

    return score_batch


def compute_code_lengths(
    texts: pa.Array, model: ContextModel, rate: float = ADAPTATION_RATE
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's byte count and code length in bits. Steps 1 to 3 run once per distinct gram."""
    grams, starts, lengths = _extract_grams(texts, max(model.orders))
    encoded = pa.array(grams).dictionary_encode()
    target_bytes = grams.view(np.uint8)[max(model.orders) :: 8].copy()
    del grams
    gram_ids = encoded.indices.to_numpy()
    log_odds = _compute_gram_log_odds(encoded.dictionary.to_numpy(), model)
    nats = np.zeros(len(texts))
    longest_first = np.argsort(-lengths)
    inputs_by_state = _build_predictor_inputs()
    is_refined = np.arange(1 + len(model.orders)) == 0
    text_weights = np.ravel(list(TEXT_PREDICTORS.values()))
    initial_weights = np.append(is_refined / SCALE, text_weights).astype(np.float32)[
        :, None
    ]
    learning_rates = np.append(
        ~is_refined * rate / SCALE**2, np.full(len(text_weights), rate)
    ).astype(np.float32)[:, None]
    # View each input's eight per-bit values as one element so they are copied together.
    log_odds = log_odds.view("V16")[..., 0]
    for batch_start in range(0, len(texts), TEXTS_PER_STEP):
        rows = longest_first[batch_start : batch_start + TEXTS_PER_STEP]
        states, offsets = _compute_predictor_states(
            [target_bytes[starts[row] : starts[row] + lengths[row]] for row in rows]
        )
        weights = initial_weights.repeat(8 * len(rows), axis=1)
        for block_start in range(0, lengths[rows[0]], BLOCK_BYTES):
            rows = rows[lengths[rows] > block_start]
            weights = weights[:, : 8 * len(rows)]
            offsets = offsets[: len(rows)]
            remaining = BITS_PER_LOG * math.ceil(
                (lengths[rows[0]] - block_start) / BITS_PER_LOG
            )
            positions = block_start + np.arange(min(BLOCK_BYTES, remaining))[:, None]
            in_bounds = positions < lengths[rows]
            # Axes are (input, position, text * bit). Flattening texts and bits keeps the vectorized loops long.
            inputs = np.empty((len(weights), len(positions), 8 * len(rows)), np.float32)
            corpus_inputs = log_odds.take(
                np.where(
                    in_bounds, gram_ids.take(starts[rows] + positions, mode="clip"), -1
                ),
                axis=0,
            )
            inputs[: len(is_refined)] = (
                np.moveaxis(corpus_inputs, 2, 0).copy().view(np.int16)
            )
            text_inputs = inputs_by_state.take(
                np.where(in_bounds, states.take(offsets + positions, mode="clip"), -1),
                axis=1,
            )
            inputs[len(is_refined) :] = text_inputs.reshape(
                len(text_weights), len(positions), -1
            )
            inverse_probs = 1 + np.exp(
                -np.einsum("ipb,ib->pb", inputs, weights).clip(-30, 30)
            )
            log_losses = np.log(
                inverse_probs.reshape(BITS_PER_LOG, -1, len(rows), 8).prod(
                    axis=0, dtype=np.float64
                )
            )
            nats[rows] += log_losses.sum(axis=0).sum(axis=1)
            weights += learning_rates * np.einsum(
                "ipb,pb->ib", inputs, 1 - 1 / inverse_probs
            )
    return lengths, nats / math.log(2)


def _compute_predictor_states(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text predictors' levels and outcomes, packed into one integer per byte, and each text's offset.

    Sorting positions by context hash puts each one directly after the previous occurrence of its context.
    A long context can repeat only if all its shorter subcontexts do, so few positions need sorting for it.
    """
    padding = max(TEXT_PREDICTORS)
    min_order = min(TEXT_PREDICTORS)
    stream = np.concatenate(
        [part for text in texts for part in (np.zeros(padding, np.uint8), text)]
    )
    windows = sliding_uint64(stream)
    target_bytes = stream[padding:]
    offsets = lengths_to_offsets([len(text) + padding for text in texts])
    positions = np.arange(len(target_bytes), dtype=np.int32)
    text_starts = offsets[:-1].astype(np.int32).repeat(np.diff(offsets))[:-padding]
    bit_lengths = np.frexp(np.arange(256))[1].astype(np.int16)
    states = np.zeros(len(target_bytes), np.int16)
    candidates = slice(None)
    unique_positions = positions.copy()
    for order in sorted(TEXT_PREDICTORS):
        if order > min_order:
            candidates = np.flatnonzero(
                positions - np.maximum.accumulate(unique_positions) > order - min_order
            )
        keys = np.zeros(len(positions[candidates]), np.uint64)
        for lookback in range(order, 0, -8):
            keys ^= keys >> 32
            keys += windows[padding - lookback : -lookback][candidates] & np.uint64(
                256 ** min(lookback, 8) - 1
            )
            keys *= GOLDEN_RATIO_64
        key_positions, key_hashes = keys.view(np.int32).reshape(-1, 2).T
        key_positions[:] = positions[candidates]
        keys.sort()
        repeats = np.flatnonzero(key_hashes[1:] == key_hashes[:-1])
        previous = key_positions[repeats]
        current = key_positions[repeats + 1]
        unique_positions[previous] = unique_positions[current] = -padding
        in_same_text = previous >= text_starts.take(current)
        previous = previous[in_same_text]
        current = current[in_same_text]
        outcomes = np.full(len(target_bytes), NO_PREDICTION, np.int16)
        outcomes[current] = 8 - bit_lengths.take(
            target_bytes.take(current) ^ target_bytes.take(previous)
        )
        streaks = positions - np.maximum.accumulate(positions * (outcomes != 8))
        levels = np.minimum(bit_lengths, NUM_LEVELS - 1).take(
            np.roll(streaks, 1), mode="clip"
        )
        states = states * NUM_STATES + levels * (NO_PREDICTION + 1) + outcomes
    return states, offsets[:-1]


def _build_predictor_inputs() -> np.ndarray:
    """Map each state from ``_compute_predictor_states`` to the text predictors' inputs for each bit's actual value.

    A predictor outputs 0 after a byte's first mispredicted bit. The last state is all zeros and pads the blocks.
    """
    levels, outcomes = np.divmod(np.arange(NUM_STATES)[:, None], NO_PREDICTION + 1)
    signs = np.select(
        [outcomes == NO_PREDICTION, np.arange(8) < outcomes, np.arange(8) == outcomes],
        [0, 1, -1],
    )
    inputs = np.stack(
        [
            signs * (levels < STREAK_LEVEL),
            signs * np.maximum(levels - STREAK_LEVEL + 1, 0),
        ]
    )
    states_by_predictor = np.unravel_index(
        np.arange(NUM_STATES ** len(TEXT_PREDICTORS)),
        [NUM_STATES] * len(TEXT_PREDICTORS),
    )
    return np.concatenate(
        [inputs.astype(np.int8).take(states, axis=1) for states in states_by_predictor]
    )


def _compute_gram_log_odds(grams: np.ndarray, model: ContextModel) -> np.ndarray:
    """Return the log odds of each gram's actual bit values: first the refined ones, then each predictor's.

    An extra final row pads the blocks. Its probability is effectively 1, so it adds no cost.
    """
    mixer = Mixer(len(model.orders), model.parameters)
    log_odds = np.zeros((len(grams) + 1, 1 + len(model.orders), 8), np.int16)
    log_odds[-1, 0] = 30 * SCALE
    for start in range(0, len(grams), GRAMS_PER_CHUNK):
        inputs, nodes, bits = _predict_bits(
            grams[start : start + GRAMS_PER_CHUNK], model.orders, model.odds
        )
        signs = (SCALE * (2 * bits - 1)).astype(np.float32)
        rows = slice(start, start + len(bits))
        log_odds[rows, 0] = np.rint(signs * mixer.predict(inputs, nodes).clip(-30, 30))
        log_odds[rows, 1:] = (signs[..., None] * inputs).mT
    return log_odds


def _extract_grams(
    texts: pa.Array, context_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the gram at every position, along with each text's start offset and gram count.

    Line feeds never occur within a word, so they serve as the initial context and the end-of-text byte.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    normalized = pc.binary_join(
        pa.ListArray.from_arrays(offsets, words.cast(pa.string())), " "
    )
    data, offsets = to_utf8_bytes(
        pc.binary_join_element_wise("\n" * context_length, normalized, "\n", "")
    )
    grams = sliding_uint64(data) & np.uint64(256 ** (context_length + 1) - 1)
    return grams.view(np.int64), offsets[:-1], np.diff(offsets) - context_length


def _count_grams(texts: pa.Array, context_length: int) -> tuple[np.ndarray, np.ndarray]:
    grams, starts, lengths = _extract_grams(texts, context_length)
    grams[(starts + lengths)[:, None] + np.arange(context_length)] = -1
    grams.sort()
    grams = grams[context_length * len(texts) :]
    run_starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[: len(grams)])
    return grams[run_starts], np.diff(run_starts, append=len(grams))


def _hash_context_to_slot(
    context: Column | np.ndarray, order: Column | int
) -> Column | np.ndarray:
    """Hash a context identically in Spark and NumPy. A bit's slot is this hash offset by its node."""
    return (context * 8 + order) % 2_147_483_587 * 1_327_217_885 % 2_147_483_629


def _predict_bits(
    grams: np.ndarray, orders: Sequence[int], odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the predictors' log odds, the node (a 1 followed by the preceding bits) and the value for each gram's bits."""
    max_order = max(orders)
    prefixed_bytes = (grams >> 8 * max_order)[:, None] + 256
    nodes = prefixed_bytes >> np.arange(8, 0, -1)
    bits = prefixed_bytes >> np.arange(7, -1, -1) & 1
    inputs = np.empty((len(grams), 8, len(orders)), np.float32)
    for predictor, order in enumerate(orders):
        context = grams >> 8 * (max_order - order) & 256**order - 1
        context_hash = _hash_context_to_slot(context, order)[:, None]
        entries = odds.take(context_hash + nodes & len(odds) - 1)
        check_bits = (context_hash >> 31 - CHECK_BITS).astype(np.int16)
        inputs[..., predictor] = (entries >> CHECK_BITS) * (
            entries & 2**CHECK_BITS - 1 == check_bits
        )
    return inputs / SLOT_SCALE, nodes, bits


def _build_log_odds_tables(
    grams_df: DataFrame, orders: Sequence[int], num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build two log-odds tables: one from all texts, and one excluding those held out to train the mixer."""
    suffixes = grams_df.selectExpr(
        "*", f"explode(array({', '.join(map(str, orders))})) AS length"
    )
    suffixes = suffixes.groupBy(
        "length", F.expr(f"shiftright(gram, 8 * ({max(orders)} - length)) AS tail")
    )
    bits_df = suffixes.agg(
        F.sum("n").alias("n"), F.expr("sum(n - n_tuning) AS n_early")
    ).selectExpr(
        "*",
        "tail & shiftleft(1L, 8 * length) - 1 AS context",
        "shiftright(tail, 8 * length) + 256 AS marked",
        "explode(sequence(0, 7)) AS later",
    )
    context_hash = _hash_context_to_slot(F.col("context"), F.col("length"))
    slot = (context_hash + F.expr("shiftright(marked, later + 1)")) % num_slots
    check_bits = F.shiftright(context_hash, 31 - CHECK_BITS)

    def pack_candidate(count_col: str) -> Column:
        """Pack a context's count above its 16-bit slot entry, so that ``max`` selects the most frequent context."""
        ones, zeros = (
            F.sum(F.expr(f"if(getbit(marked, later) = {bit}, {count_col}, 0)"))
            for bit in (1, 0)
        )
        log_odds = F.least(
            F.greatest(
                F.log((ones + PSEUDO_COUNT) / (zeros + PSEUDO_COUNT)), F.lit(-30)
            ),
            F.lit(30),
        )
        entry = F.shiftleft(
            F.rint(SLOT_SCALE * log_odds).cast("bigint"), CHECK_BITS
        ).bitwiseAND(0xFFFF) + F.col("check")
        frequency = F.least(ones + zeros, F.lit(2**46))
        return (
            F.when(frequency > 0, F.shiftleft(frequency, 16) + entry)
            .otherwise(0)
            .alias(count_col)
        )

    candidates_df = bits_df.groupBy(
        slot.cast("int").alias("slot"), check_bits.alias("check")
    ).agg(pack_candidate("n"), pack_candidate("n_early"))
    top_entries = (
        F.expr(f"smallint(shiftright(shiftleft(max({name}), 48), 48)) AS {name}")
        for name in ("n", "n_early")
    )
    slot_entries = candidates_df.groupBy("slot").agg(*top_entries).toArrow()
    tables = np.zeros(num_slots, np.int16), np.zeros(num_slots, np.int16)
    for batch in slot_entries.to_batches():
        for table, count_col in zip(tables, ("n", "n_early")):
            table[batch["slot"].to_numpy()] = batch[count_col].to_numpy()
    return tables


def _train_mixer(
    grams_df: DataFrame, orders: Sequence[int], odds: np.ndarray
) -> np.ndarray:
    """Train one mixer per shard of grams with online AdaGrad, and average their parameters."""
    odds_broadcast = grams_df.sparkSession.sparkContext.broadcast(odds)

    def train_shard(shard: pa.Table) -> pa.Table:
        permutation = np.argsort(splitmix64(shard["gram"].to_numpy().view(np.uint64)))
        grams = shard["gram"].to_numpy()[permutation]
        counts = shard["n_tuning"].to_numpy()[permutation]
        mixer = Mixer(len(orders))
        squared_grad_sum = np.ones(len(mixer.parameters))
        for start in range(0, len(grams), GRAMS_PER_STEP):
            batch = slice(start, start + GRAMS_PER_STEP)
            grad = mixer.gradient(
                *_predict_bits(grams[batch], orders, odds_broadcast.value),
                counts[batch],
            )
            squared_grad_sum += grad**2
            mixer.parameters += MIXER_LEARNING_RATE * grad / np.sqrt(squared_grad_sum)
        return pa.table(
            {"place": np.arange(len(squared_grad_sum)), "value": mixer.parameters}
        )

    shard_id = F.pmod(
        F.xxhash64("gram"), F.lit(1 + grams_df.count() // GRAMS_PER_MIXER)
    )
    shard_params_df = (
        grams_df.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(train_shard, "place bigint, value float")
    )
    averages = (
        shard_params_df.groupBy("place").agg(F.avg("value").alias("value")).toArrow()
    )
    odds_broadcast.destroy()
    parameters = Mixer(len(orders)).parameters
    parameters[averages["place"].to_numpy()] = averages["value"].to_numpy()
    return parameters
