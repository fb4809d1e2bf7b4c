"""A byte-level language model based on logistic context mixing, as used in data compression.

Each bit is predicted from several contexts: the current byte's preceding bits plus the previous one
to five bytes, hashed into a table of bit counts. A mixer sums the predictions' log odds with
weights gated by context frequency, and an adaptive probability map (APM) refines the result. Both
are trained online on their own errors (Mahoney, "Adaptive Weighing of Context Models", 2005).

A byte's cost depends only on its n-gram: the byte and the five before it. Spark therefore counts
the n-grams of all training texts, aggregates them into bit counts, trains on shards of the counted
n-grams in parallel, and averages the resulting weights. Scoring does not update the model.

Text is normalized to lowercase words followed by an end token, separated by single spaces.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from starmart.llm.measures import WHITE_SPACE
from starmart.llm.texts import (
    BLOCK_BYTES,
    flat_bytes,
    map_text_blocks,
    with_text_columns,
)
from starmart.llm.unigrams import END_TOKEN
from starmart.sources.scratch import materialize

ORDERS = (1, 2, 3, 4, 5)
# A prime. Each slot holds two 16-bit counts, so the broadcast table is 24 MB for any corpus size.
TABLE_SLOTS = 6_000_011

_GRAM_BYTES = max(ORDERS) + 1
_START = "S" * max(ORDERS)
_TO_SPACES = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE))
_MAX_COUNT = 2**16 - 1
_PSEUDO_COUNT = 0.1
# A context's confidence is its count bucketed by powers of 4, from 0 (unseen) to 7.
_LEVELS = 8
_CONFIDENCE = np.searchsorted(
    4 ** np.arange(_LEVELS - 1), np.arange(2 * _MAX_COUNT + 1), "right"
)
# For each partial byte, the APM has an interpolation knot at every integer log odds up to this.
_MAX_LOG_ODDS = 12
_KNOTS = 2 * _MAX_LOG_ODDS + 2
_MIXER_WEIGHTS = len(ORDERS) * _LEVELS**2
_STREAM_GRAMS = 2**17
_STEP_GRAMS = 1024
_MEMO_SLOTS = 2_000_003
# Costs are quantized to multiples of this so that sums do not depend on how texts are batched.
_BIT_RESOLUTION = 2**-16


@dataclass(frozen=True)
class ContextMixer:
    """Model parameters: 0/1 bit counts per slot, and mixer weights followed by APM weights."""

    counts: np.ndarray
    weights: np.ndarray

    def costs(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the cost of each n-gram's last byte in units of ``_BIT_RESOLUTION``.

        Results for recent n-grams are cached.
        """
        cached_ngrams, cached_costs = self._memo
        slots = ngrams % _MEMO_SLOTS
        costs = cached_costs[slots]
        is_miss = cached_ngrams[slots] != ngrams
        misses, inverse = np.unique(ngrams[is_miss], return_inverse=True)
        miss_costs = np.zeros(len(misses), np.int32)
        for start in range(0, len(misses), _STEP_GRAMS):
            batch = slice(start, start + _STEP_GRAMS)
            bits, (_, refined) = self._predict(misses[batch])
            nats = np.logaddexp(0, np.where(bits, -refined.log_odds, refined.log_odds))
            miss_costs[batch] = np.ceil(
                nats.sum(axis=0) / (math.log(2) * _BIT_RESOLUTION)
            )
        costs[is_miss] = miss_costs[inverse]
        cached_ngrams[misses % _MEMO_SLOTS], cached_costs[misses % _MEMO_SLOTS] = (
            misses,
            miss_costs,
        )
        return costs

    def learn(self, ngrams: np.ndarray, occurrences: np.ndarray) -> None:
        """Train for one epoch on counted n-grams, updating the weights after each mini-batch.

        Each update is the weight's gradient divided by its recent curvature, so the step size suits
        both rare and frequent gates.
        """
        size, curvature = len(self.weights), 0.0
        for start in range(0, len(ngrams), _STEP_GRAMS):
            batch = slice(start, start + _STEP_GRAMS)
            bits, stages = self._predict(ngrams[batch], is_training=True)
            gradient, curvature = 0.0, 0.9 * curvature
            for stage in stages:
                prob = 0.5 + 0.5 * np.tanh(0.5 * stage.log_odds.astype(float))
                error = stage.inputs * (occurrences[batch] * (bits - prob))
                hessian = stage.inputs**2 * (occurrences[batch] * prob * (1 - prob))
                gradient += np.bincount(stage.places.ravel(), error.ravel(), size)
                curvature += np.bincount(
                    stage.places.ravel(), (hessian + abs(error)).ravel(), size
                )
            self.weights[:] += gradient / (curvature + 10)

    def _predict(
        self, ngrams: np.ndarray, is_training: bool = False
    ) -> tuple[np.ndarray, tuple["_Stage", "_Stage"]]:
        """Return the eight bits of each n-gram's last byte and their mixer and APM predictions."""
        shifts = np.arange(8, 0, -1)[:, None]
        bits = (ngrams >> (shifts - 1)) & 1
        keys = np.stack([_gram_key(ngrams, order) for order in ORDERS])
        counts = self.counts.take((keys[:, None] >> shifts) % len(self.counts), axis=0)
        zeros = counts[..., 0].astype(np.float32)
        ones = counts[..., 1].astype(np.float32)
        if is_training:
            # Leave-one-out: exclude each training bit from its own counts, as for unseen text.
            zeros = np.maximum(zeros - (bits == 0), 0)
            ones = np.maximum(ones - (bits == 1), 0)

        # Each predictor is gated by its own confidence and that of the next higher-order context.
        confidence = _CONFIDENCE[(zeros + ones).astype(np.int32)]
        gates = (np.arange(len(ORDERS))[:, None, None] * _LEVELS + confidence) * _LEVELS
        gates[:-1] += confidence[1:]
        logits = np.log((ones + _PSEUDO_COUNT) / (zeros + _PSEUDO_COUNT))
        mixed = (self.weights[gates] * logits).sum(axis=0)

        frac, knot = np.modf(
            np.clip(mixed, -_MAX_LOG_ODDS, _MAX_LOG_ODDS) + _MAX_LOG_ODDS
        )
        knot = (
            _MIXER_WEIGHTS
            + (_gram_key(ngrams, 0) >> shifts) * _KNOTS
            + knot.astype(np.int64)
        )
        knots = np.stack([knot, knot + 1])
        interp_weights = np.stack([1 - frac, frac])
        refined = mixed + (self.weights[knots] * interp_weights).sum(axis=0)
        return bits, (
            _Stage(gates, logits, mixed),
            _Stage(knots, interp_weights, refined),
        )

    @cached_property
    def _memo(self) -> tuple[np.ndarray, np.ndarray]:
        return np.full(_MEMO_SLOTS, -1), np.zeros(_MEMO_SLOTS, np.int32)


@dataclass(frozen=True)
class _Stage:
    """A stage's weight indices, inputs and predicted log odds of a 1, for each bit."""

    places: np.ndarray
    inputs: np.ndarray
    log_odds: np.ndarray


def train_context_mixer(
    training: DataFrame, table_slots: int = TABLE_SLOTS, text: str = "text"
) -> ContextMixer:
    """Train a model on every byte of every text. With no training data, each byte costs 8 bits."""
    ngrams = materialize(count_grams(training, text))
    counts = _bit_counts(ngrams, table_slots)
    counts_bc = training.sparkSession.sparkContext.broadcast(counts)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("turn")
        model = ContextMixer(counts_bc.value, initial_weights())
        model.learn(shard["gram"].to_numpy(), shard["count"].to_numpy())
        return pa.table(
            {"place": np.arange(len(model.weights)), "weight": model.weights}
        )

    num_shards = max(1, math.ceil(ngrams.count() / _STREAM_GRAMS))
    shard_weights = (
        ngrams.withColumn("turn", xxhash64("gram"))
        .withColumn("stream", pmod("turn", num_shards))
        .groupBy("stream")
        .applyInArrow(train_shard, "place long, weight float")
    )
    weights = initial_weights()
    for index, weight in shard_weights.groupBy("place").avg("weight").collect():
        weights[index] = weight
    counts_bc.destroy()
    return ContextMixer(counts, weights)


def score_texts(docs: DataFrame, model: ContextMixer, text: str = "text") -> DataFrame:
    """Add ``score``, the log10 probability of the full text, and ``bits_per_byte``.

    Null or empty text is scored as just the end token, and identical texts get identical scores.
    Existing columns with the same names are overwritten. No shuffle is required.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def score_block(texts: pa.Array) -> dict:
        costs = np.zeros(len(texts), np.int64)
        lengths = np.zeros(len(texts), np.int64)
        for ngrams, offsets in _gram_windows(texts):
            cumsum = np.concatenate(
                [[0], np.cumsum(model_bc.value.costs(ngrams), dtype=np.int64)]
            )
            costs += np.diff(cumsum[offsets])
            lengths += np.diff(offsets)
        bits = costs * _BIT_RESOLUTION
        return {"score": -bits * math.log10(2), "bits_per_byte": bits / lengths}

    return with_text_columns(
        docs, text, score_block, "score double, bits_per_byte double"
    )


def count_grams(training: DataFrame, text: str = "text") -> DataFrame:
    """Return each distinct byte n-gram as a big-endian integer ``gram``, with its ``count``."""

    def count_block(texts: pa.Array) -> dict:
        counts = [
            np.unique(ngrams, return_counts=True) for ngrams, _ in _gram_windows(texts)
        ]
        return dict(zip(("gram", "count"), np.hstack(counts), strict=True))

    partial_counts = map_text_blocks(
        training, text, count_block, "gram long, count long"
    )
    return partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))


def initial_weights() -> np.ndarray:
    """Return mixer weights that favour the longest high-confidence context, and an identity APM."""
    confidence = 1 - 0.5 ** np.arange(_LEVELS)
    gates = np.maximum(confidence[:, None] - confidence, 0).ravel()
    return np.concatenate(
        [np.tile(gates, len(ORDERS)), np.zeros(256 * _KNOTS)], dtype=np.float32
    )


def _bit_counts(ngrams: DataFrame, table_slots: int) -> np.ndarray:
    """Count the 0 and 1 bits following each slot's contexts, rescaling to avoid overflow."""
    key = explode(array(*(_gram_key(col("gram"), order) for order in ORDERS)))
    bit = expr("getbit(marked, unread - 1)")
    scale = least(lit(1.0), _MAX_COUNT / F.sum("count"))
    slot_counts = (
        ngrams.select(key.alias("marked"), "count")
        .groupBy("marked")
        .agg(F.sum("count").alias("count"))
        .withColumn("unread", explode(sequence(lit(1), lit(8))))
        .groupBy(
            (expr("shiftright(marked, unread)") % table_slots).cast("int").alias("slot")
        )
        .agg(
            *(
                ceil(F.sum(col("count") * mask) * scale).cast("int")
                for mask in (1 - bit, bit)
            )
        )
    )
    counts = np.zeros((table_slots, 2), np.uint16)
    for batch in slot_counts.toArrow().to_batches():
        slots, *bit_counts = (column.to_numpy() for column in batch.columns)
        counts[slots] = np.minimum(np.column_stack(bit_counts), _MAX_COUNT)
    return counts


def _gram_key(ngram, order: int):
    """Return an n-gram's last ``order + 1`` bytes, with a leading sentinel bit marking the length.

    Shifting out the unread bits gives the context key. Accepts Spark columns and NumPy arrays.
    """
    sentinel = 256 ** (order + 1)
    return ngram % sentinel + sentinel


def _gram_windows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a block's n-grams one window at a time, with each text's offsets into the window."""
    padded = pc.binary_join_element_wise(_START, pc.ascii_lower(texts), END_TOKEN, " ")
    data = np.frombuffer(
        flat_bytes(padded)[0].tobytes().translate(_TO_SPACES), np.uint8
    )
    is_space = data == ord(" ")
    data = np.concatenate(
        [np.zeros(7, np.uint8), data[~(is_space & np.roll(is_space, 1))]]
    )
    sliding_view = np.ndarray(len(data) - 7, ">i8", data, strides=1)
    offsets = np.concatenate([[0], np.flatnonzero(data[7:] == ord(END_TOKEN)) + 1])
    is_predicted = np.ones(len(sliding_view), bool)
    is_predicted[offsets[:-1, None] + np.arange(len(_START) + 1)] = False
    for start in range(0, len(sliding_view), 2 * BLOCK_BYTES):
        positions = start + np.flatnonzero(
            is_predicted[start : start + 2 * BLOCK_BYTES]
        )
        yield sliding_view[positions] & (256**_GRAM_BYTES - 1), np.searchsorted(
            positions, offsets
        )
