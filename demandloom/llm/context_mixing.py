"""A bitwise language model based on logistic context mixing (Mahoney, 2005).

Each bit of a text is predicted once per context order (0 to 5 bytes) from that context's counts. A
mixer computes a weighted sum of the predicted log-odds, using a weight set gated by how often the
long contexts were observed. An adaptive calibration map then corrects systematic bias.

The mixer and calibration map are trained online from prediction errors. They are frozen for
scoring, so each text is scored independently. A prediction depends only on an n-gram (a byte and
the five preceding it), so identical n-grams are aggregated in Spark and processed once.

Every context has its own counter. Counts for contexts of up to two bytes are bounded by the
alphabet size and are broadcast. Longer contexts grow with the corpus and stay in the n-gram table,
which is sharded by the last three context bytes so each shard has all counts for its long contexts.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from demandloom.llm import batches
from demandloom.session import get_shuffle_partitions
from demandloom.sources.storage import materialize

MAX_CONTEXT_ORDER = 5
_ORDERS = np.arange(MAX_CONTEXT_ORDER + 1)[:, None]
_SHARD_ORDER = 3
_SHORT = _ORDERS[:_SHARD_ORDER]
_LONG = _ORDERS[_SHARD_ORDER:]
_END_MARKER = "\n"
_PREFIX_PADDING = 7

# The gate is selected by bucketing the counts of the three longest contexts at these thresholds.
_CONFIDENCE_THRESHOLDS = (0.5, 2.5, 10.5, 100.5)
_NUM_CONFIDENCE_LEVELS = len(_CONFIDENCE_THRESHOLDS) + 1
_NUM_GATES = _NUM_CONFIDENCE_LEVELS**3
_CALIBRATION_BUCKETS = 24
_CALIBRATION_CELLS = 256 * _CALIBRATION_BUCKETS
_PRIOR_WEIGHT = 1 / len(_ORDERS)
_PRIOR_CURVATURE = 20.0

_SLICE_BYTES = 4 * batches.MEGABYTE
_MAX_BUFFERED_NGRAMS = 1 << 21
_NGRAMS_PER_SHARD = 1 << 17
_NGRAMS_PER_UPDATE = 1 << 10
_NGRAM_BATCH_SIZE = 1 << 12


class ContextCounters(NamedTuple):
    """Bit context keys and the number of zeros and ones observed for each."""

    keys: np.ndarray
    counts: np.ndarray


class ContextMixer(NamedTuple):
    """A trained model: the n-gram counts (columns ``gram`` and ``n``) and the fitted parameters.

    The parameters are the short-context counters, per-gate weights and calibration corrections.
    """

    grams: DataFrame
    n_grams: int
    short: ContextCounters
    weights: np.ndarray
    corrections: np.ndarray


def fit_mixer(texts: DataFrame) -> ContextMixer:
    """Train the model on a single-column DataFrame of non-null texts.

    Shards are trained in parallel and combined with a confidence-weighted average. Sharding and
    training order depend only on the n-grams, so the model is reproducible on any cluster.
    """
    spark = texts.sparkSession
    partial_counts = texts.mapInArrow(_count_ngrams, "gram long, n long")
    grams = materialize(partial_counts.groupBy("gram").agg(F.sum("n").alias("n")))
    n_grams = grams.count()
    short = _count_short_contexts(grams)

    short_broadcast = spark.sparkContext.broadcast(short)

    def train_shard(shard: pa.Table) -> pa.Table:
        return _train_shard(
            shard["gram"].to_numpy(), shard["n"].to_numpy(), short_broadcast.value
        )

    sharded = _repartition_by_shard(
        grams, max(math.ceil(n_grams / _NGRAMS_PER_SHARD), 1)
    )
    shard_stats = sharded.groupBy("shard").applyInArrow(
        train_shard, "cell long, value double"
    )
    exact_sum = F.sum(col("value").cast("decimal(28, 6)")).cast("double").alias("value")
    totals = shard_stats.groupBy("cell").agg(exact_sum).toArrow()
    short_broadcast.unpersist()
    averaged = _average_shard_parameters(
        totals["cell"].to_numpy(), totals["value"].to_numpy()
    )
    return ContextMixer(grams, n_grams, short, *averaged)


def get_num_scoring_shards(mixer: ContextMixer) -> int:
    """Return a shard count that keeps shards small and uses all tasks even for a tiny model."""
    n_partitions = get_shuffle_partitions(mixer.grams.sparkSession)
    return max(math.ceil(mixer.n_grams / _NGRAMS_PER_SHARD), n_partitions)


def build_ngram_requests(texts: pa.Array, n_shards: int) -> list[bytes | None]:
    """Serialize the distinct n-grams of a block of texts per shard, with None for empty shards."""
    chunks = [
        pc.unique(_extract_ngrams(chunk)[0])
        for (chunk,) in batches.slices(_SLICE_BYTES, texts)
    ]
    grams, offsets = _group_ngrams_by_shard(chunks, n_shards)
    return [
        _packed(grams[start:end]) if end > start else None
        for start, end in pairwise(offsets)
    ]


def score_ngram_requests(
    requests: DataFrame, mixer: ContextMixer, n_shards: int
) -> DataFrame:
    """Compute bit ``costs`` for each request (``asker``, shard ``number``, ``wanted`` n-grams)."""
    spark = requests.sparkSession
    model_broadcast = spark.sparkContext.broadcast(
        (mixer.short, mixer.weights, mixer.corrections)
    )

    def score_shard(shard_requests: pa.Table, shard_grams: pa.Table) -> pa.Table:
        short, weights, corrections = model_broadcast.value
        counts = _ShardCounts(
            shard_grams["gram"].to_numpy(), shard_grams["n"].to_numpy(), short
        )
        responses, buffer, n_buffered = [], [], 0
        for row, payload in enumerate(shard_requests["wanted"], 1):
            buffer.append(_unpack_ngrams(payload.as_py()))
            n_buffered += len(buffer[-1])
            if n_buffered > _MAX_BUFFERED_NGRAMS or row == len(shard_requests):
                codes, grams = batches.factorize(np.concatenate(buffer))
                costs = _compute_bit_costs(
                    grams.to_numpy(), counts, weights, corrections
                )[codes]
                bounds = pairwise(batches.lengths_to_offsets([*map(len, buffer)]))
                responses += [costs[start:end].tobytes() for start, end in bounds]
                buffer, n_buffered = [], 0
        costs = pa.array(responses, pa.binary())
        return shard_requests.select(["asker", "number"]).append_column("costs", costs)

    grouped_requests = requests.repartition(
        get_shuffle_partitions(spark), "number"
    ).groupBy("number")
    cogrouped = grouped_requests.cogroup(
        _repartition_by_shard(mixer.grams, n_shards).groupBy("shard")
    )
    return cogrouped.applyInArrow(score_shard, "asker long, number int, costs binary")


def compute_code_lengths(
    texts: pa.Array, costs: bytes, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code length in bits and the byte count of each text in a block.

    ``costs`` holds the responses to the block's ``build_ngram_requests``, in shard order.
    """
    chunks = []
    for (chunk,) in batches.slices(_SLICE_BYTES, texts):
        grams, offsets = _extract_ngrams(chunk)
        chunks.append((*batches.factorize(grams), offsets))
    gram_index = pd.Index(
        _group_ngrams_by_shard([distinct for _, distinct, _ in chunks], n_shards)[0]
    )
    gram_costs = np.frombuffer(costs, np.float32).reshape(len(gram_index))
    bits = []
    n_bytes = []
    for codes, distinct, offsets in chunks:
        chunk_costs = gram_costs[gram_index.get_indexer(distinct.to_numpy())]
        bits.append(batches.row_sums(chunk_costs[codes], offsets, float))
        n_bytes.append(np.diff(offsets))
    return np.concatenate(bits), np.concatenate(n_bytes)


class _ShardCounts:
    """Count lookup tables for every context that can occur in one shard's n-grams."""

    def __init__(
        self, grams: np.ndarray, frequencies: np.ndarray, short: ContextCounters
    ):
        self._tables = [
            (orders, pd.Index(keys), np.vstack([counts, [0, 0]]).astype(np.float32))
            for orders, (keys, counts) in (
                (_SHORT, short),
                (_LONG, _count_contexts(grams, frequencies, _LONG)),
            )
        ]

    def of(self, grams: np.ndarray) -> np.ndarray:
        """Look up 0/1 counts by order and bit. Unseen contexts map to the trailing all-zero row."""
        matched_counts = [
            counts.take(
                index.get_indexer(_build_context_keys(grams, orders).ravel()), axis=0
            )
            for orders, index, counts in self._tables
        ]
        return np.concatenate(matched_counts).reshape(len(_ORDERS), -1, 2)


def _compute_bit_costs(
    grams: np.ndarray,
    counts: _ShardCounts,
    weights: np.ndarray,
    corrections: np.ndarray,
) -> np.ndarray:
    """Return the number of bits needed to encode the last byte of each n-gram."""
    costs = np.zeros(len(grams), np.float32)
    for batch in _iter_slices(len(grams), _NGRAM_BATCH_SIZE):
        nodes, outcomes = _extract_bit_decisions(grams[batch])
        log_odds, levels = _predict_log_odds(counts.of(grams[batch]))
        mixed = _mix_log_odds(log_odds, weights, _select_gates(levels))
        calibrated = mixed + corrections.take(_get_calibration_cells(nodes, mixed))
        log_loss = np.logaddexp(0, np.where(outcomes, -calibrated, calibrated))
        costs[batch] = log_loss.reshape(-1, 8).sum(axis=1) / math.log(2)
    return costs


def _assign_shards(grams: np.ndarray, n_shards: int) -> np.ndarray:
    return (
        batches.splitmix64(_extract_contexts(grams, _SHARD_ORDER)) % n_shards
    ).astype(np.int32)


def _repartition_by_shard(grams: DataFrame, n_shards: int) -> DataFrame:
    def get_shard_ids(values: pa.Array) -> pa.Array:
        return pa.array(_assign_shards(values.to_numpy(), n_shards))

    with_shard = grams.withColumn("shard", arrow_udf(get_shard_ids, "int")("gram"))
    return with_shard.repartition(get_shuffle_partitions(grams.sparkSession), "shard")


def _group_ngrams_by_shard(
    chunks: list[pa.Array], n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams sorted by shard and then value, along with the shard offsets."""
    grams = np.sort(pc.unique(pa.chunked_array(chunks)).to_numpy())
    shards = _assign_shards(grams, n_shards)
    offsets = batches.lengths_to_offsets(np.bincount(shards, minlength=n_shards))
    return grams[np.argsort(shards, kind="stable")], offsets


def _packed(grams: np.ndarray) -> bytes:
    """Delta-encode sorted n-grams and compress them with zlib."""
    return zlib.compress(
        np.diff(grams, prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _unpack_ngrams(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(8, -1)
    return np.frombuffer(byte_planes.T.tobytes(), np.int64).cumsum()


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return an n-gram for every byte and end marker, along with per-text offsets.

    Each n-gram is a six-byte integer whose most significant byte is the most recent one.
    """
    padded, offsets = batches.to_utf8_buffers(
        pc.binary_join_element_wise(
            _END_MARKER * _PREFIX_PADDING, texts, _END_MARKER, ""
        )
    )
    windows = np.ndarray(
        max(len(padded) - _PREFIX_PADDING, 0), "<u8", padded, strides=(1,)
    )
    is_content = np.ones(len(padded), bool)
    is_content[offsets[:-1, None] + np.arange(_PREFIX_PADDING)] = False
    grams = windows[is_content[_PREFIX_PADDING:]]
    grams >>= 8 * (_PREFIX_PADDING - MAX_CONTEXT_ORDER)
    return grams.view(np.int64), offsets - _PREFIX_PADDING * np.arange(len(offsets))


def _extract_bit_decisions(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the node and outcome for each of the eight bits in every n-gram's last byte.

    A node encodes the preceding bits of the byte, prefixed with a sentinel 1.
    """
    with_sentinel = (grams >> 8 * MAX_CONTEXT_ORDER | 256)[:, None]
    return (with_sentinel >> np.arange(8, 0, -1)).ravel(), (
        with_sentinel >> np.arange(7, -1, -1) & 1
    ).ravel()


def _extract_contexts(grams: np.ndarray, orders: np.ndarray | int) -> np.ndarray:
    return grams >> 8 * (MAX_CONTEXT_ORDER - orders) & (1 << 8 * orders) - 1


def _build_context_keys(grams: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """Pack the order, context and node into one integer key for each order and bit."""
    contexts = _extract_contexts(grams, orders) << 8 | orders << 56
    return np.repeat(contexts, 8, axis=1) | _extract_bit_decisions(grams)[0]


def _predict_log_odds(counters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-odds of a 1 bit and the confidence level for each counter."""
    zeros, ones = counters[..., 0], counters[..., 1]
    levels = sum(
        (zeros + ones > threshold).view(np.uint8)
        for threshold in _CONFIDENCE_THRESHOLDS
    )
    return np.clip(np.log((ones + 0.2) / (zeros + 0.2)), -12, 12), levels


def _select_gates(levels: np.ndarray) -> np.ndarray:
    return (
        levels[-1] * _NUM_CONFIDENCE_LEVELS + levels[-2]
    ) * _NUM_CONFIDENCE_LEVELS + levels[-3]


def _mix_log_odds(
    log_odds: np.ndarray, weights: np.ndarray, gates: np.ndarray
) -> np.ndarray:
    return (log_odds * weights.T.take(gates, axis=1)).sum(axis=0)


def _get_calibration_cells(nodes: np.ndarray, mixed: np.ndarray) -> np.ndarray:
    return nodes * _CALIBRATION_BUCKETS + np.clip(
        mixed + _CALIBRATION_BUCKETS / 2, 0, _CALIBRATION_BUCKETS - 1
    ).astype(int)


def _iter_slices(length: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, length, size))


def _count_ngrams(text_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts within a task, flushing above ``_MAX_BUFFERED_NGRAMS``."""
    grams = counts = np.zeros(0, np.int64)
    for batch in text_batches:
        for (texts,) in batches.slices(_SLICE_BYTES, batch.column(0)):
            normalized = batches.join_words(*batches.split_words(pc.ascii_lower(texts)))
            chunk_grams, chunk_counts = np.unique(
                _extract_ngrams(normalized)[0], return_counts=True
            )
            codes, grams = batches.factorize(np.concatenate([grams, chunk_grams]))
            counts = np.bincount(codes, np.concatenate([counts, chunk_counts])).astype(
                np.int64
            )
            if len(grams) > _MAX_BUFFERED_NGRAMS:
                yield pa.record_batch({"gram": grams, "n": counts})
                grams = counts = counts[:0]
    yield pa.record_batch({"gram": grams, "n": counts})


def _count_contexts(
    grams: np.ndarray, frequencies: np.ndarray, orders: np.ndarray
) -> ContextCounters:
    codes, keys = batches.factorize(_build_context_keys(grams, orders).ravel())
    cells = 2 * codes + np.tile(_extract_bit_decisions(grams)[1], len(orders))
    counts = np.bincount(
        cells, np.tile(np.repeat(frequencies, 8), len(orders)), 2 * len(keys)
    )
    return ContextCounters(keys.to_numpy(), counts.astype(np.int64).reshape(-1, 2))


def _count_short_contexts(grams: DataFrame) -> ContextCounters:
    """Compute the short-context counters from the n-gram suffixes they depend on."""

    def count_partition(
        gram_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in gram_batches:
            keys, counts = _count_contexts(
                batch["gram"].to_numpy(), batch["n"].to_numpy(), _SHORT
            )
            yield pa.record_batch(
                {"key": keys, "zeros": counts[:, 0], "ones": counts[:, 1]}
            )

    suffix = col("gram").bitwiseAND(-1 << 8 * len(_LONG)).alias("gram")
    suffix_counts = grams.groupBy(suffix).agg(F.sum("n").alias("n"))
    grouped = suffix_counts.mapInArrow(
        count_partition, "key long, zeros long, ones long"
    ).groupBy("key")
    totals = grouped.agg(
        F.sum("zeros").cast("float"), F.sum("ones").cast("float")
    ).toArrow()
    keys, *counts = (values.to_numpy() for values in totals.sort_by("key").columns)
    return ContextCounters(keys, np.stack(counts, axis=1))


def _train_shard(
    grams: np.ndarray, frequencies: np.ndarray, short: ContextCounters
) -> pa.Table:
    """Train the mixer weights and calibration map in one online pass over mini-batches.

    Updates are scaled by the accumulated curvature (Hazan, Agarwal and Kale, 2007), so an n-gram
    with millions of occurrences does not cause overshooting. Each bit is predicted from
    leave-one-out counts to mimic scoring an unseen text.
    """
    n_inputs = len(_ORDERS)
    weights = np.full((_NUM_GATES, n_inputs), _PRIOR_WEIGHT)
    curvature = np.zeros((_NUM_GATES, n_inputs, n_inputs))
    corrections, cell_curvature = np.zeros((2, _CALIBRATION_CELLS))
    counts = _ShardCounts(grams, frequencies, short)
    shuffled = np.argsort(batches.splitmix64(grams))
    for batch in _iter_slices(len(grams), _NGRAMS_PER_UPDATE):
        nodes, outcomes = _extract_bit_decisions(grams[shuffled[batch]])
        sample_weights = np.repeat(frequencies[shuffled[batch]], 8)
        leave_one_out = (
            counts.of(grams[shuffled[batch]]) - np.eye(2, dtype=np.float32)[outcomes]
        )
        inputs, levels = _predict_log_odds(leave_one_out)
        gates = _select_gates(levels).astype(int)
        mixed = _mix_log_odds(inputs, weights, gates)

        residuals, hessians = _loss_derivatives(mixed, outcomes, sample_weights)
        gradient = np.stack(
            [np.bincount(gates, residuals * row, _NUM_GATES) for row in inputs], axis=1
        )
        for i, j in zip(*np.triu_indices(n_inputs)):
            curvature[:, i, j] += np.bincount(
                gates, hessians * inputs[i] * inputs[j], _NUM_GATES
            )
            curvature[:, j, i] = curvature[:, i, j]
        weights += _newton_step(curvature, gradient)

        cells = _get_calibration_cells(nodes, mixed)
        residuals, hessians = _loss_derivatives(
            mixed + corrections[cells], outcomes, sample_weights
        )
        cell_curvature += np.bincount(cells, hessians, _CALIBRATION_CELLS)
        corrections += np.bincount(cells, residuals, _CALIBRATION_CELLS) / (
            cell_curvature + _PRIOR_CURVATURE
        )

    weighted_deltas = np.einsum("gij,gj->gi", curvature, weights - _PRIOR_WEIGHT)
    values = np.concatenate(
        [
            curvature.ravel(),
            weighted_deltas.ravel(),
            cell_curvature,
            cell_curvature * corrections,
        ]
    )
    return pa.table({"cell": np.flatnonzero(values), "value": values[values != 0]})


def _loss_derivatives(
    log_odds: np.ndarray, outcomes: np.ndarray, sample_weights: np.ndarray
):
    """Return the negative log-loss gradient and a curvature estimate that bounds the step size."""
    probability = 0.5 + 0.5 * np.tanh(log_odds / 2)
    error = outcomes - probability
    return sample_weights * error, sample_weights * np.maximum(
        probability * (1 - probability), error**2
    )


def _newton_step(curvature: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    damped = curvature + _PRIOR_CURVATURE * np.eye(len(_ORDERS))
    return np.linalg.solve(damped, gradient[:, :, None])[:, :, 0]


def _average_shard_parameters(
    cells: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the final weights and corrections from the summed outputs of ``_train_shard``."""
    n_inputs = len(_ORDERS)
    ends = np.cumsum(
        [
            _NUM_GATES * n_inputs**2,
            _NUM_GATES * n_inputs,
            _CALIBRATION_CELLS,
            _CALIBRATION_CELLS,
        ]
    )
    curvature, weighted_deltas, cell_curvature, weighted_corrections = np.split(
        np.bincount(cells, sums, ends[-1]), ends[:-1]
    )
    step = _newton_step(
        curvature.reshape(_NUM_GATES, n_inputs, n_inputs),
        weighted_deltas.reshape(_NUM_GATES, -1),
    )
    corrections = weighted_corrections / (cell_curvature + _PRIOR_CURVATURE)
    return (_PRIOR_WEIGHT + step).astype(np.float32), corrections.astype(np.float32)
