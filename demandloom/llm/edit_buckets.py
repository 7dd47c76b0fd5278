"""LSH buckets, split using a guaranteed edit distance lower bound before any text is shuffled.

Texts with common boilerplate can share bands without being similar. An edit removes at most one
symbol and adds at most one, so lengths and symbol counts rule out most of these false positives.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from demandloom.llm import batches

MaxEditsFn = Callable[[np.ndarray], np.ndarray]

_SYMBOL_BITS = 6
_NUM_SYMBOLS = 1 << _SYMBOL_BITS
# Each shard holds about _TEXTS_PER_SHARD texts' worth of bands, which bounds task memory.
_TEXTS_PER_SHARD, _LEAST_SHARDS = 24_000, 6
_PAIR_BATCH_SIZE = 1 << 13
# Each random walk is sequential, so use large slices to vectorize across many texts.
SLICE_BYTES = 20 * batches.MEGABYTE


def assign_lsh_buckets(
    texts: DataFrame,
    n_texts: int,
    bands_fn: Callable[[pa.Array], pa.Array],
    max_edits_fn: MaxEditsFn,
) -> DataFrame:
    """Assign each ``digest`` to buckets based on its ``text``.

    Each output row has the bucket ID ``band``, its size ``n`` and its smallest digest ``first``.
    Texts that share a band and are within the edit limit always share a bucket; texts with no
    common band never do. Singleton buckets are dropped and identical buckets are deduplicated.
    """
    n_shards = max(math.ceil(n_texts / _TEXTS_PER_SHARD), _LEAST_SHARDS)

    def shard_bands(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for digests, chunk in batches.slices(
                SLICE_BYTES, batch["digest"], batch["text"]
            ):
                yield from _explode_by_shard(digests, chunk, bands_fn(chunk), n_shards)

    def split_buckets(shard: pa.Table) -> pa.Table:
        return _build_bucket_members(shard, max_edits_fn)

    shard_schema = (
        "shard int, digest binary, length int, symbols binary, bands array<long>"
    )
    sharded = texts.mapInArrow(shard_bands, shard_schema).repartitionById(
        n_shards, "shard"
    )
    member_schema = "digest binary, band long, n long, first binary"
    return (
        sharded.groupBy("shard").applyInArrow(split_buckets, member_schema).distinct()
    )


def _explode_by_shard(
    digests: pa.Array, texts: pa.Array, bands: pa.Array, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per text for each shard that contains at least one of its bands."""
    keys = bands.flatten().to_numpy()
    rows = batches.offsets_to_row_indices(bands.offsets.to_numpy())
    lengths = pc.utf8_length(texts).cast(pa.int32())
    symbol_counts = pa.array(
        [_symbol_counts(texts[row : row + 1]) for row in range(len(texts))]
    )
    order = np.argsort(keys % n_shards, kind="stable")
    for shard_entries in np.split(
        order, np.flatnonzero(np.diff(keys[order] % n_shards)) + 1
    ):
        shard_rows, counts = np.unique(rows[shard_entries], return_counts=True)
        yield pa.record_batch(
            {
                "shard": np.full(
                    len(shard_rows), keys[shard_entries[0]] % n_shards, np.int32
                ),
                "digest": digests.take(shard_rows),
                "length": lengths.take(shard_rows),
                "symbols": symbol_counts.take(shard_rows),
                "bands": pa.ListArray.from_arrays(
                    batches.lengths_to_offsets(counts), keys[shard_entries]
                ),
            }
        )


def _symbol_counts(text: pa.Array) -> bytes:
    """Serialize hashed symbol counts, low bytes first. Clipping a count only loosens the bound."""
    hashed = (
        batches.to_code_points(text)[0] * np.uint32(0x9E3779B1) >> 32 - _SYMBOL_BITS
    )
    counts = np.bincount(hashed, minlength=_NUM_SYMBOLS).clip(
        max=np.iinfo(np.int16).max
    )
    return np.append(counts & 255, counts >> 8).astype(np.uint8).tobytes()


def _build_bucket_members(shard: pa.Table, max_edits_fn: MaxEditsFn) -> pa.Table:
    digest_codes, _ = batches.factorize(shard["digest"].combine_chunks())
    distinct_rows = np.unique(digest_codes, return_index=True)[1]
    shard = shard.take(
        distinct_rows[np.argsort(shard["length"].to_numpy()[distinct_rows])]
    )
    digests = shard["digest"].combine_chunks()
    bands = shard["bands"].combine_chunks()
    byte_planes = batches.to_utf8_buffers(shard["symbols"].combine_chunks())[0].reshape(
        -1, 2, _NUM_SYMBOLS
    )
    symbol_counts = byte_planes[:, 0] | byte_planes[:, 1].astype(np.int16) << 8

    buckets, rows = _find_shared_bands(bands)
    components = _pieces(
        buckets, rows, shard["length"].to_numpy(), symbol_counts, max_edits_fn
    )
    non_singleton = np.bincount(components)[components] > 1
    components = components[non_singleton]
    rows = rows[non_singleton]
    order = np.lexsort((pc.rank(digests).to_numpy()[rows], components))
    rows = rows[order]
    sizes = np.unique(components, return_counts=True)[1]
    offsets = batches.lengths_to_offsets(sizes)
    # Derive the bucket ID from its members, since near-duplicates collide in dozens of bands.
    digest_prefixes = (
        batches.to_utf8_buffers(digests)[0]
        .reshape(len(digests), -1)[:, :8]
        .copy()
        .view(np.int64)
        .ravel()
    )
    bucket_ids, first_indices = np.unique(
        batches.row_sums(digest_prefixes[rows], offsets), return_index=True
    )
    starts = offsets[first_indices]
    sizes = sizes[first_indices]
    return pa.table(
        {
            "digest": digests.take(rows[batches.concat_ranges(starts, sizes)]),
            "band": np.repeat(bucket_ids, sizes),
            "n": np.repeat(sizes, sizes),
            "first": digests.take(np.repeat(rows[starts], sizes)),
        }
    )


def _find_shared_bands(bands: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return bucket IDs and row indices for bands shared by several rows, sorted by both."""
    keys = bands.flatten().to_numpy()
    order = np.argsort(keys, kind="stable")
    is_repeat = np.append(False, np.diff(keys[order]) == 0)
    is_shared = is_repeat | np.roll(is_repeat, -1)
    rows = np.searchsorted(bands.offsets.to_numpy(), order[is_shared], "right") - 1
    return np.cumsum(~is_repeat[is_shared]), rows


def _pieces(
    buckets: np.ndarray,
    rows: np.ndarray,
    lengths: np.ndarray,
    symbol_counts: np.ndarray,
    max_edits_fn: MaxEditsFn,
) -> np.ndarray:
    """Label the connected components formed by possible matches within each bucket.

    Each bucket is sorted by text length. Adjacent entries that may match form runs, and an entry
    skips the rest of a run once merged with it, so near-duplicates are processed in linear time.
    """
    max_edits = max_edits_fn(lengths)
    first_too_long = np.searchsorted(lengths, lengths + max_edits, "right")
    bucket_offsets = buckets * len(lengths)
    window_ends = np.searchsorted(
        bucket_offsets + rows, bucket_offsets + first_too_long[rows]
    )

    def may_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_candidate = np.zeros(len(left), bool)
        for start in range(0, len(left), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            shorter = rows[left[batch]]
            longer = rows[right[batch]]
            n_added = np.maximum(symbol_counts[longer] - symbol_counts[shorter], 0).sum(
                axis=1, dtype=np.int32
            )
            is_candidate[batch] = n_added <= max_edits[shorter]
        return is_candidate

    entries = np.arange(len(rows))
    is_run_start = np.ones(len(rows), bool)
    left = entries[entries + 1 < window_ends]
    is_run_start[left[may_match(left, left + 1)] + 1] = False
    run_ids = np.cumsum(is_run_start) - 1
    run_ends = np.append(entries[is_run_start][1:], len(rows))
    roots, right = np.arange(len(run_ends)), run_ends[run_ids[left]]
    while (active := right < window_ends[left]).any():
        left, right = left[active], right[active]
        connected = roots[run_ids[left]] == roots[run_ids[right]]
        connected[~connected] = may_match(left[~connected], right[~connected])
        batches.union_components(
            roots, run_ids[left[connected]], run_ids[right[connected]]
        )
        right = np.where(connected, run_ends[run_ids[right]], right + 1)
    return roots[run_ids]
