"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Fingerprints are deduplicated first, so any number of exact copies costs one row in the search. They
are then bucketed so that every pair within the Hamming radius shares a bucket, and compared using
bit slicing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    explode,
    lit,
    lower,
    lpad,
    map_from_arrays,
    struct,
)

from demandloom.llm import batches
from demandloom.llm.bit_planes import find_component_roots
from demandloom.llm.components import connected_components, with_roots
from demandloom.llm.rows import (
    KeepColumns,
    column,
    identity,
    pack_columns,
    repeat_rows,
    text_of,
    unpack_columns,
)
from demandloom.operators.joins import lookup_join
from demandloom.sources.storage import materialize

_SHINGLE_SEED = 42


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for SimHash near-duplicate detection.

    Two texts match if the fingerprints of their word shingles differ in at most ``radius`` bits.
    Buckets with more than ``max_bucket`` fingerprints are split further without losing any matches.
    """

    shingle_words: int = 3
    radius: int = 2
    max_bucket: int = 1 << 14


def near_duplicate_groups(
    docs: DataFrame,
    settings: SimHashConfig = SimHashConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
    keep: KeepColumns = None,
) -> DataFrame:
    """Add each document's hexadecimal ``fingerprint`` and its ``component_id``.

    The component ID is the smallest key in the connected component, or null if all its keys are
    null. Rows are matched on text only, regardless of duplicate keys. Null texts and texts with no
    words get a fingerprint of zero, which is matched like any other.
    """
    fingerprint = simhash(text_of(text), settings.shingle_words)
    hashed_df = materialize(
        pack_columns(docs, keep, rank=column(key), fingerprint=fingerprint)
    )
    clustered_df = _cluster_fingerprints(hashed_df, settings)
    component_ids_df = clustered_df.groupBy("root").agg(
        F.min("rank").alias("component_id")
    )
    labels_df = lookup_join(clustered_df, component_ids_df, ["root"]).select(
        "fingerprint", "component_id"
    )
    return unpack_columns(
        lookup_join(hashed_df, labels_df, ["fingerprint"]),
        fingerprint=lower(lpad(F.hex("fingerprint"), 16, "0")),
        component_id=col("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashConfig = SimHashConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group, with its columns unchanged.

    The row with the smallest key is kept (nulls last), with ties broken by row hash.
    ``docs`` is read twice and should be a stored table.
    """
    is_null_key = column(key).isNull().alias("keyless")
    rank = struct(
        is_null_key, column(key).alias("key"), identity(docs).alias("identity")
    )
    fingerprint = simhash(text_of(text), settings.shingle_words)
    hashed_df = docs.select(rank.alias("rank"), fingerprint.alias("fingerprint"))
    canonical_df = (
        _cluster_fingerprints(hashed_df, settings)
        .groupBy("root")
        .agg(F.min("rank").alias("first"))
    )
    return repeat_rows(
        docs, canonical_df.select("first.identity", lit(1).alias("copies"))
    )


def simhash(text: Column, shingle_words: int) -> Column:
    """Compute the SimHash of non-null text as the strict bitwise majority of XXH64 shingle hashes.

    ASCII letters are lowercased and every occurrence of a shingle counts. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            _bitwise_majority(*_hash_shingles(texts, shingle_words)).view(np.int64)
        )

    return batches.sliced_udf(compute_fingerprints, "long")(text)


def find_hamming_edges(
    fingerprints_df: DataFrame, settings: SimHashConfig
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values.

    The edges yield the same connected components as all pairs within the Hamming radius would.
    """
    bucketed_df = _assign_buckets(fingerprints_df.select("fingerprint"), settings)
    sorted_df = bucketed_df.repartition("free", "fixed").sortWithinPartitions(
        "free", "fixed"
    )
    return sorted_df.mapInArrow(
        partial(_find_bucket_edges, radius=settings.radius), "a long, b long"
    )


def _cluster_fingerprints(hashed_df: DataFrame, settings: SimHashConfig) -> DataFrame:
    """Return each distinct fingerprint with its minimum ``rank`` and its component's ``root``."""
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min("rank").alias("rank"))
    )
    components_df = connected_components(find_hamming_edges(distinct_df, settings))
    return materialize(with_roots(distinct_df, "fingerprint", components_df))


def _assign_buckets(fingerprints_df: DataFrame, settings: SimHashConfig) -> DataFrame:
    """Assign fingerprints to buckets whose members differ only in their ``free`` bits.

    If the free bits are split into ``radius + 1`` blocks, any pair within the radius matches on at
    least one whole block. The same holds within a bucket, so oversized buckets are split again.
    This terminates because a bucket with f free bits holds at most 2**f distinct fingerprints.
    """
    pending_df = fingerprints_df.withColumn("free", lit(-1).cast("long"))
    masks, finalized_dfs = {-1}, []
    while True:
        submasks_by_mask = {
            mask: _split_free_bit_mask(mask, settings.radius + 1) for mask in masks
        }
        masks = {mask for submasks in submasks_by_mask.values() for mask in submasks}
        submask_lookup = map_from_arrays(
            lit([*submasks_by_mask]).cast("array<long>"),
            lit([*submasks_by_mask.values()]).cast("array<array<long>>"),
        )
        bucketed_df = pending_df.select(
            "fingerprint", explode(submask_lookup[col("free")]).alias("free")
        )
        fixed_bits = col("fingerprint").bitwiseAND(bitwise_not("free"))
        bucketed_df = bucketed_df.withColumn("fixed", fixed_bits)
        bucket_sizes_df = bucketed_df.groupBy("free", "fixed").count()
        oversized_df = materialize(
            bucket_sizes_df.filter(col("count") > settings.max_bucket).drop("count")
        )
        if oversized_df.count() == 0:
            return reduce(DataFrame.unionByName, finalized_dfs, bucketed_df)
        finalized_dfs.append(
            lookup_join(bucketed_df, oversized_df, ["free", "fixed"], "left_anti")
        )
        pending_df = lookup_join(
            bucketed_df, oversized_df, ["free", "fixed"], "left_semi"
        )
        pending_df = materialize(pending_df.distinct())


def _split_free_bit_mask(free_mask: int, n_blocks: int) -> list[int]:
    """Split the free bits into blocks and return one signed mask per block, with it cleared."""
    bit_values = [
        -(2**63) if bit == 63 else 2**bit for bit in range(64) if free_mask >> bit & 1
    ]
    if len(bit_values) < n_blocks:
        raise ValueError("max_bucket must be at least 2 ** radius")
    return [free_mask - sum(bit_values[block::n_blocks]) for block in range(n_blocks)]


def _find_bucket_edges(sorted_batches: Iterator[pa.RecordBatch], radius: int):
    for fingerprints, bucket_ends in _iter_complete_buckets(sorted_batches):
        roots = fingerprints[
            find_component_roots(fingerprints.view(np.uint64), bucket_ends, radius)
        ]
        is_non_root = roots != fingerprints
        yield pa.record_batch({"a": fingerprints[is_non_root], "b": roots[is_non_root]})


def _iter_complete_buckets(sorted_batches: Iterator[pa.RecordBatch]):
    """Yield fingerprints with their bucket end offsets.

    The last bucket of each batch is buffered because it may continue in the next batch.
    """
    buffered = np.zeros((3, 0), np.int64)
    for batch in sorted_batches:
        batch_columns = [
            batch[name].to_numpy() for name in ("fingerprint", "free", "fixed")
        ]
        entries = np.hstack([buffered, batch_columns])
        boundaries = (
            np.flatnonzero((entries[1:, 1:] != entries[1:, :-1]).any(axis=0)) + 1
        )
        bucket_ends = np.repeat(boundaries, np.diff(boundaries, prepend=0))
        yield entries[0, : len(bucket_ends)], bucket_ends
        buffered = entries[:, len(bucket_ends) :]
    yield buffered[0], np.full(buffered.shape[1], buffered.shape[1])


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = batches.split_words(pc.ascii_lower(texts))
    word_buffer, word_starts = batches.to_utf8_buffers(
        pc.binary_join_element_wise(words, "", " ")
    )
    n_words = np.diff(offsets)
    width = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - width + 1, 0)
    first_word_indices = batches.concat_ranges(offsets[:-1], n_shingles)
    starts = word_starts[first_word_indices]
    stops = word_starts[first_word_indices + np.repeat(width, n_shingles)] - 1
    shingles = map(
        word_buffer.tobytes().__getitem__, map(slice, starts.data, stops.data)
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED))
    return np.fromiter(
        hashes, np.uint64, len(first_word_indices)
    ), batches.lengths_to_offsets(n_shingles)


def _bitwise_majority(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    thresholds = (np.diff(offsets) // 2).astype(np.uint64)
    fingerprints = np.zeros(len(thresholds), np.uint64)
    for bit in range(64):
        set_bit_counts = batches.row_sums(hashes >> bit & 1, offsets, np.uint64)
        fingerprints |= (set_bit_counts > thresholds).astype(np.uint64) << bit
    return fingerprints
