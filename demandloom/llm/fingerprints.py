"""Edit-distance fingerprints: embed texts, find candidates with LSH banding, verify them exactly.

Null texts are treated as empty throughout, and identical texts have identical fingerprints.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from demandloom.llm import batches
from demandloom.llm.batches import sliced_udf
from demandloom.llm.components import connected_components, with_roots
from demandloom.llm.edit_buckets import SLICE_BYTES, assign_lsh_buckets
from demandloom.llm.edit_distance import PAIR_BATCH_SIZE, EditDistances
from demandloom.llm.edit_embedding import (
    compute_band_keys,
    fingerprints,
    length_class,
    estimate_similarity,
)
from demandloom.llm.gram_bands import compute_ngram_band_keys
from demandloom.llm.rows import (
    KeepColumns,
    column,
    pack_columns,
    text_of,
    unpack_columns,
)
from demandloom.operators.joins import can_broadcast, lookup_join
from demandloom.session import get_shuffle_partitions
from demandloom.sources.storage import materialize

# Longer texts take up multiple slots in a tile, which bounds memory usage per tile.
_CHARS_PER_SLOT = 8192
# Buckets up to this size are verified in full, with many buckets packed into one tile.
_SMALL_BUCKET_THRESHOLD = 24


@dataclass(frozen=True)
class EditSearchConfig:
    """Settings for edit-distance matching.

    Two texts of any length match if their edit distance is at most ``max_share`` of the shorter
    text's length. ``max_edits`` adds an optional absolute limit. Up to the default ``max_share``,
    LSH recall exceeds 90% for pairs whose edits are contiguous or randomly distributed.
    ``tile_size`` is the approximate number of texts on each side of a block of pairwise
    comparisons; it does not affect which texts match.
    """

    max_edits: int | None = None
    max_share: float = 0.1
    seed: int = 42
    tile_size: int = 512

    def allowance(self, lengths):
        """Return the maximum edit distance for a match, given the length of the shorter text."""
        edits = np.floor(self.max_share * lengths).astype(np.int64)
        return edits if self.max_edits is None else np.minimum(self.max_edits, edits)

    def bands(self, texts: pa.Array) -> pa.Array:
        """Return each text's random-walk and n-gram band keys, up to its longest possible match."""
        lengths = pc.utf8_length(texts).to_numpy()
        max_lengths = lengths + self.allowance(lengths)
        min_classes = length_class(lengths)
        n_classes = length_class(max_lengths) - min_classes + 1
        offsets = batches.lengths_to_offsets(n_classes)
        embeddings = fingerprints(texts, self.seed).take(
            batches.offsets_to_row_indices(offsets)
        )
        walk_keys = compute_band_keys(
            embeddings, batches.concat_ranges(min_classes, n_classes)
        )
        band_keys = []
        for row in range(len(texts)):
            code_points = batches.to_code_points(texts[row : row + 1])[0]
            log2_lengths = range(
                (len(code_points) + 1).bit_length() - 1,
                int(max_lengths[row] + 1).bit_length(),
            )
            ngram_keys = [
                compute_ngram_band_keys(code_points, log2_length, self.seed)
                for log2_length in log2_lengths
            ]
            band_keys.append(
                np.concatenate(
                    [*walk_keys[offsets[row] : offsets[row + 1]], *ngram_keys]
                )
            )
        return pa.array(band_keys, pa.list_(pa.int64()))


def fingerprint_documents(
    docs: DataFrame,
    search: EditSearchConfig = EditSearchConfig(),
    *,
    against: Mapping[str, str] | None = None,
    text: str = "text",
    keep: KeepColumns = None,
) -> DataFrame:
    """Add a ``fingerprint`` column and compare each text with other text columns in the same row.

    ``against`` maps a label to a comparison column, such as an earlier revision. Each label adds
    ``<label>_fingerprint``; ``near_<label>``, a similarity from 0 to 1; and ``<label>_edits``, the
    exact edit distance if it is within the match threshold, otherwise null. Every such pair is
    verified.
    """
    against = dict(against or {})

    def embed_and_compare(texts: pa.Array, *other_columns: pa.Array) -> pa.Array:
        codes, unique_texts = batches.factorize(
            pa.concat_arrays([texts, *other_columns])
        )
        embeddings = fingerprints(unique_texts, search.seed)
        text_codes, *codes_by_column = codes.reshape(1 + len(other_columns), len(texts))
        fields = {"fingerprint": embeddings.take(text_codes)}
        for label, other_codes, other_texts in zip(
            against, codes_by_column, other_columns
        ):
            fields[f"{label}_fingerprint"] = embeddings.take(other_codes)
            fields[f"near_{label}"] = estimate_similarity(
                embeddings.take(text_codes), embeddings.take(other_codes)
            )
            pairs = batches.slices(2 * batches.MEGABYTE, texts, other_texts)
            fields[f"{label}_edits"] = pa.concat_arrays(
                [_verify_candidate_pairs(*pair, search) for pair in pairs]
            )
        return batches.to_struct_array(**fields)

    field_types = {"fingerprint": "string"}
    for label in against:
        field_types |= {f"{label}_fingerprint": "string", f"near_{label}": "double"}
        field_types |= {f"{label}_edits": "int"}
    compare_udf = sliced_udf(
        embed_and_compare, ", ".join(map(" ".join, field_types.items())), SLICE_BYTES
    )
    results = pack_columns(
        docs, keep, found=compare_udf(*map(text_of, [text, *against.values()]))
    )
    return unpack_columns(results.select("row", "found.*"), *field_types)


def edit_distance_groups(
    docs: DataFrame,
    search: EditSearchConfig = EditSearchConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
    keep: KeepColumns = None,
) -> DataFrame:
    """Cluster near-duplicate documents by edit distance and add a ``class_id`` column.

    ``class_id`` is the smallest key in the connected component, or null if all its keys are null.

    Every edge is verified, so there are no false positives. LSH finds nearly all pairs within the
    threshold, and bucket sizes are never capped. Exact duplicates are collapsed first, and buckets
    are split where lengths and character counts rule out a match. Members of a large bucket are
    then compared with its first member, which resolves any number of near-duplicates in linear
    time. Members still in different components are compared pairwise in tiles. That step is
    quadratic only in the number of texts that share bands but are too far apart to match.
    """
    digest = unhex(sha2(text_of(text), 256)).substr(1, 16)
    rows = materialize(pack_columns(docs, keep, key=column(key), digest=digest))
    texts = docs.select(digest.alias("digest"), text_of(text).alias("text"))
    members = materialize(
        assign_lsh_buckets(texts, rows.count(), search.bands, search.allowance)
    )

    # Only texts that share a bucket need verification; fetch each of them once.
    candidate_digests = members.select("digest").distinct()
    texts = materialize(
        lookup_join(
            texts, candidate_digests, ["digest"], "semi", count_on=rows
        ).distinct()
    )
    is_large = col("n") > _SMALL_BUCKET_THRESHOLD
    first_member_pairs = members.filter(is_large).select("digest", "first")
    components = connected_components(
        _build_verified_edges(first_member_pairs, texts, search)
    )
    members = _filter_unresolved_buckets(with_roots(members, "digest", components))
    slot_counts = (1 + floor(length("text") / _CHARS_PER_SLOT)).alias("places")
    slot_counts = materialize(texts.select("digest", slot_counts))
    blocks = _cluster_large_buckets(members.filter(is_large), slot_counts)
    blocks = materialize(
        blocks.unionByName(
            _merge_small_buckets(members.filter(~is_large), slot_counts, search)
        )
    )
    components = connected_components(
        components.union(_find_edges_by_tile(blocks, texts, search))
    )

    rows = materialize(with_roots(rows, "digest", components))
    class_ids = rows.groupBy("root").agg(F.min("key").alias("class_id"))
    return unpack_columns(lookup_join(rows, class_ids, ["root"]), "class_id")


def _verify_candidate_pairs(
    left: pa.Array, right: pa.Array, search: EditSearchConfig
) -> pa.Array:
    """Return each pair's edit distance if it matches, else null. Two nulls are not a candidate."""
    texts = EditDistances(pa.concat_arrays([left, right]).fill_null(""))
    indices = np.arange(len(left))
    distances = _compute_match_distances(texts, indices, indices + len(left), search)
    return pa.array(distances, mask=(distances < 0) | np.asarray(left.is_null()))


def _compute_match_distances(
    texts: EditDistances, left: np.ndarray, right: np.ndarray, search: EditSearchConfig
) -> np.ndarray:
    min_lengths = np.minimum(texts.lengths[left], texts.lengths[right])
    return texts.within(left, right, search.allowance(min_lengths))


def _build_verified_edges(
    candidates: DataFrame, texts: DataFrame, search: EditSearchConfig
) -> DataFrame:
    """Return an edge for each ``digest`` and ``first`` pair within the edit-distance threshold.

    Only one text of each pair is shuffled, to the partition that holds the other.
    """

    def edit_distance(left: pa.Array, right: pa.Array) -> pa.Array:
        return _verify_candidate_pairs(left, right, search)

    pairs = materialize(candidates.filter("digest != first").distinct())
    candidate_digests = pairs.select(
        explode(array("digest", "first")).alias("digest")
    ).distinct()
    texts = materialize(lookup_join(texts, candidate_digests, ["digest"], "semi"))
    member_texts = lookup_join(pairs, texts, ["digest"], "inner", hashed=True)
    if can_broadcast(texts):
        member_texts = member_texts.repartition(
            get_shuffle_partitions(texts.sparkSession), "digest"
        )
    member_texts = member_texts.selectExpr(
        "digest as member", "text as member_text", "first as digest"
    )
    first_digests = pairs.selectExpr("first as digest")
    text_pairs = lookup_join(
        member_texts, texts, ["digest"], "inner", count_on=first_digests, hashed=True
    )
    distance = sliced_udf(edit_distance, "int").asNondeterministic()(
        "text", "member_text"
    )
    return (
        text_pairs.select("digest", "member", distance.alias("edits"))
        .dropna()
        .drop("edits")
    )


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that still span multiple components."""
    members = materialize(members)
    bucket_flags = members.groupBy("band").agg(
        (F.min("root") != F.max("root")).alias("mixed")
    )
    return materialize(
        lookup_join(members, bucket_flags.filter("mixed"), ["band"], "semi")
    )


def _merge_small_buckets(
    members: DataFrame, slot_counts: DataFrame, search: EditSearchConfig
) -> DataFrame:
    """Hash-partition small buckets by their first member into blocks of about half a tile."""
    block_id = pmod(xxhash64("first"), lit(2 * members.count() // search.tile_size + 1))
    by_text = members.groupBy(block_id.alias("crowd"), "digest", "root")
    return by_text.agg(collect_list("band").alias("bands")).join(slot_counts, "digest")


def _cluster_large_buckets(members: DataFrame, slot_counts: DataFrame) -> DataFrame:
    """Return large-bucket texts with block ID (``crowd``), ``bands`` and slot count (``places``).

    Near-duplicates share dozens of buckets, so overlapping buckets are merged into one block in
    which each pair is compared once. Buckets stay separate if merging would need more comparisons.
    """
    regions = connected_components(members.select("digest", "first")).toDF(
        "digest", "region"
    )

    by_text = members.groupBy("digest", "root")
    by_text = by_text.agg(
        collect_list("band").alias("bands"), F.sum("n").alias("meetings")
    )
    region_members = by_text.join(slot_counts, "digest").join(regions, "digest", "left")
    region_members = materialize(
        region_members.withColumn("region", coalesce("region", "digest"))
    )

    density = region_members.groupBy("region").agg(
        (count("*") <= avg("meetings")).alias("dense")
    )
    singleton_bands = transform("bands", lambda band: array(band))
    block_bands = explode(when(col("dense"), array("bands")).otherwise(singleton_bands))
    block_id = when(col("dense"), xxhash64("region")).otherwise(col("bands")[0])
    block_members = lookup_join(region_members, density, ["region"]).withColumn(
        "bands", block_bands
    )
    return block_members.select(
        block_id.alias("crowd"), "digest", "root", "bands", "places"
    )


def _find_edges_by_tile(
    blocks: DataFrame, texts: DataFrame, search: EditSearchConfig
) -> DataFrame:
    """Return edges that give each block the same connectivity as verifying all its candidates.

    Each block is partitioned into tiles, starting with the texts outside its largest component.
    Those tiles are compared with every tile, while the largest component is never compared with
    itself. Text pairs are never materialized as rows.
    """

    def count_tiles(n_slots: Column) -> Column:
        return ceil(n_slots / search.tile_size)

    def link_tiles(tile_pair: pa.Table) -> pa.Table:
        return _match_tile_pair(tile_pair, search)

    component_sizes = blocks.groupBy("crowd", "root").agg(
        F.sum("places").alias("places")
    )
    layout = component_sizes.groupBy("crowd").agg(
        F.max(struct("places", "root"))["root"].alias("largest"),
        count_tiles(F.sum("places") - F.max("places")).alias("outer"),
        count_tiles(F.max("places")).alias("inner"),
    )
    n_outer = col("outer")
    n_inner = col("inner")
    digest_hash = xxhash64("digest")
    is_outside = col("root") != col("largest")
    tiled = lookup_join(blocks, layout, ["crowd"]).select(
        *blocks.columns,
        when(is_outside, pmod(digest_hash, n_outer))
        .otherwise(n_outer + pmod(digest_hash, n_inner))
        .alias("tile"),
        when(is_outside, n_outer + n_inner).otherwise(n_outer).alias("n_met"),
    )
    tile_texts = lookup_join(
        tiled, texts, ["digest"], "inner", count_on=blocks, hashed=True
    )
    tile_texts = tile_texts.withColumn(
        "met", explode(sequence(lit(0), col("n_met") - 1))
    )
    tile_texts = tile_texts.withColumns(
        {"low": least("tile", "met"), "high": greatest("tile", "met")}
    )
    tile_pair_keys = ["crowd", "low", "high"]
    partitioned = tile_texts.repartition(
        get_shuffle_partitions(texts.sparkSession), *tile_pair_keys
    )
    return partitioned.groupBy(*tile_pair_keys).applyInArrow(
        link_tiles, "a binary, b binary"
    )


def _match_tile_pair(tile_pair: pa.Table, search: EditSearchConfig) -> pa.Table:
    """Return edges between the components in two tiles, skipping pairs already connected."""
    component_ids, roots = batches.factorize(tile_pair["root"].combine_chunks())
    texts = EditDistances(tile_pair["text"].combine_chunks())
    parents = np.arange(len(roots))
    candidates = _find_pairs_sharing_band(tile_pair)
    batch_size = min(len(tile_pair), PAIR_BATCH_SIZE)
    for start in range(0, len(candidates), batch_size):
        left, right = candidates[start : start + batch_size].T
        is_disconnected = parents[component_ids[left]] != parents[component_ids[right]]
        left = left[is_disconnected]
        right = right[is_disconnected]
        min_lengths = np.minimum(texts.lengths[left], texts.lengths[right])
        can_match = texts.at_least(left, right) <= search.allowance(min_lengths)
        left, right = left[can_match], right[can_match]
        is_match = _compute_match_distances(texts, left, right, search) >= 0
        batches.union_components(
            parents, component_ids[left[is_match]], component_ids[right[is_match]]
        )
    merged_ids = np.flatnonzero(parents != np.arange(len(roots)))
    return pa.table({"a": roots.take(merged_ids), "b": roots.take(parents[merged_ids])})


def _find_pairs_sharing_band(tile_pair: pa.Table) -> np.ndarray:
    """Return pairs of row indices, one from each tile, whose texts share a band key.

    Each text's first candidate is ordered ahead of all remaining pairs, so near-duplicates merge
    early and their other pairs can be skipped.
    """
    bands = tile_pair["bands"].combine_chunks()
    band_keys = bands.flatten().to_numpy()
    row_indices = batches.offsets_to_row_indices(bands.offsets.to_numpy())
    order = np.argsort(band_keys)
    is_candidate = np.zeros((len(tile_pair), len(tile_pair)), bool)
    for bucket in np.split(
        row_indices[order], np.flatnonzero(np.diff(band_keys[order])) + 1
    ):
        is_candidate[bucket[:, None], bucket] = True
    is_candidate &= tile_pair["tile"].to_numpy()[:, None] == tile_pair["met"].to_numpy()
    is_candidate = np.triu(is_candidate, 1)
    return np.argwhere(is_candidate)[
        np.argsort(is_candidate.cumsum(axis=0)[is_candidate], kind="stable")
    ]
