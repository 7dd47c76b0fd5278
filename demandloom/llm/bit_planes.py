"""Bit-sliced Hamming distance search over 64-bit fingerprints within a single task.

Fingerprints are transposed into bit planes: plane b of a block is one machine word holding bit b of
64 fingerprints. Each bitwise operation therefore updates 64 distances in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from demandloom.llm.batches import union_components, concat_ranges

LANES = 64
_ALL_LANES_MASK = np.uint64(2**64 - 1)
_COMPARISON_BATCH_SIZE = 1 << 15


def find_component_roots(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> np.ndarray:
    """Return the lowest index in each fingerprint's component, connecting pairs within ``radius``.

    Buckets are contiguous, and ``bucket_ends`` holds the exclusive end of each fingerprint's bucket.
    Matching pairs are merged incrementally to avoid holding them all in memory.
    """
    roots = np.arange(len(fingerprints))
    for src, dst in iter_pairs_within_radius(fingerprints, bucket_ends, radius):
        union_components(roots, src, dst)
    return roots


def iter_pairs_within_radius(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of same-bucket index pairs ``i < j`` within Hamming distance ``radius``."""
    planes = _to_bit_planes(fingerprints)
    probe_indices = np.flatnonzero(np.arange(1, len(fingerprints) + 1) < bucket_ends)
    first_block = (probe_indices + 1) // LANES
    n_blocks = (bucket_ends[probe_indices] - 1) // LANES - first_block + 1
    all_probes = np.repeat(probe_indices, n_blocks)
    all_blocks = concat_ranges(first_block, n_blocks)
    for start in range(0, len(all_probes), _COMPARISON_BATCH_SIZE):
        batch_slice = slice(start, start + _COMPARISON_BATCH_SIZE)
        probes = all_probes[batch_slice]
        blocks = all_blocks[batch_slice]
        block_starts = blocks * LANES
        excluded_mask = ~_lane_mask_from(probes + 1 - block_starts) | _lane_mask_from(
            bucket_ends[probes] - block_starts
        )
        match_indices, lane_masks = _within_radius(
            planes, blocks, fingerprints[probes], excluded_mask, radius
        )
        rows, lanes = np.nonzero(unpack_bits(lane_masks))
        yield probes[match_indices[rows]], block_starts[match_indices[rows]] + lanes


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def _within_radius(
    planes: np.ndarray,
    blocks: np.ndarray,
    probes: np.ndarray,
    excluded_mask: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block. Return the matching comparison indices and lane masks.

    The bit-sliced counters are initialized to overflow as soon as the distance exceeds ``radius``.
    """
    n_counter_bits = max(radius.bit_length(), 1)
    initial_count = 2**n_counter_bits - 1 - radius
    counters = np.zeros((n_counter_bits, len(blocks)), np.uint64)
    counters[[i for i in range(n_counter_bits) if initial_count >> i & 1]] = (
        _ALL_LANES_MASK
    )
    active_indices = np.arange(len(blocks))
    for bit in range(0, 64, 2):
        diff_low, diff_high = (
            planes[b, blocks] ^ (probes >> b & 1) * _ALL_LANES_MASK
            for b in (bit, bit + 1)
        )
        # A carry-save adder adds two planes with a single carry propagation.
        partial_sum = diff_low ^ diff_high
        carry = diff_low & diff_high | counters[0] & partial_sum
        counters[0] ^= partial_sum
        for i in range(1, n_counter_bits):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        excluded_mask = excluded_mask | carry
        if not (is_active := excluded_mask != _ALL_LANES_MASK).all():
            active_indices, blocks, probes = (
                active_indices[is_active],
                blocks[is_active],
                probes[is_active],
            )
            excluded_mask = excluded_mask[is_active]
            counters = counters[:, is_active]
    return active_indices, ~excluded_mask


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, indexed by bit and block."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    packed = np.packbits(unpack_bits(padded).T, axis=1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")


def _lane_mask_from(start: np.ndarray) -> np.ndarray:
    """Return a bitmask of the lanes at or after ``start``, which may be outside the block."""
    return np.where(
        start < LANES,
        _ALL_LANES_MASK << np.clip(start, 0, LANES - 1).astype(np.uint64),
        0,
    )
