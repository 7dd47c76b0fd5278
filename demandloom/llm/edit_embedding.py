"""Text fingerprints whose Hamming distance approximates edit distance (the CGK embedding).

A random walk scans a text from left to right. At each time step it emits the current character, and
a random bit that depends only on the time step and that character decides whether it advances. All
texts share the same bits, so walks misaligned by an insertion eventually resynchronize and then
stay aligned (Chakraborty, Goldenberg and Koucký, 2016).

A fingerprint samples the output of ``NUM_WALKS`` independent walks at fixed time steps. These are
geometrically spaced, so a few hundred samples cover a text of any length. Each sample is a six-bit
hash of the current character and the two before it, since single characters often match by chance.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from demandloom.llm import batches
from demandloom.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    splitmix64,
)

NUM_WALKS = 8
BANDS_PER_WALK = 8
SAMPLES_PER_BAND = 6

# Sample k belongs to walk k % NUM_WALKS and is weighted by the time until the next sample.
_SAMPLE_SPACING = 12
_EXACT_SAMPLE_STEPS = _SAMPLE_SPACING * np.expm1(
    np.arange(2048) / (_SAMPLE_SPACING * NUM_WALKS)
)
_SAMPLE_STEPS = _EXACT_SAMPLE_STEPS.astype(np.int64)
_SAMPLE_WEIGHTS = np.diff(_EXACT_SAMPLE_STEPS)

_NUM_RANDOM_BITS = 1 << 16
_CELLS_PER_BLOCK = 1 << 17
_CLASSES_PER_OCTAVE = 4
_FINGERPRINT_ALPHABET = np.frombuffer(
    f".{string.ascii_letters}{string.digits}-_".encode(), np.uint8
)


def fingerprints(texts: pa.Array, seed: int) -> pa.Array:
    """Encode texts with one character per sample and a final dot. Finished walks also emit dots."""
    symbols = [
        splitmix64(batches.to_code_points(chunk)[0]).astype(np.uint16)
        for (chunk,) in batches.slices(batches.MEGABYTE, texts)
    ]
    lengths = pc.utf8_length(texts).to_numpy()
    samples = _sample_random_walks(
        np.concatenate(symbols), lengths_to_offsets(lengths), seed
    )
    active = np.logical_or.accumulate(samples[:, ::-1] > 0, axis=1)
    sizes = active.sum(axis=1) + 1
    chars = _FINGERPRINT_ALPHABET[samples[np.arange(samples.shape[1]) < sizes[:, None]]]
    return batches.to_binary_array(chars, lengths_to_offsets(sizes)).cast(pa.string())


def estimate_similarity(
    left_fingerprints: pa.Array, right_fingerprints: pa.Array
) -> np.ndarray:
    """Estimate the fraction of time steps at which the walks of each fingerprint pair match."""
    (left, left_offsets), (right, right_offsets) = batches.to_utf8_buffers(
        left_fingerprints
    ), batches.to_utf8_buffers(right_fingerprints)
    left_sizes = np.diff(left_offsets)
    right_sizes = np.diff(right_offsets)
    sizes = np.maximum(left_sizes, right_sizes)
    sample_idx = concat_ranges(0, sizes)
    offsets = lengths_to_offsets(sizes)
    pair_idx = batches.offsets_to_row_indices(offsets)
    left = left[
        left_offsets[pair_idx] + np.minimum(sample_idx, left_sizes[pair_idx] - 1)
    ]
    right = right[
        right_offsets[pair_idx] + np.minimum(sample_idx, right_sizes[pair_idx] - 1)
    ]
    weights = _SAMPLE_WEIGHTS[sample_idx] * (
        (left != _FINGERPRINT_ALPHABET[0]) | (right != _FINGERPRINT_ALPHABET[0])
    )
    matched = row_sums(weights * (left == right), offsets, float)
    total = row_sums(weights, offsets, float)
    return np.divide(matched, total, out=np.ones(len(total)), where=total > 0)


def length_class(lengths: np.ndarray) -> np.ndarray:
    """Bucket lengths on a log scale. Texts in one class sample bands at the same time steps."""
    return np.floor(_CLASSES_PER_OCTAVE * np.log2(lengths + 1.0)).astype(np.int64)


def compute_band_keys(
    text_fingerprints: pa.Array, length_classes: np.ndarray
) -> np.ndarray:
    """Return one row of LSH band keys per fingerprint.

    Each key hashes a few samples from one walk, spread across the text. Texts with a small edit
    distance are likely to share at least one key (Zhang and Zhang, 2017).
    """
    chars, offsets = batches.to_utf8_buffers(text_fingerprints)
    starts = offsets[:-1, None]
    last_idx = np.diff(offsets)[:, None] - 1
    # A walk spends an average of two time steps on each character.
    max_walk_sample = (
        np.searchsorted(
            _SAMPLE_STEPS, 2 * 2.0 ** (length_classes / _CLASSES_PER_OCTAVE)
        )[:, None]
        // NUM_WALKS
    )
    bands = np.arange(NUM_WALKS * BANDS_PER_WALK)
    keys = splitmix64(length_classes[:, None] * len(bands) + bands)
    for stratum in range(SAMPLES_PER_BAND):
        jitter = (splitmix64(bands * SAMPLES_PER_BAND + stratum) % 3).astype(np.int64)
        sample_idx = (
            np.maximum(max_walk_sample - 3 * stratum - jitter, 0) * NUM_WALKS
            + bands % NUM_WALKS
        )
        keys = splitmix64(keys ^ chars[starts + np.minimum(sample_idx, last_idx)])
    return keys.view(np.int64)


def build_dwell_time_table(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the dwell times and per-walk multipliers shared by all texts.

    A dwell time is the number of time steps until the next 1 in a circular buffer of random bits.
    The bit for a symbol at a given time step is at index ``time_step + symbol * multiplier``.
    """
    random_values = splitmix64(
        splitmix64(np.array([seed]))
        + np.arange(_NUM_RANDOM_BITS + NUM_WALKS, dtype=np.uint64)
    )
    set_bits = np.flatnonzero(random_values[:_NUM_RANDOM_BITS] & 1)
    set_bits = np.append(set_bits, set_bits[0] + _NUM_RANDOM_BITS)
    positions = np.arange(_NUM_RANDOM_BITS)
    dwell_times = set_bits[np.searchsorted(set_bits, positions)] - positions + 1
    return (
        dwell_times.astype(np.uint16),
        random_values[_NUM_RANDOM_BITS:].astype(np.uint16) | 1,
    )


def _sample_random_walks(
    symbols: np.ndarray, offsets: np.ndarray, seed: int
) -> np.ndarray:
    """Return each text's walk outputs at the sampled time steps: 1 to 64, or 0 once a walk ends.

    Steps are vectorized across all walks and texts, and processed in blocks that fit the CPU cache.
    """
    dwell_times, multipliers = build_dwell_time_table(seed)
    lengths = np.diff(offsets)
    max_length = int(lengths.max(initial=0))
    max_samples = (
        np.searchsorted(_SAMPLE_STEPS, max_length * int(dwell_times.max())) + 1
    )
    samples = np.zeros((len(lengths), max_samples), np.uint8)
    walk_times = np.zeros((NUM_WALKS, len(lengths)), np.int64)
    block_start = 0
    while block_start < max_length:
        active = np.flatnonzero(lengths > block_start)
        block_size = min(
            max(_CELLS_PER_BLOCK // len(active), 16), 1024, max_length - block_start
        )
        block = symbols.take(
            offsets[active] + block_start + np.arange(block_size)[:, None], mode="clip"
        )
        table_offsets = block[:, None] * multipliers[:, None] + walk_times[
            :, active
        ].astype(np.uint16)
        elapsed = np.zeros((block_size + 1, NUM_WALKS, len(active)), np.uint16)
        for table_offset, before, after in zip(table_offsets, elapsed, elapsed[1:]):
            np.add(before, dwell_times.take(table_offset + before), out=after)

        for walk in range(NUM_WALKS):
            sample_times = _SAMPLE_STEPS[walk::NUM_WALKS]
            start_times = walk_times[walk, active]
            first_sample = np.searchsorted(sample_times, start_times)
            n_samples = (
                np.searchsorted(sample_times, start_times + elapsed[-1, walk])
                - first_sample
            )
            active_idx = np.repeat(np.arange(len(active)), n_samples)
            walk_sample_idx = concat_ranges(first_sample, n_samples)
            block_pos = (
                elapsed[1:, walk, active_idx]
                <= sample_times[walk_sample_idx] - start_times[active_idx]
            ).sum(axis=0)
            in_bounds = block_start + block_pos < lengths[active[active_idx]]
            rows = active[active_idx[in_bounds]]
            positions = block_start + block_pos[in_bounds]
            hash_input = sample_idx = walk_sample_idx[in_bounds] * NUM_WALKS + walk
            for lag in range(3):
                hash_input = (
                    hash_input << 16
                    | symbols[offsets[rows] + np.maximum(positions - lag, 0)]
                )
            samples[rows, sample_idx] = splitmix64(hash_input) % 64 + 1
        walk_times[:, active] += elapsed[-1]
        block_start += block_size
    return samples
