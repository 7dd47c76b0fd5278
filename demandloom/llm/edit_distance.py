"""Exact edit distances up to a limit, vectorized over many pairs of texts within a task.

For each additional edit, every diagonal is extended for as long as the texts match (Ukkonen, 1985),
so long texts with few edits take near-linear time. The diagonals of all pairs advance together.
The cost is quadratic in the number of edits, so pairs with many edits fall back to a bit-parallel
algorithm (Myers, 1999).
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from demandloom.llm import batches

PAIR_BATCH_SIZE = 1 << 10
_COMPARISON_BATCH_SIZE = 1 << 18
_UNREACHED = -(1 << 40)
# Up to this edit limit, the diagonal algorithm beats the bit-parallel one at any text length.
_SMALL_DISTANCE_THRESHOLD = 48
_COLUMN_BATCH_SIZE = 128
_PROFILE_BITS = 11


class EditDistances:
    """Compute Levenshtein distances, in code points, between non-null texts."""

    def __init__(self, texts: pa.Array):
        self._points, self._offsets = batches.to_code_points(texts)
        self.lengths = np.diff(self._offsets)

    def within(
        self, left_rows: np.ndarray, right_rows: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Return the edit distance for each pair of rows, or -1 if it exceeds ``max_edits``."""
        distances = np.full(len(left_rows), -1, np.int32)
        candidates = np.flatnonzero(
            np.abs(self.lengths[left_rows] - self.lengths[right_rows]) <= max_edits
        )
        wavefront_limits = np.minimum(
            max_edits, np.sqrt(self.lengths[left_rows]).astype(np.int64) // 4
        )
        wavefront_limits = np.where(
            max_edits <= _SMALL_DISTANCE_THRESHOLD, max_edits, wavefront_limits
        )
        for start in range(0, len(candidates), PAIR_BATCH_SIZE):
            pairs = candidates[start : start + PAIR_BATCH_SIZE]
            edits = 0
            wavefront = np.zeros((len(pairs), 1), np.int64)
            while len(pairs):
                finished = self._slide(
                    wavefront,
                    left_rows[pairs],
                    right_rows[pairs],
                    max_edits[pairs] - edits,
                )
                distances[pairs[finished]] = edits
                active = ~finished & (wavefront_limits[pairs] > edits)
                edits = edits + 1
                pairs = pairs[active]
                wavefront = _advance_wavefront(wavefront[active])
        for pair in candidates[
            (distances[candidates] < 0) & (wavefront_limits < max_edits)[candidates]
        ]:
            left = self._text(left_rows[pair])
            right = self._text(right_rows[pair])
            distances[pair] = _bit_parallel_distance(left, right, int(max_edits[pair]))
        return distances

    def at_least(self, left_rows: np.ndarray, right_rows: np.ndarray) -> np.ndarray:
        """Return distance lower bounds. One edit removes at most three trigrams and adds three."""
        return (
            np.abs(self._profiles[left_rows] - self._profiles[right_rows]).sum(axis=1)
            // 6
        )

    @cached_property
    def _profiles(self) -> np.ndarray:
        """Hashed trigram counts, with one row per text."""
        profiles = np.zeros((len(self.lengths), 1 << _PROFILE_BITS), np.int32)
        for row, profile in enumerate(profiles):
            points = self._text(row)
            hashed = (points[:-2] * 961 + points[1:-1] * 31 + points[2:]) * np.uint32(
                0x9E3779B1
            )
            profile[:] = np.bincount(
                hashed >> 32 - _PROFILE_BITS, minlength=len(profile)
            )
        return profiles

    def _text(self, row: int) -> np.ndarray:
        return self._points[self._offsets[row] : self._offsets[row + 1]]

    def _slide(
        self,
        wavefront: np.ndarray,
        left_rows: np.ndarray,
        right_rows: np.ndarray,
        remaining_edits: np.ndarray,
    ) -> np.ndarray:
        """Extend the feasible diagonals in place and return a mask of fully aligned pairs.

        ``wavefront`` holds offsets into the left text, with a row per pair and column per diagonal.
        """
        diagonals = np.arange(wavefront.shape[1]) - wavefront.shape[1] // 2
        left_length = self.lengths[left_rows, None]
        right_length = self.lengths[right_rows, None]
        diagonal_gap = np.abs(right_length - left_length - diagonals)
        ends = np.minimum(left_length, right_length - diagonals)
        np.minimum(wavefront, ends, out=wavefront)
        feasible = (diagonal_gap <= remaining_edits[:, None]) & (
            wavefront >= np.maximum(-diagonals, 0)
        )
        positions = wavefront[feasible]
        left_starts = (
            np.repeat(self._offsets[left_rows], feasible.sum(axis=1)) + positions
        )
        right_starts = (self._offsets[right_rows, None] + diagonals)[
            feasible
        ] + positions
        wavefront[:] = _UNREACHED
        wavefront[feasible] = positions + self._agreement(
            left_starts, right_starts, ends[feasible] - positions
        )
        return ((diagonal_gap == 0) & (wavefront == left_length)).any(axis=1)

    def _agreement(
        self, left_starts: np.ndarray, right_starts: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the common prefix length at each pair of offsets, capped at ``max_lengths``."""
        match_lengths = np.zeros(len(max_lengths), np.int64)
        active = np.flatnonzero(max_lengths > 0)
        stride = 1
        active = active[
            self._points[left_starts[active]] == self._points[right_starts[active]]
        ]
        while len(active):
            stride = min(4 * stride, _COMPARISON_BATCH_SIZE // len(active) + 1)
            steps = match_lengths[active, None] + np.arange(stride)
            left = self._points.take(left_starts[active, None] + steps, mode="clip")
            right = self._points.take(right_starts[active, None] + steps, mode="clip")
            matches = (left == right) & (steps < max_lengths[active, None])
            all_match = matches.all(axis=1)
            match_lengths[active] += np.where(all_match, stride, matches.argmin(axis=1))
            active = active[all_match]
        return match_lengths


def _advance_wavefront(wavefront: np.ndarray) -> np.ndarray:
    """Advance by one substitution, deletion or insertion, adding a diagonal on each side."""
    padded = np.pad(wavefront, ((0, 0), (2, 2)), constant_values=_UNREACHED)
    return np.maximum(np.maximum(padded[:, 1:-1], padded[:, 2:]) + 1, padded[:, :-2])


def _bit_parallel_distance(left: np.ndarray, right: np.ndarray, max_edits: int) -> int:
    """Return the edit distance between two texts, or -1 if it exceeds ``max_edits``.

    The text lengths must differ by at most ``max_edits``. Each DP column is stored as ``top_score``
    at row ``top``, plus bit vectors of the +1 and -1 vertical deltas below it. Only the band of
    rows reachable within the limit is kept. Scores never decrease along a diagonal, so the search
    exits early once the diagonal ending at the last cell exceeds the limit.
    """
    right, left = sorted((left, right), key=len)
    for _ in range(2):
        prefix_length = np.append(left[: len(right)] == right, False).argmin()
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    distance = length_diff = len(left) - len(right)
    band_margin = (max_edits - length_diff) // 2
    top = bottom = top_score = vertical_pos = vertical_neg = 0

    def get_score(row: int) -> int:
        prefix_mask = (1 << row - top) - 1
        return (
            top_score
            + (vertical_pos & prefix_mask).bit_count()
            - (vertical_neg & prefix_mask).bit_count()
        )

    for start in range(0, len(right), _COLUMN_BATCH_SIZE):
        columns = right[start : start + _COLUMN_BATCH_SIZE].tolist()
        stop = start + len(columns)
        first = max(start - band_margin, 0)
        last = min(stop + length_diff + band_margin, len(left))
        vertical_pos |= (1 << last - bottom) - 1 << bottom - top
        top_score, vertical_pos, vertical_neg = (
            get_score(first),
            vertical_pos >> first - top,
            vertical_neg >> first - top,
        )
        top, bottom, row_mask = first, last, (1 << last - first) - 1

        symbols = list(set(columns))
        match_bits = np.packbits(
            np.uint32(symbols)[:, None] == left[top:bottom], 1, "little"
        )
        match_masks = {
            s: int.from_bytes(bits, "little") for s, bits in zip(symbols, match_bits)
        }
        for symbol in columns:
            match = match_masks[symbol] | vertical_neg
            diagonal_zero = (
                (match & vertical_pos) + vertical_pos ^ vertical_pos
            ) | match
            horizontal_pos = (
                vertical_neg | (diagonal_zero | vertical_pos) ^ row_mask
            ) << 1 | 1
            vertical_pos, vertical_neg = (vertical_pos & diagonal_zero) << 1 | (
                diagonal_zero | horizontal_pos
            ) ^ row_mask, horizontal_pos & diagonal_zero
        top_score, vertical_pos, vertical_neg = (
            top_score + len(columns),
            vertical_pos & row_mask,
            vertical_neg & row_mask,
        )
        if (distance := get_score(stop + length_diff)) > max_edits:
            return -1
    return distance
