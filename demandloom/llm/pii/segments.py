"""Candidate segment generation and span-level feature extraction.

A token is a run of letters and digits, or a single symbol. Every sequence of up to ``MAX_TOKENS``
tokens within a line is a candidate. Containing an anchor (a digit, an @ or the word "dot") and
closely following a context cue such as "Mrs" are ordinary features that the model learns weights
for.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from demandloom.llm import batches
from demandloom.llm.batches import lengths_to_offsets, splitmix64

MAX_TOKENS = 16
CUE_WORDS = (
    "mr mrs ms dr prof mme sr sra herr frau name password passwd secret token".split()
)
_CUE_WINDOW = 3

_LOWER, _UPPER, _DIGIT, _BEYOND_HEX, _SIGN = (1 << bit for bit in range(5))
_LENGTH_BIN_EDGES = (1, 2, 3, 4, 5, 6, 8, 10, 12, 16, 20, 28)
_HASH_BASE = np.uint64(0x100000001B3)


def _character_flags(char: str) -> int:
    if "0" <= char <= "9":
        return _DIGIT
    if char.islower() or char.isupper():
        return (_UPPER if char.isupper() else _LOWER) | (
            char not in "abcdefABCDEF"
        ) * _BEYOND_HEX
    return 0 if char.isspace() and char != "\n" else _SIGN


class Tokens:
    """The tokens of a batch of texts, as parallel arrays. Each text is wrapped in newlines."""

    def __init__(self, texts: Sequence[str]):
        code_points, offsets = batches.to_code_points(
            pa.array([f"\n{text}\n" for text in texts], "string")
        )
        flag_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
        unique_code_points = np.flatnonzero(np.bincount(code_points))
        flag_lookup[unique_code_points] = [
            _character_flags(chr(code_point)) for code_point in unique_code_points
        ]
        flags = flag_lookup[code_points]
        in_word = (flags > 0) & (flags < _SIGN)
        word_continues = np.append(in_word[:-1] & in_word[1:], False)[: len(flags)]
        self.start = np.flatnonzero((flags > 0) & ~np.roll(word_continues, 1))
        self.end = np.flatnonzero((flags > 0) & ~word_continues) + 1
        self.text_starts = offsets[:-1] + 1
        length = self.end - self.start
        self.flags = np.bitwise_or.reduceat(flags, self.start)
        self.is_break = code_points[self.start] == ord("\n")
        self.glued = np.append(False, self.start[1:] == self.end[:-1])[: len(length)]

        token_chars = code_points[flags > 0]
        token_offsets = lengths_to_offsets(length)
        case_folded = np.where(flags[flags > 0] & _UPPER, token_chars | 32, token_chars)
        char_hashes = splitmix64(batches.concat_ranges(0, length) << 21 | case_folded)
        self.word = batches.row_sums(char_hashes, token_offsets, np.uint64)
        self.opening = sum(
            char_hashes[np.minimum(token_offsets[:-1] + i, token_offsets[1:] - 1)]
            for i in range(3)
        )

        word_shape = (
            self.flags & (_LOWER | _UPPER | _DIGIT) | (flags[self.start] & _UPPER) << 4
        )
        self.coarse = np.where(
            self.flags == _SIGN, code_points[self.start] << 8, word_shape
        ).astype(int)
        include_length = (self.flags & _DIGIT > 0) | (length > 15)
        length_code = np.searchsorted(_LENGTH_BIN_EDGES, length, "right") << 1 | (
            self.flags & _BEYOND_HEX > 0
        )
        self.fine = self.coarse << 8 | length_code * include_length

        is_digit = flags == _DIGIT
        digits = code_points[is_digit].astype(np.int64) - ord("0")
        self.digits_before = lengths_to_offsets(
            np.add.reduceat(is_digit, self.start, dtype=np.int64)
        )
        doubled = 2 * digits - 9 * (digits > 4)
        is_odd_position = np.arange(len(digits)) % 2 == 1
        self.luhn_before = np.stack(
            [
                lengths_to_offsets(np.where(mask, doubled, digits))
                for mask in (~is_odd_position, is_odd_position)
            ]
        )
        leading_digits = np.append(digits, [0, 0, 0])[
            self.digits_before[:-1, None] + np.arange(3)
        ]
        self.no_octet = (length > 3) | (length == 3) & (
            leading_digits @ [100, 10, 1] > 255
        )


class CandidateSegments:
    """All candidate segments of a batch of texts.

    Candidates ending at token t are ``shortest[t]`` to ``longest[t]`` tokens long. ``covered``
    holds the indices of the tokens to decode, and ``depth`` holds each one's position within its
    region. A region is a contiguous run of tokens whose last token is not part of any candidate,
    so regions can be decoded independently.
    """

    def __init__(self, texts: Sequence[str]):
        tokens = self.tokens = Tokens(texts)
        *cue_hashes, at_hash, dot_hash = Tokens(
            [" ".join([*CUE_WORDS, "at", "dot"])]
        ).word[1:-1]
        token_idx = np.arange(len(tokens.start))
        is_at_sign = tokens.coarse == ord("@") << 8
        is_anchor = (tokens.flags & _DIGIT > 0) | is_at_sign | (tokens.word == dot_hash)
        is_cue = np.isin(tokens.word, cue_hashes)
        self._cued = np.zeros(len(token_idx), bool)
        for distance in range(1, _CUE_WINDOW + 1):
            self._cued[distance:] |= is_cue[:-distance]
            is_cue[:-distance] &= ~tokens.is_break[distance:]

        position_in_line = token_idx - np.maximum.accumulate(
            np.where(tokens.is_break, token_idx, 0)
        )
        self.restrict(np.ones_like(token_idx), np.minimum(position_in_line, MAX_TOKENS))

        self._powers = np.cumprod(np.full(len(token_idx) + 1, _HASH_BASE))
        base_inverse = np.uint64(pow(int(_HASH_BASE), -1, 2**64))
        self._inverse_powers = np.cumprod(np.full(len(token_idx) + 1, base_inverse))
        # "at" and "dot" act as separators in obfuscated email addresses, so shape features
        # distinguish them from ordinary words.
        is_separator_word = (tokens.word == at_hash) | (tokens.word == dot_hash)
        word_hashes = tokens.word.view(np.int64)
        self._coarse_before = self._running_hash(
            np.where(is_separator_word, word_hashes, tokens.coarse)
        )
        self._fine_before = self._running_hash(
            np.where(is_separator_word, word_hashes, tokens.fine)
        )
        self._ats_before = lengths_to_offsets((tokens.word == at_hash) | is_at_sign)
        self._glue_before = self._running_hash(tokens.glued)
        self._words_before = lengths_to_offsets(tokens.flags & (_DIGIT | _SIGN) == 0)
        self._gaps_before = lengths_to_offsets(~tokens.glued)
        self._anchors_before = lengths_to_offsets(is_anchor)
        self._no_octets_before = lengths_to_offsets(
            tokens.no_octet & (tokens.flags & _DIGIT > 0)
        )
        self._form_before = self._running_hash(
            word_hashes * (is_anchor | is_separator_word) ^ tokens.fine
        )

    def restrict(self, shortest: np.ndarray, longest: np.ndarray) -> None:
        """Set the candidate length range for each end token and recompute the covered regions."""
        self.shortest, self.longest, token_idx = (
            shortest,
            longest,
            np.arange(len(longest)),
        )
        ends = np.flatnonzero(shortest <= longest)
        start_counts = np.bincount(ends + 1 - longest[ends], minlength=len(token_idx))
        in_candidate = (
            np.cumsum(start_counts - np.bincount(ends + 1, minlength=len(token_idx)))
            > 0
        )
        prev_in_candidate = np.roll(in_candidate, 1)
        self.covered = np.flatnonzero(in_candidate | prev_in_candidate)
        self.depth = (
            token_idx - np.maximum.accumulate(np.where(prev_in_candidate, 0, token_idx))
        )[self.covered]

    def ending_at(self, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (indices into ``last``, lengths) for the candidates ending at the given tokens."""
        counts = np.maximum(self.longest[last] - self.shortest[last] + 1, 0)
        return np.repeat(np.arange(len(last)), counts), batches.concat_ranges(
            self.shortest[last], counts
        )

    def features(
        self, last: np.ndarray, length: np.ndarray, table_size: int
    ) -> np.ndarray:
        """Return a matrix of hashed feature ids with one column per segment."""
        first = last + 1 - length
        is_single_token = length == 1
        feature_groups = [
            self.start_features(first, table_size),
            self.head_features(first, is_single_token, table_size),
            self.end_features(last, table_size),
            self.tail_features(last, is_single_token, table_size),
            self.form_features(first, last + 1, table_size),
        ]
        return np.concatenate(feature_groups)

    def start_features(self, first: np.ndarray, table_size: int) -> np.ndarray:
        """Return the features shared by all segments with the same first token."""
        tokens, prev_idx = self.tokens, first - 1
        prev2_idx = np.where(tokens.is_break[prev_idx], prev_idx, prev_idx - 1)
        prev3_idx = np.where(tokens.is_break[prev2_idx], prev2_idx, prev2_idx - 1)
        first_shape = tokens.coarse[first]
        left_context = tokens.glued[first] * (
            tokens.coarse[prev_idx] * 2 + tokens.glued[prev_idx]
        )
        templates = [
            (first_shape, left_context * ~tokens.is_break[prev_idx]),
            (first_shape, self._cued[first]),
            (tokens.opening[first],),
            (tokens.word[prev_idx],),
            (tokens.word[prev2_idx],),
            (tokens.word[prev3_idx],),
            (tokens.word[prev_idx], first_shape),
            (tokens.word[prev2_idx], tokens.word[prev_idx]),
        ]
        return _hash_features(0, templates, table_size)

    def head_features(
        self, first: np.ndarray, is_single_token: np.ndarray, table_size: int
    ) -> np.ndarray:
        """Return the first-token features that depend on whether the segment is a single token."""
        tokens = self.tokens
        no_space_after = tokens.glued[first + 1] | is_single_token
        return _hash_features(
            1,
            [
                (tokens.fine[first], is_single_token),
                (tokens.coarse[first], no_space_after),
            ],
            table_size,
        )

    def end_features(self, last: np.ndarray, table_size: int) -> np.ndarray:
        """Return the features shared by all segments with the same last token."""
        tokens, next_idx = self.tokens, last + 1
        next2_idx = np.where(tokens.is_break[next_idx], next_idx, next_idx + 1)
        last_shape = tokens.coarse[last]
        right_context = tokens.glued[next_idx] * (
            tokens.coarse[next_idx] * 2 + tokens.glued[next2_idx]
        )
        right_context *= ~tokens.is_break[next_idx]
        templates = [
            (last_shape, right_context),
            (tokens.word[last],),
            (last_shape, tokens.coarse[next_idx]),
        ]
        return _hash_features(2, templates, table_size)

    def tail_features(
        self, last: np.ndarray, is_single_token: np.ndarray, table_size: int
    ) -> np.ndarray:
        """Return the last-token features that depend on whether the segment is a single token."""
        tokens = self.tokens
        no_space_before = tokens.glued[last] | is_single_token
        prev_word = tokens.word[last - 1 + is_single_token]
        return _hash_features(
            3, [(tokens.fine[last], no_space_before), (prev_word,)], table_size
        )

    def forms(self, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return each segment's form: a hash of all the inputs to ``form_features``.

        Ordinary prose has few distinct forms.
        """
        spacing_hash = self._sequence(self._glue_before, first + 1, stop)
        return self._sequence(self._form_before, first, stop) + (spacing_hash << 1)

    def form_features(
        self, first: np.ndarray, stop: np.ndarray, table_size: int
    ) -> np.ndarray:
        """Return the features that depend on all tokens in a segment."""

        def range_sum(prefix_sums: np.ndarray) -> np.ndarray:
            return prefix_sums[stop] - prefix_sums[first]

        tokens = self.tokens
        spacing_hash = self._sequence(self._glue_before, first + 1, stop)
        coarse_hash = self._sequence(self._coarse_before, first, stop)
        digit_start = tokens.digits_before[first]
        digit_stop = tokens.digits_before[stop]
        passes_luhn = (
            tokens.luhn_before[digit_stop % 2, digit_stop]
            - tokens.luhn_before[digit_stop % 2, digit_start]
        ) % 10 == 0
        n_words = range_sum(self._words_before)
        templates = [
            (stop - first,),
            (self._sequence(self._fine_before, first, stop), spacing_hash),
            (coarse_hash, spacing_hash),
            (coarse_hash, range_sum(self._no_octets_before) > 0),
            (np.minimum(digit_stop - digit_start, 24), passes_luhn, n_words),
            (n_words, self._gaps_before[stop] - self._gaps_before[first + 1]),
            (range_sum(self._ats_before),),
            (range_sum(self._anchors_before) > 0,),
        ]
        return _hash_features(4, templates, table_size)

    def _sequence(
        self, prefix_hashes: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> np.ndarray:
        return (prefix_hashes[stop] - prefix_hashes[start]) * self._inverse_powers[
            start
        ]

    def _running_hash(self, values: np.ndarray) -> np.ndarray:
        """Return prefix sums for computing the polynomial rolling hash of any token range."""
        return np.append(
            np.uint64(0), np.cumsum(splitmix64(values) * self._powers[:-1])
        )


def _hash_features(
    group_id: int, templates: Sequence[tuple], table_size: int
) -> np.ndarray:
    """Hash features to weight table indices, returning one row per feature template."""
    feature_ids = np.zeros((len(templates), len(templates[0][0])), np.int64)
    for template_idx, parts in enumerate(templates):
        hashed = np.uint64(group_id << 60 | template_idx << 56)
        for part in parts:
            hashed = splitmix64(hashed ^ part.astype(np.uint64))
        feature_ids[template_idx] = (hashed >> 32) * np.uint64(table_size) >> 32
    return feature_ids
