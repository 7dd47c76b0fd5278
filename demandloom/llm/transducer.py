"""A BPE tokenizer with end-of-word suffixes, compiled into a deterministic transducer.

The transducer reads code points, and each transition outputs the number of tokens finalized. A
state holds the kind of pre-token being read and the pending bytes whose merges may still depend on
later input. Lowercasing, pre-tokenization and merging therefore share one transition table.

The full table would have millions of states, and a corpus visits only a small fraction of them.
Transitions are therefore compiled lazily, as in a regex engine's lazy DFA.
"""

from __future__ import annotations

import json
from itertools import pairwise

import numpy as np
from tokenizers import Tokenizer

CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_SPLIT_PATTERN = "|".join(CONTRACTIONS) + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_CONTRACTION_BYTES = {word.encode() for word in CONTRACTIONS}
_CONTRACTION_PREFIXES = {word[:-1] for word in _CONTRACTION_BYTES}

START_STATE = 0
_SPACE, _LETTER, _NUMBER, _OTHER, _CONTRACTION = range(5)
_CODE_POINT_BITS = 21
_CACHE_BITS = 21
_NO_MERGE = 1 << 30


def parse_tokenizer_spec(tokenizer_json: str) -> dict:
    """Parse tokenizer JSON and reject configurations that the transducer would miscount."""
    spec = json.loads(tokenizer_json)
    model = spec["model"]
    steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    unsupported_options = ("single_word", "normalized")
    is_supported = (
        model.get("end_of_word_suffix")
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and (spec["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and (steps[0]["pattern"], steps[0]["invert"])
        == ({"Regex": _SPLIT_PATTERN}, True)
        and not (steps[1]["use_regex"] or steps[1]["add_prefix_space"])
        and not any(
            token[option]
            for token in spec["added_tokens"]
            for option in unsupported_options
        )
    )
    if not is_supported:
        raise ValueError(
            "Only lower-casing byte-pair tokenizers with word ends can be compiled"
        )
    return spec


class Transducer:
    """A lazily compiled token-counting transducer, in ``START_STATE`` between pre-tokens."""

    def __init__(self, tokenizer_json: str):
        model = parse_tokenizer_spec(tokenizer_json)["model"]
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        alphabet = _byte_level_alphabet()
        self._inner = [vocab[char] for char in alphabet]
        self._final = [vocab[char + suffix] for char in alphabet]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(merges)}
        self._merged = [vocab[a + b] for a, b in merges]
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        tokens = [
            bytes(map(char_to_byte.get, token.removesuffix(suffix))) for token in vocab
        ]
        self._prefixes = {token[: n + 1] for token in tokens for n in range(len(token))}
        self._characters: dict[int, list[tuple[int, bytes]]] = {}
        self.forget()

    def forget(self) -> None:
        """Clear all compiled states and transitions, invalidating existing state IDs."""
        self.states = [(_SPACE, b"")]
        self._numbers = {self.states[START_STATE]: START_STATE}
        self._transitions: dict[int, int] = {}
        self._cuts: dict[bytes, int] = {b"": 1}
        self._closing: dict[bytes, int] = {b"": 0}
        self._cache = np.full((1 << _CACHE_BITS, 2), -1)

    @property
    def size(self) -> int:
        """The number of compiled transitions."""
        return len(self._transitions)

    def step(
        self, states: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one code point. Return the next states and emitted token counts."""
        keys = states << _CODE_POINT_BITS | code_points
        slots = (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> (
            64 - _CACHE_BITS
        )
        cached = self._cache.take(slots.view(np.int64), axis=0)
        transitions = cached[:, 1]
        misses = np.flatnonzero(cached[:, 0] != keys)
        if len(misses):
            transitions[misses] = [
                self._transition(key) for key in keys[misses].tolist()
            ]
            self._cache[slots[misses]] = np.column_stack(
                [keys[misses], transitions[misses]]
            )
        return transitions >> 16, transitions & 0xFFFF

    def _transition(self, key: int) -> int:
        if (transition := self._transitions.get(key)) is None:
            state_id, code_point = divmod(key, 1 << _CODE_POINT_BITS)
            state, n_emitted = self.states[state_id], 0
            for char_kind, char in self._characters.get(code_point) or self._classify(
                code_point
            ):
                state, n_tokens = self._read(*state, char_kind, char)
                n_emitted += n_tokens
            if (
                next_state_id := self._numbers.setdefault(state, len(self.states))
            ) == len(self.states):
                self.states.append(state)
            transition = self._transitions[key] = next_state_id << 16 | n_emitted
        return transition

    def _classify(self, code_point: int) -> list[tuple[int, bytes]]:
        """Normalize a code point into (kind, bytes) pairs using the tokenizer's Unicode tables."""

        def get_char_kind(char: str) -> int:
            n_pretokens = len(self._splitter.pre_tokenize_str(char + char))
            if n_pretokens != 1:
                return _NUMBER if n_pretokens else _SPACE
            return (
                _LETTER
                if len(self._splitter.pre_tokenize_str("a" + char)) == 1
                else _OTHER
            )

        normalized = self._normalizer.normalize_str(chr(code_point))
        return self._characters.setdefault(
            code_point, [(get_char_kind(c), c.encode()) for c in normalized]
        )

    def _read(self, pretoken_kind: int, pending: bytes, char_kind: int, char: bytes):
        """Consume one normalized character and return the next state and emitted token count."""
        if pretoken_kind == _CONTRACTION:
            if pending + char in _CONTRACTION_BYTES:
                return (_SPACE, b""), self._close(pending + char)
            if pending + char in _CONTRACTION_PREFIXES:
                return (_CONTRACTION, pending + char), 0
            if pending == b"'":
                return self._read(_OTHER, pending, char_kind, char)
            state, n_emitted = self._read(_LETTER, pending[1:], char_kind, char)
            return state, n_emitted + self._close(b"'")
        n_emitted = 0
        if char_kind != pretoken_kind:
            n_emitted, pending = self._close(pending), b""
            if char == b"'":
                return (_CONTRACTION, char), n_emitted
        if char_kind in (_SPACE, _NUMBER):
            return (_SPACE, b""), n_emitted + (
                self._close(char) if char_kind == _NUMBER else 0
            )
        pending, n_finalized = self._settle(pending + char)
        return (char_kind, pending), n_emitted + n_finalized

    def _settle(self, pending: bytes) -> tuple[bytes, int]:
        """Remove and count the leading tokens that further input cannot change.

        The token containing the last byte must start where the remaining bytes are a prefix of some
        vocabulary token, and the bytes before it are merged independently. A token boundary is
        final if every candidate start position produces it.
        """
        common_boundaries = -1
        for start in range(len(pending)):
            if pending[start:] in self._prefixes:
                head = pending[:start]
                if head not in self._cuts:
                    self._cuts[head] = self._merge([self._inner[byte] for byte in head])
                common_boundaries &= self._cuts[head]
                if common_boundaries == 1:
                    break
        return (
            pending[common_boundaries.bit_length() - 1 :],
            common_boundaries.bit_count() - 1,
        )

    def _close(self, pending: bytes) -> int:
        """Return the token count of the pending bytes, assuming the pre-token ends here."""
        if pending not in self._closing:
            symbols = [self._inner[byte] for byte in pending[:-1]] + [
                self._final[pending[-1]]
            ]
            self._closing[pending] = self._merge(symbols).bit_count() - 1
        return self._closing[pending]

    def _merge(self, symbols: list[int]) -> int:
        """Apply BPE merges by rank. Bit i of the result marks a token boundary at offset i."""
        get_rank = self._ranks.get
        boundaries = [1 << pos for pos in range(len(symbols) + 1)]
        ranks = [get_rank(pair, _NO_MERGE) for pair in pairwise(symbols)]
        while ranks and (min_rank := min(ranks)) < _NO_MERGE:
            pos = ranks.index(min_rank)
            symbols[pos] = self._merged[min_rank]
            del symbols[pos + 1], boundaries[pos + 1], ranks[pos]
            for left in (pos - 1, pos):
                if 0 <= left < len(ranks):
                    ranks[left] = get_rank(
                        (symbols[left], symbols[left + 1]), _NO_MERGE
                    )
        return sum(boundaries)


def _byte_level_alphabet() -> list[str]:
    """Return the character that represents each byte in a byte-level vocabulary.

    Printable bytes map to themselves; space and the rest map to code points starting at U+0100.
    """
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + unprintable.index(b) if b in unprintable else b) for b in range(256)
    ]
