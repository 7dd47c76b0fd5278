"""Exact token counts without materializing the tokens.

Texts are split into short chunks that run through the tokenizer's transducer in parallel. Each
chunk defines a map from its entry state to its exit state and the number of tokens emitted. These
maps compose associatively, so a parallel prefix scan gives each text's total
(Ladner and Fischer, 1980; Mytkowicz, Musuvathi and Schulte, 2014).
"""

from __future__ import annotations

import re
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers.normalizers import NFC

from demandloom.llm import batches
from demandloom.llm.rows import KeepColumns, pack_columns, text_of, unpack_columns
from demandloom.llm.transducer import START_STATE, Transducer, parse_tokenizer_spec
from demandloom.llm.vocabularies import read_vocabulary_file

CHUNK_SIZE = 128
_LOOKBACK_LENGTH = 16
_SLICE_BYTES = 2 * batches.MEGABYTE


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    max_transitions: int = 1_000_000,
    text: str = "text",
    keep: KeepColumns = None,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each full text; both are 0 for null text.

    Counts match the ``tokenizers`` library with no special tokens inserted; a special token that
    appears in the text counts as one token. Each worker caches compiled transitions across tasks
    and clears the cache once it exceeds ``max_transitions``, which only affects performance.
    """
    tokenizer_json = read_vocabulary_file(tokenizer_file).decode()
    added_tokens = [
        token["content"]
        for token in parse_tokenizer_spec(tokenizer_json)["added_tokens"]
    ]
    special_pattern = "|".join(
        map(re.escape, sorted(added_tokens, key=len, reverse=True))
    )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"json": tokenizer_json}
    )

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        if "compiled" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["compiled"] = Transducer(
                tokenizer_broadcast.value["json"]
            )
        transducer = tokenizer_broadcast.value["compiled"]
        if transducer.size > max_transitions:
            transducer.forget()
        texts, n_special_tokens = _strip_special_tokens(
            texts.cast(pa.string()), special_pattern
        )
        return pa.array(
            run_transducer(transducer, _normalize_nfc(texts)) + n_special_tokens
        )

    count_udf = batches.sliced_udf(count_batch_tokens, "long", _SLICE_BYTES)
    n_bytes = octet_length(text_of(text)).cast("long")
    counts_df = pack_columns(
        docs, keep, n_bytes=n_bytes, n_tokens=count_udf(text_of(text))
    )
    return unpack_columns(counts_df, "n_bytes", "n_tokens")


def run_transducer(transducer: Transducer, texts: pa.Array) -> np.ndarray:
    """Return the number of tokens the transducer emits for each text."""
    chunks, offsets = _split_into_chunks(texts)
    chunk_ids, successors, n_tokens = _build_state_maps(transducer, chunks, offsets)
    # Pointer jumping: after k steps, an entry sums its own chunk and the next 2**k - 1 chunks.
    while len(active_indices := np.flatnonzero(successors >= 0)):
        next_indices = successors[active_indices]
        n_tokens[active_indices] += n_tokens[next_indices]
        successors[active_indices] = successors[next_indices]
    return n_tokens[np.searchsorted(chunk_ids, offsets[:-1])]


def _split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a code point matrix with one column per chunk, and each text's chunk offset.

    Every text is padded with at least one space, which flushes its final tokens.
    """
    code_points, offsets = batches.to_code_points(texts)
    lengths = np.diff(offsets)
    chunk_offsets = batches.lengths_to_offsets(lengths // CHUNK_SIZE + 1)
    chunk_lengths = np.full(chunk_offsets[-1], CHUNK_SIZE)
    chunk_lengths[chunk_offsets[1:] - 1] = lengths % CHUNK_SIZE
    chunks = np.full((len(chunk_lengths), CHUNK_SIZE), ord(" "), np.uint32)
    chunks[np.arange(CHUNK_SIZE) < chunk_lengths[:, None]] = code_points
    return np.ascontiguousarray(chunks.T), chunk_offsets


def _build_state_maps(transducer: Transducer, chunks: np.ndarray, offsets: np.ndarray):
    """Return the chunk ID, successor index and token count of each state map entry, in chunk order.

    A map covers only its chunk's candidate entry states. The preceding characters almost always
    predict the entry state. When a chunk exits in a different state, the next chunk's map is
    extended, until every entry has its successor.
    """
    is_last = np.zeros(chunks.shape[1], bool)
    is_last[offsets[1:] - 1] = True
    predicted_states, _ = _apply_transitions(
        transducer, np.full(len(is_last), START_STATE), chunks[-_LOOKBACK_LENGTH:]
    )
    pending_keys = np.arange(len(is_last)) << 32 | np.roll(predicted_states, 1)
    entry_keys, exit_keys, n_tokens = np.zeros((3, 0), np.int64)
    while len(pending_keys):
        chunk_ids = pending_keys >> 32
        states, n_emitted = _apply_transitions(
            transducer, pending_keys & 0xFFFFFFFF, chunks.take(chunk_ids, axis=1)
        )
        next_keys = np.where(is_last[chunk_ids], -1, (chunk_ids + 1) << 32 | states)
        entry_keys, exit_keys, n_tokens = np.hstack(
            [[entry_keys, exit_keys, n_tokens], [pending_keys, next_keys, n_emitted]]
        )
        pending_keys = np.setdiff1d(next_keys[next_keys >= 0], entry_keys)
    entry_keys, exit_keys, n_tokens = np.array([entry_keys, exit_keys, n_tokens])[
        :, np.argsort(entry_keys)
    ]
    return (
        entry_keys >> 32,
        np.where(exit_keys < 0, -1, np.searchsorted(entry_keys, exit_keys)),
        n_tokens,
    )


def _apply_transitions(transducer: Transducer, states: np.ndarray, chunks: np.ndarray):
    n_tokens = np.zeros(len(states), np.int64)
    for code_points in chunks:
        states, n_emitted = transducer.step(states, code_points)
        n_tokens += n_emitted
    return states, n_tokens


def _strip_special_tokens(
    texts: pa.Array, pattern: str
) -> tuple[pa.Array, np.ndarray | int]:
    """Count special tokens and replace each with a space to preserve the token boundary."""
    n_matches = pc.count_substring_regex(texts, pattern).to_numpy() if pattern else 0
    return (
        pc.replace_substring_regex(texts, pattern, " ") if np.any(n_matches) else texts
    ), n_matches


def _normalize_nfc(texts: pa.Array) -> pa.Array:
    """Normalize texts to Unicode NFC. Text entirely below U+0300 is already normalized."""
    if batches.to_utf8_buffers(texts)[0].max(initial=0) < "\u0300".encode()[0]:
        return texts
    normalize = NFC().normalize_str
    is_normalized = unicodedata.is_normalized
    return pa.array(
        [t if is_normalized("NFC", t) else normalize(t) for t in texts.to_pylist()]
    )
