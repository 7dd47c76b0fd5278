"""Array views of a batch of texts, for the steps that run inside Arrow functions.

Rows of uneven length are one flat array plus ``offsets``: row i is ``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

MEGABYTE = 1 << 20


def sliced_udf(
    kernel: Callable[..., pa.Array], return_type: str, slice_bytes: int = MEGABYTE
) -> Callable[..., Column]:
    """An Arrow function that hands ``kernel`` a slice of rows at a time, to bound its memory."""

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(*part) for part in slices(slice_bytes, *columns)]
        )

    apply.__name__ = kernel.__name__.lstrip("_")
    return arrow_udf(apply, return_type)


def slices(slice_bytes: int, *columns: pa.Array) -> Iterator[list[pa.Array]]:
    """Cut columns into runs of rows with about ``slice_bytes`` of text. No row is ever cut."""
    sizes = np.full(len(columns[0]), 16, np.int64)
    for values in columns:
        if pa.types.is_list(values.type):
            sizes += 4 * np.diff(values.offsets)
        elif pa.types.is_string(values.type) or pa.types.is_large_string(values.type):
            sizes += pc.binary_length(values).fill_null(0).to_numpy()
    cuts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // slice_bytes)) + 1
    for start, stop in pairwise([0, *cuts, len(sizes)]):
        yield [values[start:stop] for values in columns]


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, bounds, data = texts.buffers()
    offsets = np.frombuffer(bounds, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of ``utf8``: one binary value between each two offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts, and their offsets."""
    wide = str(to_utf8_buffers(texts)[0].data, "utf-8").encode("utf-32-le")
    return np.frombuffer(wide, np.uint32), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, which lie between ASCII white space, and their offsets."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.string()))
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts.values.filter(is_word),
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Each row's words with one space between them."""
    return pc.binary_join(pa.ListArray.from_arrays(offsets, words), " ")


def factorize(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Number the values by first appearance. Returns the numbers and the distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of rows of these lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element, the row that it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, start + 1, ...`` of the given lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """The sum of each row's elements, 0 for an empty row."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return sums


def union_components(
    leaders: np.ndarray, first: np.ndarray, second: np.ndarray
) -> None:
    """Join the groups of linked positions. ``leaders`` names the first position of each group."""
    while (apart := leaders[first] != leaders[second]).any():
        first = leaders[first[apart]]
        second = leaders[second[apart]]
        np.minimum.at(leaders, np.maximum(first, second), np.minimum(first, second))
        while (leaders[leaders] != leaders).any():
            leaders[:] = leaders[leaders]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hashes of integers, by the SplitMix64 generator's output function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Named arrays as one struct column."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
