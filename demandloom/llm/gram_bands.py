"""N-gram LSH bands for text pairs with many edits but a low edit rate.

Random-walk embeddings lose alignment at each edit and are slow to recover, so they miss these pairs.
The fraction of short n-grams preserved depends only on the edit rate: a 10% rate preserves about
40% of 8-grams. One-permutation hashing (Li, Owen and Zhang, 2012) partitions the n-gram hashes into
bins and keeps the minimum of each. A band combines a few bins.
"""

from __future__ import annotations

import numpy as np

from demandloom.llm.batches import splitmix64

NUM_BANDS = 192
BINS_PER_BAND = 3
MAX_NGRAM_LENGTH = 8

_NUM_BINS = NUM_BANDS * BINS_PER_BAND
# N-grams of short texts are hashed with multiple salts so that very few bins stay empty.
_MIN_HASH_COUNT = 2048
_HASH_BASE = np.uint64(0x100000001B3)


def compute_ngram_band_keys(
    code_points: np.ndarray, log2_length: int, seed: int
) -> np.ndarray:
    """Return a text's band keys for matching against texts of about ``2**log2_length`` code points.

    N-grams wrap around the end of the text, so every character appears in the same number of them.
    """
    ngram_length = min(log2_length + 1, MAX_NGRAM_LENGTH)
    wrapped = np.resize(code_points, len(code_points) + ngram_length)
    ngram_hashes = np.zeros(len(code_points), np.uint64)
    for shift in range(ngram_length):
        ngram_hashes = (
            ngram_hashes * _HASH_BASE + wrapped[shift : shift + len(code_points)]
        )
    salts = np.arange(max(_MIN_HASH_COUNT >> log2_length, 1), dtype=np.uint64)
    hashes = splitmix64(
        ngram_hashes[:, None] ^ splitmix64(splitmix64(np.array([seed])) + salts)
    ).ravel()
    min_hashes = np.full(_NUM_BINS, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(min_hashes, (hashes % _NUM_BINS).view(np.int64), hashes)
    keys = splitmix64(~(log2_length * NUM_BANDS + np.arange(NUM_BANDS)))
    for bins in min_hashes.reshape(BINS_PER_BAND, NUM_BANDS):
        keys = splitmix64(keys ^ bins)
    return keys.view(np.int64)
