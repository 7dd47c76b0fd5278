"""Score texts with a language model trained on a corpus.

Texts are ASCII-lowercased and tokenized into words followed by an end token; a null text has only
the end token. They are scored by two models: a byte-level context-mixing model and a baseline word
unigram model with add-one smoothing.

The vocabulary and n-gram counts grow with the corpus, so they are kept as DataFrames. Each block of
texts looks up its distinct words and n-grams through joins. Even the most frequent keys are
requested only once per block, which avoids join skew.
"""

from __future__ import annotations

import math
import secrets
import zlib
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, posexplode, when

from demandloom.llm import batches
from demandloom.llm.context_mixing import (
    ContextMixer,
    compute_code_lengths,
    fit_mixer,
    score_ngram_requests,
    get_num_scoring_shards,
    build_ngram_requests,
)
from demandloom.llm.rows import KeepColumns, pack_columns, text_of, unpack_columns
from demandloom.sources.storage import materialize

_BLOCK_BYTES = 20 * batches.MEGABYTE
# Words are never empty, so the empty string is a safe sentinel for the end token.
_END_TOKEN = ""
_ENCODED_SCHEMA = (
    "block long, first_number int, new_words array<string>, numbers binary, "
    "n_tokens long, grams array<binary>"
)
_SCORE_SUM_TYPES = {
    "n_seen": "long",
    "log_counts": "double",
    "bits": "double",
    "n_bytes": "long",
}


class LanguageModel(NamedTuple):
    """A vocabulary of tokens (``word``) and counts (``n``), corpus totals, and the context mixer."""

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    n_texts: int
    mixer: ContextMixer


def fit_language_model(docs: DataFrame, *, text: str = "text"):
    """Fit a language model on all rows, including duplicates. Empty input gives an empty model.

    Every word and context is counted separately, regardless of corpus size.
    """
    texts = docs.select(text_of(text).alias("text"))
    partial_counts = texts.mapInArrow(_count_tokens, "word string, n long")
    vocabulary = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    end_token_count = F.sum(when(col("word") == _END_TOKEN, col("n")))
    totals = vocabulary.agg(F.sum("n"), count("*"), end_token_count).first()
    return LanguageModel(vocabulary, *[n or 0 for n in totals], fit_mixer(texts))


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    keep: KeepColumns = None,
) -> DataFrame:
    """Add document-level language model scores.

    ``n_tokens`` counts the words plus the end token, and ``n_known`` counts in-vocabulary tokens.
    ``base_score`` and ``score`` are log10 probabilities under the unigram and context-mixing models.
    ``bits_per_byte`` is the context-mixing code length per byte, counting the words, single spaces
    between them and the end token.
    """
    n_shards = get_num_scoring_shards(model.mixer)

    def encode_block(texts: pa.Array) -> pa.Array:
        words, offsets = batches.split_words(pc.ascii_lower(texts))
        ngram_requests = build_ngram_requests(
            batches.join_words(words, offsets), n_shards
        )
        # Store the whole block's n-gram requests on its first row.
        ngrams = pa.array(
            [ngram_requests, *[None] * len(texts)], pa.list_(pa.binary())
        )[: len(texts)]
        return batches.to_struct_array(
            **_dictionary_encode_words(words, offsets), grams=ngrams
        )

    def aggregate_scores(rows: pa.Table, lookup_results: pa.Table) -> pa.Table:
        return _aggregate_block_scores(rows, lookup_results, n_shards)

    encode_udf = batches.sliced_udf(
        encode_block, _ENCODED_SCHEMA, _BLOCK_BYTES
    ).asNondeterministic()
    encoded = materialize(
        pack_columns(docs, keep, it=encode_udf(text_of(text))).select("row", "it.*")
    )

    word_requests = encoded.select(
        "block", "first_number", posexplode("new_words").alias("nth", "word")
    )
    word_id = (col("first_number") + col("nth")).alias("number")
    word_requests = word_requests.select(col("block").alias("asker"), word_id, "word")
    lookup_results = word_requests.join(model.vocabulary, "word").drop("word")
    ngram_requests = encoded.select(col("block").alias("asker"), posexplode("grams"))
    costs = score_ngram_requests(
        ngram_requests.toDF("asker", "number", "wanted").dropna(), model.mixer, n_shards
    )
    lookup_results = lookup_results.unionByName(costs, allowMissingColumns=True)
    schema = encoded.select("row", "n_tokens").schema
    for name, data_type in _SCORE_SUM_TYPES.items():
        schema = schema.add(name, data_type)
    blocks = encoded.drop("grams").groupBy("block")
    score_sums = blocks.cogroup(lookup_results.groupBy("asker")).applyInArrow(
        aggregate_scores, schema
    )

    normalizer = math.log10(model.n_tokens + model.n_distinct + 1)
    log_counts = col("log_counts") + math.log10(model.n_texts + 1)
    return unpack_columns(
        score_sums,
        "n_tokens",
        n_known=col("n_seen") + int(model.n_texts > 0),
        base_score=log_counts - col("n_tokens") * normalizer,
        score=-col("bits") * math.log10(2),
        bits_per_byte=col("bits") / col("n_bytes"),
    )


def _count_tokens(text_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches:
        for (texts,) in batches.slices(_BLOCK_BYTES, batch.column(0)):
            word_counts = pc.value_counts(batches.split_words(pc.ascii_lower(texts))[0])
            yield pa.record_batch(word_counts.flatten(), names=["word", "n"])
            yield pa.record_batch({"word": [_END_TOKEN], "n": [len(texts)]})


def _dictionary_encode_words(
    words: pa.Array, offsets: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    """Assign ids to a block's words by first occurrence. Each text lists the words it introduces.

    Each text is represented by its word ids, split into byte planes and compressed with zlib.
    """
    word_ids, unique_words = batches.factorize(words)
    new_word_offsets = np.maximum.accumulate(np.append(np.int32(0), word_ids + 1))[
        offsets
    ]
    compressed_ids = []
    for start, stop in pairwise(offsets):
        planes = word_ids[start:stop].view(np.uint8).reshape(-1, 4).T
        compressed_ids.append(zlib.compress(planes.tobytes(), 1))
    return {
        "block": np.full(len(compressed_ids), secrets.randbits(63)),
        "first_number": new_word_offsets[:-1],
        "new_words": pa.ListArray.from_arrays(new_word_offsets, unique_words),
        "numbers": pa.array(compressed_ids, pa.binary()),
        "n_tokens": np.diff(offsets) + 1,
    }


def _aggregate_block_scores(
    rows: pa.Table, lookup_results: pa.Table, n_shards: int
) -> pa.Table:
    """Return each text's known-word count, sum of log10(count + 1), code length and byte count."""
    word_counts = lookup_results.filter(lookup_results["n"].is_valid())
    costs = lookup_results.filter(lookup_results["costs"].is_valid()).sort_by("number")[
        "costs"
    ]
    words = pc.list_flatten(
        rows["new_words"].take(pc.sort_indices(rows["first_number"]))
    )
    words, word_log_counts = words.combine_chunks(), np.zeros(len(words))
    word_log_counts[word_counts["number"].to_numpy()] = np.log10(
        word_counts["n"].to_numpy() + 1
    )

    n_seen = np.zeros(len(rows), np.int64)
    log_counts = np.zeros(len(rows))
    word_ids = []
    for i, compressed_ids in enumerate(rows["numbers"].to_pylist()):
        planes = np.frombuffer(zlib.decompress(compressed_ids), np.uint8).reshape(4, -1)
        word_ids.append(np.frombuffer(planes.T.tobytes(), np.int32))
        text_log_counts = word_log_counts[word_ids[-1]]
        n_seen[i], log_counts[i] = (
            np.count_nonzero(text_log_counts),
            text_log_counts.sum(),
        )
    offsets = batches.lengths_to_offsets([*map(len, word_ids)])
    texts = batches.join_words(words.take(np.concatenate(word_ids)), offsets)
    sums = (
        n_seen,
        log_counts,
        *compute_code_lengths(texts, b"".join(costs.to_pylist()), n_shards),
    )
    return pa.table(
        {
            "row": rows["row"],
            "n_tokens": rows["n_tokens"],
            **dict(zip(_SCORE_SUM_TYPES, sums)),
        }
    )
