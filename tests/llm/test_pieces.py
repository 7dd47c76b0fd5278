"""Tests for subword sampling: lossless round trips, sampling distribution and reproducibility."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from demandloom.llm.piece_lattice import (
    load_piece_vocabulary,
    sample_pieces,
    piece_ids_to_bytes,
)
from demandloom.llm.pieces import decode_pieces, encode_pieces
from demandloom.llm.queries import PIECE_MODEL_FILE, sampled_pieces
from demandloom.llm.vocabularies import read_vocabulary_file
from demandloom.operators.frames import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_input_rows,
    make_indexed_documents,
    generate_text,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_vocabulary_file(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def pieces():
    return load_piece_vocabulary(read_vocabulary_file(PIECE_MODEL_FILE))


def enumerate_segmentations(processor, text: str):
    if not text:
        yield ()
    for n in range(1, len(text) + 1):
        if not processor.is_unknown(piece_id := processor.piece_to_id(text[:n])):
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(processor, text[n:])
            )


def test_sentencepiece_decodes_encoded_sample_corpus(spark, medium_dir, library):
    actual = collect_by_id(sampled_pieces(spark, medium_dir))
    for doc in read_input_rows(medium_dir):
        row = actual[doc["doc_id"]]
        assert library.decode(row.piece_ids) == doc["text"]
        assert row.lossless and row.n_pieces == len(row.piece_ids)


def test_edge_case_texts_round_trip(spark, library):
    texts = [*EDGE_CASE_TEXTS, " " * 100, generate_text(1, 400_000)]
    encoded_df = encode_pieces(
        make_indexed_documents(spark, texts), PIECE_MODEL_FILE, keep=["doc_id"]
    )
    actual = collect_by_id(decode_pieces(encoded_df, PIECE_MODEL_FILE))
    for n, text in enumerate(texts):
        assert actual[n].decoded == library.decode(actual[n].piece_ids) == (text or "")
    assert actual[0].piece_ids == actual[1].piece_ids == []


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.text(), min_size=1), st.sampled_from([0.0, 0.5, 20.0]))
def test_arbitrary_texts_round_trip(pieces, texts, alpha):
    ids = sample_pieces(pa.array(texts), np.arange(len(texts)), pieces, alpha)
    assert piece_ids_to_bytes(ids, pieces).to_pylist() == [
        text.encode() for text in texts
    ]


@pytest.mark.parametrize(
    ("text", "alpha"), [("there", 0.0), ("nation", 0.15), ("in  in", 0.1)]
)
def test_sampled_segmentations_match_exact_distribution(library, pieces, text, alpha):
    paths = list(enumerate_segmentations(library, f" {text}".replace(" ", "▁")))
    weights = np.array(
        [math.exp(alpha * pieces.log_weights[list(path)].sum()) for path in paths]
    )
    n_samples = 40_000
    sampled = sample_pieces(
        pa.array([text] * n_samples), np.arange(n_samples), pieces, alpha
    )
    observed = Counter(map(tuple, sampled.to_pylist()))
    assert set(observed) <= set(paths) and len(paths) > 10
    for path, expected in zip(paths, n_samples * weights / weights.sum()):
        assert abs(observed[path] - expected) < 4.5 * math.sqrt(expected) + 2


def test_sampling_is_deterministic_per_key_and_seed(spark):
    rows = [(n, generate_text(n % 10)) for n in range(30)] + [(None, generate_text(1))]

    def collect_piece_ids(docs_df, **options):
        return dict(
            collect_sorted_rows(
                encode_pieces(docs_df, PIECE_MODEL_FILE, **options),
                "doc_id",
                "piece_ids",
            )
        )

    baseline = collect_piece_ids(documents(spark, rows).coalesce(1))
    assert (
        collect_piece_ids(documents(spark, rows[::-1] * 2).repartition(7)) == baseline
    )
    assert len(set(map(tuple, baseline.values()))) == len(rows)
    assert collect_piece_ids(documents(spark, rows[:1]), seed=1)[0] != baseline[0]


def test_decode_handles_null_control_and_invalid_ids_and_partial_utf8(spark, library):
    hello_id = library.piece_to_id("▁Hello")
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = [
        (0, None),
        (1, []),
        (2, [1, hello_id, None, -5, 10**6, 2]),
        (3, [hello_id, lead_byte_id]),
    ]
    df = create_literal_df(spark, rows, "doc_id long, piece_ids array<int>")
    decoded = collect_sorted_rows(
        decode_pieces(df, PIECE_MODEL_FILE), "doc_id", "decoded"
    )
    assert decoded == [(0, None), (1, ""), (2, "Hello"), (3, "Hello\ufffd")]
