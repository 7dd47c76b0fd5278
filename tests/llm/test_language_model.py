"""Tests for unigram scores and for the context mixer's invariants and held-out accuracy."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from demandloom.llm import context_mixing
from demandloom.llm.context_mixing import fit_mixer
from demandloom.llm.language_model import fit_language_model, score_documents
from demandloom.llm.queries import language_model_scores
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    read_input_rows,
    make_indexed_documents,
    generate_text,
)

TRAINING_TEXTS = [generate_text(n, 400) for n in range(150)] + EDGE_CASE_TEXTS[::2] * 2


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(make_indexed_documents(spark, TRAINING_TEXTS))


def framed(text: str | None) -> bytes:
    return (
        b"\n" * 5 + " ".join(brute_force.split_lowercase_words(text)).encode() + b"\n"
    )


def bits_per_byte(spark, model, texts):
    rows = score_documents(make_indexed_documents(spark, texts), model).collect()
    sizes = [len(framed(row.text)) - 5 for row in rows]
    return np.average([row.bits_per_byte for row in rows], weights=sizes)


@cache
def followers() -> dict[bytes, Counter]:
    """Count how often each byte follows each context in the training texts."""
    counts = defaultdict(Counter)
    for data in map(framed, TRAINING_TEXTS):
        for pos in range(5, len(data)):
            for order in range(6):
                counts[data[pos - order : pos]][data[pos]] += 1
    return counts


def byte_probabilities(mixer, context: bytes) -> np.ndarray:
    """Compute next-byte probabilities from reference counts as products of bit probabilities."""
    counts = np.zeros((6, 256, 2))
    for order in range(6):
        for byte, n in followers()[context[len(context) - order :]].items():
            for bit in range(8):
                counts[order, (256 | byte) >> bit + 1, byte >> bit & 1] += n
    nodes, outcomes = context_mixing._extract_bit_decisions(np.arange(256) << 40)
    log_odds, levels = context_mixing._predict_log_odds(counts[:, nodes])
    mixed = np.einsum(
        "in,ni->n", log_odds, mixer.weights[context_mixing._select_gates(levels)]
    )
    calibrated = (
        mixed + mixer.corrections[context_mixing._get_calibration_cells(nodes, mixed)]
    )
    prob_one = 1 / (1 + np.exp(-calibrated.astype(float)))
    return np.where(outcomes, prob_one, 1 - prob_one).reshape(256, 8).prod(axis=1)


def assert_base_scores(rows, training_texts, texts):
    expected, total_tokens = brute_force.unigram_scores(training_texts, texts)
    assert [(row.n_tokens, row.n_known) for row in rows] == [
        score[:2] for score in expected
    ]
    assert [row.base_score for row in rows] == pytest.approx(
        [s[2] for s in expected], rel=1e-11
    )
    return total_tokens


def test_scores_sample_corpus_with_model_fit_on_training_folds(spark, medium_dir):
    actual = collect_by_id(language_model_scores(spark, medium_dir))
    docs = read_input_rows(medium_dir)
    rows = [actual[doc["doc_id"]] for doc in docs]
    held_out = [zlib.crc32(str(doc["doc_id"]).encode()) % 7 == 2 for doc in docs]
    assert [row.held_out for row in rows] == held_out
    training_texts = [
        doc["text"] for doc, is_held_out in zip(docs, held_out) if not is_held_out
    ]
    total_tokens = assert_base_scores(
        rows, training_texts, [doc["text"] for doc in docs]
    )
    assert {row.train_tokens for row in rows} == {total_tokens}
    held_out_bytes = " ".join(
        doc["text"].lower() for doc, is_held_out in zip(docs, held_out) if is_held_out
    ).encode()
    bits = -sum(row.score for row in rows if row.held_out) / math.log10(2)
    assert bits < 0.85 * 8 * len(zlib.compress(held_out_bytes, 9))


def test_edge_case_scores_match_reference_byte_probabilities(spark, model, as_if_large):
    texts = [text for text in EDGE_CASE_TEXTS if len(text or "") < 100] + [
        generate_text(999, 20)
    ]
    actual = collect_by_id(score_documents(make_indexed_documents(spark, texts), model))
    assert_base_scores([actual[n] for n in range(len(texts))], TRAINING_TEXTS, texts)
    for n, text in enumerate(texts):
        data = framed(text)
        probs = [
            byte_probabilities(model.mixer, data[:i])[data[i]]
            for i in range(5, len(data))
        ]
        assert actual[n].score == pytest.approx(np.log10(probs).sum(), rel=1e-3)
        assert actual[n].bits_per_byte == pytest.approx(
            -np.log2(probs).mean(), rel=1e-3
        )


@pytest.mark.parametrize("context", [b"\n\n\n\n\n", b"a bak", b"\xff\x00zzq"])
def test_next_byte_probabilities_sum_to_one(model, context):
    assert byte_probabilities(model.mixer, context).sum() == pytest.approx(1)


def test_training_improves_held_out_scores_and_gibberish_scores_worse(spark, model):
    unseen = [generate_text(n) for n in range(1000, 1030)]
    mixer = model.mixer
    untrained = mixer._replace(
        weights=mixer.weights * 0 + 1 / 6, corrections=mixer.corrections * 0
    )
    # Shuffle the characters deliberately to produce gibberish.
    shuffled = ["".join(random.Random(1).sample(text, len(text))) for text in unseen]
    # Generated words average 11.08 bits of entropy in 5.85 bytes; no model can do much better.
    trained_bpb = bits_per_byte(spark, model, unseen)
    untrained_bpb = bits_per_byte(spark, model._replace(mixer=untrained), unseen)
    assert trained_bpb < 1.04 * 11.08 / 5.85 < untrained_bpb
    assert bits_per_byte(spark, model, shuffled) > 2 * trained_bpb


def test_unseen_contexts_have_zero_counts_in_large_table():
    grams = np.unique(np.random.default_rng(1).integers(0, 1 << 48, 220_000)) | 1 << 39
    frequencies = np.ones(len(grams), np.int64)
    low_order_counts = context_mixing._count_contexts(
        grams, frequencies, context_mixing._SHORT
    )
    counts = context_mixing._ShardCounts(grams, frequencies, low_order_counts)
    assert (counts.of(grams[:1000])[-1].sum(axis=1) == 1).all()
    assert not counts.of(grams[:1000] ^ 1 << 39)[1:].any()


def test_mixer_is_independent_of_partitioning(spark, model, configure):
    configure("spark.sql.shuffle.partitions", "3")
    texts_df = (
        make_indexed_documents(spark, TRAINING_TEXTS)
        .fillna({"text": ""})
        .select("text")
        .repartition(5)
    )
    refit_mixer = fit_mixer(texts_df)
    assert model.mixer.grams.toArrow().sort_by(
        "gram"
    ) == refit_mixer.grams.toArrow().sort_by("gram")
    np.testing.assert_equal(model.mixer[1:], refit_mixer[1:])


def test_empty_model_has_no_known_tokens_and_scores_eight_bits_per_byte(spark):
    empty_model = fit_language_model(make_indexed_documents(spark, []))
    row = score_documents(
        make_indexed_documents(spark, ["two words"]), empty_model
    ).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)
    assert row.bits_per_byte == pytest.approx(8)
