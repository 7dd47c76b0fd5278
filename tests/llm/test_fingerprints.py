"""Tests for the edit distance embedding and the near-duplicate search built on it."""

from __future__ import annotations

import random
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandloom.llm import edit_embedding
from demandloom.llm.batches import splitmix64
from demandloom.llm.edit_buckets import assign_lsh_buckets
from demandloom.llm.edit_distance import EditDistances
from demandloom.llm.edit_embedding import (
    NUM_WALKS,
    fingerprints,
    estimate_similarity,
    build_dwell_time_table,
)
from demandloom.llm.fingerprints import (
    EditSearchConfig,
    edit_distance_groups,
    fingerprint_documents,
)
from demandloom.llm.queries import edit_distance_classes
from demandloom.operators.frames import create_literal_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    read_input_rows,
    make_indexed_documents,
    generate_text,
)


def add_typos(text: str, n_edits: int, seed: int) -> str:
    """Apply ``n_edits`` random character deletions, substitutions or insertions."""
    rng = random.Random(seed)
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "Q", "Q" + text[pos]]) + text[pos + 1 :]
    return text


def reference_edit_embedding(text: str, seed: int) -> str:
    dwell_times, factors = build_dwell_time_table(seed)
    symbols = (
        splitmix64(np.array([*map(ord, text)], np.int64)).astype(np.uint16).tolist()
    )
    walks = []
    for factor in factors.tolist():
        walk, pos = [], 0
        while pos < len(symbols):
            should_advance = (
                dwell_times[(len(walk) + symbols[pos] * factor) % len(dwell_times)] == 1
            )
            walk.append(
                sum(symbols[max(pos - lag, 0)] << 32 - 16 * lag for lag in range(3))
            )
            pos += int(should_advance)
        walks.append(walk)
    digits = [
        (
            int(
                splitmix64(np.array([k << 48 | walks[k % NUM_WALKS][step]]))[0] % 64 + 1
            )
            if step < len(walks[k % NUM_WALKS])
            else 0
        )
        for k, step in enumerate(edit_embedding._SAMPLE_STEPS)
    ]
    return (
        edit_embedding._FINGERPRINT_ALPHABET[digits].tobytes().decode().rstrip(".")
        + "."
    )


def test_vectorized_embedding_matches_reference():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_text(n, 40 * n) for n in range(12)
    ]
    expected = [reference_edit_embedding(text, 7) for text in texts]
    assert fingerprints(pa.array(texts), 7).to_pylist() == expected


def test_similarity_decreases_with_edit_distance_and_tolerates_shifts():
    texts = [generate_text(n, 400) for n in range(60)]
    base_fingerprints = fingerprints(pa.array(texts), 42)

    def mean_similarity(other_texts):
        return estimate_similarity(
            base_fingerprints, fingerprints(pa.array(other_texts), 42)
        ).mean()

    similarities = [
        mean_similarity([add_typos(t, k, len(t)) for t in texts])
        for k in (0, 2, 10, 60)
    ]
    assert similarities[0] == 1 and similarities == sorted(similarities, reverse=True)
    assert mean_similarity(["X" + text for text in texts]) > 0.9
    assert mean_similarity(texts[1:] + texts[:1]) < 0.12


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.text("abé", max_size=14), min_size=2, max_size=4))
def test_bounded_distance_matches_levenshtein(texts):
    left, right, limits = np.array(
        [*product(range(len(texts)), range(len(texts)), range(16))]
    ).T
    distance_matrix = np.array(
        [[brute_force.edit_distance(a, b) for b in texts] for a in texts]
    )
    exact = distance_matrix[left, right]
    actual = EditDistances(pa.array(texts)).within(left, right, limits)
    assert actual.tolist() == np.where(exact <= limits, exact, -1).tolist()


def test_long_texts_are_compared_without_truncation():
    texts = [
        "x" * 500_000,
        "x" * 499_990 + "y😀" + "x" * 9,
        generate_text(1, 60_000),
        generate_text(1, 60_000)[1:],
    ]
    actual = EditDistances(pa.array(texts)).within(
        *np.array([[0, 0, 2], [1, 1, 3], [2, 1, 32]])
    )
    assert actual.tolist() == [2, -1, 1]


def test_computes_similarity_and_edit_distance_between_columns(spark):
    text = generate_text(1, 200)
    pairs = [
        (text, text),
        (text, text[:500] + "#" + text[501:]),
        (text, generate_text(2, 200)),
        (None, ""),
    ]
    rows = [(n, *pair) for n, pair in enumerate([*pairs, ("a", None)])]
    df = create_literal_df(spark, rows, "doc_id long, text string, earlier string")
    actual = collect_by_id(fingerprint_documents(df, against={"old": "earlier"}))
    assert [actual[n].old_edits for n in range(5)] == [0, 1, None, 0, None]
    assert [round(actual[n].near_old) for n in range(5)] == [1, 1, 0, 1, 0]
    assert (
        actual[0].old_fingerprint
        == actual[2].fingerprint
        == reference_edit_embedding(text, 42)
    )


def test_groups_near_duplicates_without_false_positives(spark):
    originals = [generate_text(n, 30 + 7 * n) for n in range(100)]
    near_duplicates = [
        add_typos(text, 1 + n % 5, n) for n, text in enumerate(originals)
    ]
    same_prefix = [
        text[: len(text) * 2 // 3].ljust(len(text), "z") for text in originals
    ]
    actual = collect_by_id(
        edit_distance_groups(
            make_indexed_documents(spark, originals + near_duplicates + same_prefix)
        )
    )
    assert sum(actual[100 + n].class_id == n for n in range(100)) >= 95
    assert all(actual[100 + n].class_id in (n, 100 + n) for n in range(100))
    assert all(actual[n].class_id == n for n in [*range(100), *range(200, 300)])


def test_edit_threshold_scales_with_text_length(spark):
    originals = [generate_text(n, 200 + 60 * n) for n in range(20)]
    near_duplicates = [
        add_typos(text, len(text) // 14, n) for n, text in enumerate(originals)
    ]
    over_threshold = [
        add_typos(text, len(text) // 6, n + 20) for n, text in enumerate(originals)
    ]
    actual = collect_by_id(
        edit_distance_groups(
            make_indexed_documents(spark, originals + near_duplicates + over_threshold)
        )
    )
    assert [actual[n].class_id for n in range(60)] == [
        *range(20),
        *range(20),
        *range(40, 60),
    ]

    rows = [*zip(range(20), originals, near_duplicates, over_threshold)]
    df = create_literal_df(
        spark, rows, "doc_id long, text string, near string, far string"
    )
    actual = collect_by_id(
        fingerprint_documents(df, against={"near": "near", "far": "far"})
    )
    assert all(row.near_edits > 32 and row.far_edits is None for row in actual.values())
    assert actual[0].near_edits == brute_force.edit_distance(
        originals[0], near_duplicates[0]
    )


@pytest.mark.parametrize("length", [12, 40, 150, 700, 3000, 12_000])
def test_lsh_recall_is_at_least_90_percent_at_edit_threshold(length):
    texts = [generate_text(n, length // 3)[:length] for n in range(100)]
    near_duplicates = [add_typos(text, length // 10, n) for n, text in enumerate(texts)]
    left_bands, right_bands = (
        EditSearchConfig().bands(pa.array(side)).to_pylist()
        for side in (texts, near_duplicates)
    )
    assert (
        sum(bool({*left} & {*right}) for left, right in zip(left_bands, right_bands))
        >= 90
    )


@pytest.mark.parametrize("seed", range(6))
def test_large_edit_distances_are_exact_up_to_limit(seed):
    texts = [
        generate_text(seed, 100),
        add_typos(generate_text(seed, 100)[9 * seed :], 70, seed) + "😀" * seed,
    ]
    exact = brute_force.edit_distance(*texts)
    distances = EditDistances(pa.array(texts))
    left, right, limits = np.array(
        [[0, 1, 0], [1, 0, 1], [exact - 1, exact, 2 * exact]]
    )
    assert distances.within(left, right, limits).tolist() == [-1, exact, exact]
    assert 0 < distances.at_least(left, right).max() <= exact


@pytest.mark.parametrize(
    "search, n_words, classes",
    [
        (EditSearchConfig(max_edits=32), 30, [0, 1]),
        (EditSearchConfig(), 30, [0, 0]),
        (EditSearchConfig(), 500, [0, 1]),
    ],
)
def test_finds_all_members_of_large_groups_sharing_buckets(
    spark, as_if_large, search, n_words, classes
):
    body = generate_text(1, 2500)
    texts = [f"{body} {generate_text(2 + n % 2, n_words)} {n // 4}" for n in range(160)]
    actual = collect_by_id(
        edit_distance_groups(
            make_indexed_documents(spark, texts), search, keep=["doc_id"]
        )
    )
    assert [actual[n].class_id for n in range(160)] == classes * 80


def test_tiling_preserves_groups_near_edit_threshold(spark):
    config = EditSearchConfig(max_edits=4, tile_size=16)
    base_texts = [add_typos(generate_text(1, 16), 3, n) for n in range(12)]
    texts = [add_typos(base_texts[n % 12], 1 + n // 12 % 4, n) for n in range(96)]
    # Add a long chain of successive edits in which only neighbouring texts share buckets.
    texts.append(generate_text(2, 12))
    for n in range(400):
        texts.append(add_typos(texts[-1], 4 + n % 2, n).replace("Q", chr(0x400 + n)))

    def get_band_keys(text: str) -> set[int]:
        lengths = np.array([len(text), len(text) + config.allowance(len(text))])
        text_fingerprints = fingerprints(pa.array([text] * 2), config.seed)
        embedding_keys = edit_embedding.compute_band_keys(
            text_fingerprints, edit_embedding.length_class(lengths)
        )
        return {
            *embedding_keys.ravel().tolist(),
            *config.bands(pa.array([text]))[0].as_py(),
        }

    band_keys, expected = [*map(get_band_keys, texts)], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if expected[a] != expected[b] and band_keys[a] & band_keys[b]:
            limit = config.allowance(min(len(texts[a]), len(texts[b])))
            if brute_force.edit_distance(texts[a], texts[b]) <= limit:
                low, high = sorted((expected[a], expected[b]))
                expected = [low if label == high else label for label in expected]

    actual = collect_by_id(
        edit_distance_groups(
            make_indexed_documents(spark, texts), config, keep=["doc_id"]
        )
    )
    assert 12 < len(set(expected[:96])) < 80
    assert [actual[n].class_id for n in range(len(texts))] == expected


def test_exact_duplicates_in_sample_corpus_share_class_id(spark, small_dir):
    actual = collect_by_id(edit_distance_classes(spark, small_dir))
    first_id_by_text = {}
    for row in read_input_rows(small_dir):
        first_id = first_id_by_text.setdefault(row["text"], row["doc_id"])
        assert actual[row["doc_id"]].class_id == actual[first_id].class_id <= first_id
    assert len({row.class_id for row in actual.values()}) > 0.8 * len(first_id_by_text)


def test_shared_boilerplate_does_not_bucket_unrelated_texts_together(spark):
    boilerplate = generate_text(1, 150)
    config = EditSearchConfig()
    unrelated_texts = [boilerplate + chr(ord("A") + n) * 300 for n in range(20)]
    bands = config.bands(pa.array(unrelated_texts)).to_pylist()
    assert all({*bands[0]} & {*other} for other in bands)

    docs_df = make_indexed_documents(
        spark, [*unrelated_texts, unrelated_texts[0] + "!", unrelated_texts[1]]
    )
    texts_df = docs_df.selectExpr("doc_id", "unhex(md5(text)) as digest", "text")
    members_df = assign_lsh_buckets(texts_df, 22, config.bands, config.allowance).join(
        texts_df, "digest"
    )
    assert sorted((row.doc_id, row.n) for row in members_df.collect()) == [
        (0, 2),
        (20, 2),
    ]
