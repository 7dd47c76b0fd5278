"""Tests for SimHash fingerprints, bit-sliced Hamming search and connected components."""

from __future__ import annotations

import random

import numpy as np
import pytest

from demandloom.llm.bit_planes import iter_pairs_within_radius
from demandloom.llm.components import connected_components
from demandloom.llm.queries import simhash_components
from demandloom.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_hamming_edges,
    near_duplicate_groups,
)
from demandloom.operators.frames import create_literal_df
from tests.llm import brute_force
from tests.llm.brute_force import smallest_reachable
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_input_rows,
    make_indexed_documents,
    generate_text,
)
from tests.support import collect_sorted_rows


def make_clustered_fingerprints(n: int, seed: int) -> list[int]:
    """Generate distinct unsigned fingerprints within Hamming distance 4 of one of three centres."""
    rng = random.Random(seed)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(n)
    ]
    return sorted({rng.choice(centres) ^ mask for mask in masks})


def within_two_bits(one: int, other: int) -> bool:
    return ((one ^ other) % 2**64).bit_count() <= 2


def assert_groups(actual_df, texts) -> int:
    """Check groups against brute force; count texts whose SimHash differs from their root's."""
    hashes = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    groups = smallest_reachable(
        hashes, lambda a, b: within_two_bits(hashes[a], hashes[b])
    )
    expected = [
        (doc_id, f"{hashes[doc_id]:016x}", groups[doc_id]) for doc_id in sorted(texts)
    ]
    assert (
        collect_sorted_rows(actual_df, "doc_id", "fingerprint", "component_id")
        == expected
    )
    return sum(hashes[doc_id] != hashes[root_id] for doc_id, root_id in groups.items())


def test_sample_corpus_groups_match_all_pairs_comparison(spark, medium_dir):
    texts = {row["doc_id"]: row["text"] for row in read_input_rows(medium_dir)}
    assert_groups(simhash_components(spark, medium_dir), texts)


def test_groups_edge_case_texts_and_large_near_duplicate_cluster(spark, as_if_large):
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        *[f"{generate_text(1, 300)} ending{n % 90}" for n in range(150)],
    ]
    assert (
        assert_groups(
            near_duplicate_groups(make_indexed_documents(spark, texts)),
            dict(enumerate(texts)),
        )
        > 10
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_plane_search_matches_brute_force_per_bucket(radius):
    values = make_clustered_fingerprints(500, radius) * 2
    random.Random(0).shuffle(values)
    ends = np.array([1, 3, 64, 65, 300, len(values)])
    bucket_ends = np.repeat(ends, np.diff(ends, prepend=0))
    pair_batches = iter_pairs_within_radius(
        np.array(values, np.uint64), bucket_ends, radius
    )
    assert sorted(pair for batch in pair_batches for pair in zip(*batch)) == [
        (i, j)
        for i, value in enumerate(values)
        for j in range(i + 1, bucket_ends[i])
        if (value ^ values[j]).bit_count() <= radius
    ]


def test_splitting_oversized_buckets_preserves_connectivity(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    signed_hashes = (
        np.array(make_clustered_fingerprints(900, 5), np.uint64).view(np.int64).tolist()
    )
    df = create_literal_df(
        spark, [(value,) for value in signed_hashes], "fingerprint long"
    )
    edges = {
        frozenset(row)
        for row in find_hamming_edges(df, SimHashConfig(max_bucket=40)).collect()
    }
    expected = smallest_reachable(signed_hashes, within_two_bits)
    assert smallest_reachable(signed_hashes, lambda a, b: {a, b} in edges) == expected


def test_connected_components_of_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(3).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(1999, n) for n in range(1000, 1400)],
        (5000, 5000),
    ]
    actual = collect_sorted_rows(
        connected_components(create_literal_df(spark, edges * 2, "a long, b long"))
    )
    expected_star = [(n, 1000) for n in [*range(1001, 1400), 1999]]
    assert actual == [(n, 0) for n in range(1, 300)] + expected_star


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text_a = generate_text(1)
    text_b = generate_text(2)
    text_c = generate_text(3)
    rows = [(7, text_a), (7, text_a), (None, text_a), (9, text_a.replace("a", "A"))]
    rows += [(None, text_b), (None, text_b), (7, text_c), (4, None), (3, " ")]
    deduplicated = collect_sorted_rows(
        drop_near_duplicates(documents(spark, rows)), "doc_id", "text"
    )
    assert set(deduplicated) == {(None, text_b), (3, " "), (7, text_a), (7, text_c)}
    assert len(deduplicated) == 4
