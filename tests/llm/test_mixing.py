"""Tests for source mixing: water-filling target allocation and systematic sampling."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from demandloom.llm.mixing import MixConfig, cyclic_weights, mix_sources, plan_mix
from demandloom.llm.queries import source_mix
from demandloom.operators.frames import create_literal_df
from demandloom.sources.storage import materialize
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_rows,
    collect_by_id,
    documents,
    read_input_rows,
)
from tests.support import collect_sorted_rows

WEIGHTS_SCHEMA = "source string, weight double"


def assert_mix(planned):
    """Check ``planned``, a list of (source, text, result row), against the reference targets."""
    rows_by_source = defaultdict(list)
    for source, text, row in planned:
        assert row.size == len(brute_force.split_words(text))
        rows_by_source[source].append(row)
    sorted_sources = sorted(rows_by_source, key=lambda source: (source is None, source))
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    targets = brute_force.mix_targets(
        sizes, {s: (3, 1, 2)[n % 3] for n, s in enumerate(sorted_sources)}
    )
    for source, rows in rows_by_source.items():
        epochs = round(targets[source] / sizes[source], 9) if sizes[source] else 0
        assert {row.source_size for row in rows} == {sizes[source]}
        assert [row.target for row in rows] == pytest.approx(
            [targets[source]] * len(rows)
        )
        assert {row.copies for row in rows} <= {math.floor(epochs), math.ceil(epochs)}
        assert all(row.taken == row.copies * row.size for row in rows)
        assert abs(sum(row.copies for row in rows) - epochs * len(rows)) < 1.001
        assert abs(sum(row.taken for row in rows) - targets[source]) <= max(
            r.size for r in rows
        )


def make_skewed_corpus(spark):
    sources = ["hot", "hot", "hot", "a", "b", "c"]
    return documents(
        spark, [(n, "w " * (1 + n % 5), "en", sources[n % 6]) for n in range(1200)]
    )


def test_sample_corpus_meets_mix_targets(spark, medium_dir):
    actual = collect_by_id(source_mix(spark, medium_dir))
    docs = read_input_rows(medium_dir)
    assert_mix([(doc["source"], doc["text"], actual[doc["doc_id"]]) for doc in docs])


def test_edge_case_rows_and_sources_meet_mix_targets(spark, as_if_large):
    # U+FFFD sorts before the emoji in code point order, but after it in UTF-16.
    extra_rows = [
        (1, "a b c", "en", "😀"),
        (2, "a b", "en", "\ufffd"),
        (3, "", "en", "Wordless"),
    ]
    docs_df = documents(
        spark,
        make_edge_case_rows() + extra_rows + [(5, "the same row", "en", "twins")] * 40,
    )
    planned = plan_mix(docs_df, cyclic_weights(docs_df, (3, 1, 2))).collect()
    assert len(planned) == docs_df.count()
    assert_mix([(row.source, row.text, row) for row in planned])


def test_mix_replicates_rows_as_planned_regardless_of_partitioning(spark, configure):
    docs_df = make_skewed_corpus(spark)
    weights_df = create_literal_df(
        spark, [("hot", 1.0), ("a", 1.1), ("b", 0.0), ("gone", 5.0)], WEIGHTS_SCHEMA
    )
    plan = collect_by_id(plan_mix(docs_df, weights_df, MixConfig(volume=0.5)))
    assert {row.source for row in plan.values() if row.copies} == {"hot", "a"}
    configure("spark.sql.shuffle.partitions", "3")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    mixed_df = mix_sources(docs_df.repartition(5), weights_df, MixConfig(volume=0.5))
    assert mixed_df.columns == docs_df.columns
    copies = Counter(row.doc_id for row in mixed_df.collect())
    assert copies == Counter({doc_id: row.copies for doc_id, row in plan.items()})
    reseeded_df = mix_sources(docs_df, weights_df, MixConfig(volume=0.5, seed=7))
    assert Counter(row.doc_id for row in reseeded_df.collect()) != copies


def test_copies_are_capped_at_max_epochs_when_volume_is_unreachable(spark):
    docs_df = make_skewed_corpus(spark)
    plan_df = plan_mix(
        docs_df, cyclic_weights(docs_df, (1, 9)), MixConfig(volume=10, max_epochs=3)
    )
    assert set(collect_sorted_rows(plan_df, "copies")) == {(3,)}


def test_heavily_replicated_row_is_spread_across_partitions(spark):
    duplicates_df = spark.range(60_001).selectExpr(
        "1 as doc_id", "'a b' as text", "'web' as source"
    )
    mixed_df = mix_sources(
        materialize(duplicates_df),
        cyclic_weights(duplicates_df, [1]),
        MixConfig(volume=2),
    )
    partition_sizes = [
        n for _, n in mixed_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 120_002 and max(partition_sizes) < 60_000
