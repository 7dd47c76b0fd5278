"""Tests for quality counts, quantile sketches and per-cohort thresholds."""

from __future__ import annotations

import numpy as np
import pytest

from demandloom.llm import sketches
from demandloom.llm.quality import filter_quality, judge_quality, build_signal_sketches
from demandloom.llm.queries import quality_verdicts
from demandloom.operators.frames import create_literal_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_input_rows,
    make_indexed_documents,
    generate_text,
)
from tests.support import collect_sorted_rows


def make_text_with_symbols(seed: int) -> str:
    return " ".join(f"${word}" for word in generate_text(seed).split())


def assert_counts(actual, texts):
    for doc_id, text in texts.items():
        expected = brute_force.quality_counts(text)
        assert {name: actual[doc_id][name] for name in expected} == expected
        assert not (actual[doc_id].kept and actual[doc_id].base_failed)


def test_counts_match_reference_for_edge_cases_and_threshold_boundaries(spark):
    words = [f"w{n}" for n in range(60)]
    boundary_cases = [
        words[:19],
        words[:20],
        words[:51] + words[:9],
        words[:50] + words[:9],
    ]
    # The same eight words end one text and start the next; neither should count them as a repeat.
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, [*boundary_cases, words[:8], words[:8]]),
        generate_text(1, 300_000),
    ]
    actual = collect_by_id(
        judge_quality(make_indexed_documents(spark, texts).coalesce(1), keep=["doc_id"])
    )
    assert_counts(actual, dict(enumerate(texts)))
    failed_flags = [actual[len(EDGE_CASE_TEXTS) + n].base_failed for n in range(4)]
    assert failed_flags == [True, False, False, True]


def test_drops_only_low_quality_documents_from_sample_corpus(spark, medium_dir):
    actual = collect_by_id(quality_verdicts(spark, medium_dir))
    assert_counts(
        actual, {row["doc_id"]: row["text"] for row in read_input_rows(medium_dir)}
    )
    labels = read_input_rows(medium_dir, "labels")
    labels = [row for row in labels if not actual[row["doc_id"]].base_failed]
    assert len(labels) > 100
    assert [actual[row["doc_id"]].kept for row in labels] == [
        row["quality"] == 1 for row in labels
    ]


def test_thresholds_fall_back_from_source_to_language_to_corpus(spark, as_if_large):
    rows = [(n, generate_text(n), "en", "web") for n in range(200)]
    rows += [(200 + n, make_text_with_symbols(n), "sh", None) for n in range(60)]
    cohorts = {"in prose": ("en", "web"), "at home": ("sh", None)}
    cohorts |= {"small source": ("sh", "wiki"), "small language": (None, None)}
    rows += [
        (-1 - n, make_text_with_symbols(999), *cohort)
        for n, cohort in enumerate(cohorts.values())
    ]
    actual = collect_by_id(judge_quality(documents(spark, rows)))
    assert [actual[-1 - n].outliers for n in range(4)] == [
        ["symbols"],
        [],
        [],
        ["symbols"],
    ]
    assert all(actual[n].kept for n in range(260))


def test_filters_duplicated_outliers_making_up_a_third_of_cohort(spark):
    texts = [generate_text(n) for n in range(100)] + [generate_text(7).upper()] * 55
    assert collect_sorted_rows(
        filter_quality(make_indexed_documents(spark, texts)), "doc_id"
    ) == [(n,) for n in range(100)]


def test_historical_sketches_set_thresholds_for_small_batch(spark):
    history_df = build_signal_sketches(
        make_indexed_documents(spark, [generate_text(n) for n in range(80)])
    )
    batch_df = make_indexed_documents(
        spark, [make_text_with_symbols(1), make_text_with_symbols(2), generate_text(3)]
    )
    assert collect_sorted_rows(
        filter_quality(batch_df, history=history_df), "doc_id"
    ) == [(2,)]


def test_merged_sketches_approximate_global_quantiles(spark):
    values = np.append(np.random.default_rng(1).lognormal(0, 2, 3000), np.zeros(500))
    rows = [(0, n % 7, value) for n, value in enumerate([*values.tolist(), None])]
    df = create_literal_df(spark, rows, "whole int, part int, value double")
    merged_df = sketches.merge(
        sketches.build_sketches(df, ["whole", "part"], "value"), ["whole"]
    )
    quantiles = {"low": 0.1, "median": 0.5, "high": 0.99}
    actual = sketches.estimate_quantiles(merged_df, ["whole"], quantiles).first()
    exact = np.quantile(values, list(quantiles.values()), method="inverted_cdf")
    assert actual.n == len(values)
    assert [actual[name] for name in quantiles] == pytest.approx(
        exact, rel=sketches.RELATIVE_ERROR
    )
