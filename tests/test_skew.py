"""Tests that skewed keys are distributed across tasks without changing results."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when
from demandloom.operators.frames import create_literal_df, to_local_relation
from demandloom.operators.joins import (
    can_broadcast,
    lookup_join,
    salted_join,
    assert_unique_keys,
)
from demandloom.operators.ordering import rank_rows, with_running_totals, get_top_n
from demandloom.sources.storage import materialize
from tests.support import get_physical_plan, collect_sorted_rows

N_ROWS = 24_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where half the rows share one key and a quarter have null keys."""
    bucket = col("id") % 4
    key = when(bucket < 2, 7).when(bucket == 2, col("id")).cast("int")
    return spark.range(N_ROWS, numPartitions=32).select(key.alias("key"))


@pytest.fixture
def lookup(spark):
    return materialize(
        spark.range(N_ROWS // 2).select(col("id").alias("key"), F.hash("id"))
    )


def largest_task_share(df) -> float:
    partition_sizes = [
        row[1] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_small_lookup_is_broadcast_without_shuffling_facts(facts, lookup):
    plan = get_physical_plan(lookup_join(facts, lookup, ["key"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "nesting", ["{}", "array(struct({}), null)", "map(1, binary({}))"]
)
def test_lookup_with_large_uncompressed_size_is_not_broadcast(spark, facts, nesting):
    wide_expr = nesting.format("repeat('x', 20000)")
    lookup = materialize(
        spark.range(1000).selectExpr("id as key", f"{wide_expr} as wide")
    )
    assert "BroadcastHashJoin" in get_physical_plan(facts.join(lookup, "key", "left"))
    assert "SortMergeJoin" in get_physical_plan(lookup_join(facts, lookup, ["key"]))


@pytest.mark.parametrize(
    ("limit", "fits"),
    [("1MB", True), ("300k", True), ("200kb", False), ("9", False), ("-1", False)],
)
def test_broadcast_threshold_supports_size_units(lookup, configure, limit, fits):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    assert can_broadcast(lookup) == fits


def test_large_lookup_is_salted_instead_of_broadcast(
    facts, lookup, as_if_large, configure
):
    configure("spark.sql.shuffle.partitions", "32")
    joined = lookup_join(facts, lookup, ["key"])
    assert largest_task_share(facts.join(lookup, "key", "left")) >= 0.5
    assert largest_task_share(joined) < 0.2


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(facts, lookup, as_if_large, how):
    assert collect_sorted_rows(
        salted_join(facts, lookup, ["key"], how)
    ) == collect_sorted_rows(facts.join(lookup, "key", how))


def test_running_totals_split_skewed_group_and_match_window_sum(spark, as_if_large):
    key = when(col("id") % 10 > 0, 50).otherwise(col("id") % 97)
    df = spark.range(5000).select("id", key.alias("key"), (col("id") % 7).alias("n"))
    window = Window.partitionBy("key")
    expected = df.select(
        "*",
        F.sum("n").over(window.orderBy(desc("id"))) - col("n"),
        F.sum("n").over(window),
    )
    actual = with_running_totals(df, ["key"], [desc("id")], ["n"])
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
    assert largest_task_share(actual.filter(col("n_before") >= 0)) < 0.5


def test_ranks_are_consecutive_across_partitions(spark, as_if_large):
    ranked = rank_rows(spark.range(1000), [desc("id")])
    assert collect_sorted_rows(ranked) == [
        (row_id, 1000 - row_id) for row_id in range(1000)
    ]


def test_top_n_breaks_ties_by_secondary_sort_key(spark):
    df = create_literal_df(
        spark, [("b", 2), ("a", 2), ("c", 9), ("d", 1)], "name string, n int"
    )
    assert collect_sorted_rows(get_top_n(df, [-col("n"), "name"], 2)) == [
        ("a", 2, 2),
        ("c", 9, 1),
    ]


def test_duplicate_lookup_key_raises(spark):
    df = create_literal_df(spark, [("a", 1), ("b", 2), ("b", 3)], "key string, n int")
    with pytest.raises(PySparkException, match='Repeated lookup key {"key":"b"}'):
        assert_unique_keys(df, ["key"]).collect()


def test_to_local_relation_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="at most 10 rows"):
        to_local_relation(spark.range(11), 10)
