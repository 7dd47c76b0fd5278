"""Mergeable quantile sketches as tables of bucket counts (DDSketch; Masson, Rim and Lee, 2019).

A sketch counts values in buckets whose bounds grow by a fixed factor. Merging sums the counts, so
quantile estimates are independent of partitioning and merge order.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit, log, when

RELATIVE_ERROR = 0.01
ZERO_THRESHOLD = 1e-4
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per key, as rows of ``bucket`` and ``n``.

    Nulls are skipped, and values up to ``ZERO_THRESHOLD`` are treated as 0.
    """
    log_value = log(greatest(col(value_col) / ZERO_THRESHOLD, lit(1.0)))
    bucket = ceil(log_value / math.log(_BUCKET_GROWTH_FACTOR)).alias("bucket")
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, bucket)
        .agg(count("*").alias("n"))
    )


def merge(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket counts."""
    return sketches_df.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each key's value count ``n`` and one column per named quantile (from 0 to 1)."""
    key_window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("n").over(key_window.orderBy("bucket")) / F.sum(
        "n"
    ).over(key_window)
    bucket_center = (
        ZERO_THRESHOLD
        * 2
        / (1 + _BUCKET_GROWTH_FACTOR)
        * F.pow(_BUCKET_GROWTH_FACTOR, "bucket")
    )
    estimate = when(col("bucket") > 0, bucket_center).otherwise(0.0)
    quantile_cols = [
        F.min(when(col("reached") >= q, estimate)).alias(name)
        for name, q in quantiles.items()
    ]
    cdf_df = sketches_df.withColumn("reached", cumulative_fraction)
    return cdf_df.groupBy(*keys).agg(F.sum("n").alias("n"), *quantile_cols)
