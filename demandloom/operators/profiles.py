"""Descriptive aggregates: table profiles, group sizes, weights, scaling and calendar profiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    month,
    nanvl,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
    year,
)
from pyspark.sql.types import NumericType

from demandloom.functions.numbers import finite
from demandloom.operators.joins import lookup_join
from demandloom.sources.storage import materialize

VOLUME_FEATURES = ("y_mean", "y_std", "y_count")


def get_numeric_columns(df: DataFrame, without: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns, excluding those in ``without``."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_cols if name not in without]


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with ``n_rows``, ``n_missing`` and the exact ``n_distinct``.

    NaN is treated as missing, and all missing values count as one distinct value. Date columns also
    report their ``earliest`` and ``latest`` value. A single scan pre-aggregates each (column,
    value) pair before the shuffle, so frequent values do not cause skew.
    """
    columns = df.columns
    cleaned = df.withColumns(
        {name: nanvl(name, lit(None)) for name, dtype in df.dtypes if dtype == "double"}
    )
    grouped_col_name = coalesce(
        *[when(F.grouping(name) == 0, name) for name in columns]
    )
    value_counts = cleaned.groupingSets([[name] for name in columns], *columns).agg(
        grouped_col_name.alias("column_name"), count("*").alias("_rows")
    )
    date_cols = [name for name, dtype in df.dtypes if dtype == "date"]
    is_missing = least(lit(True), *[col(name).isNull() for name in columns])
    value_stats = value_counts.select(
        "column_name",
        "_rows",
        when(is_missing, col("_rows")).otherwise(0).alias("_missing"),
        coalesce(*date_cols, lit(None).cast("date")).alias("_date"),
    )
    placeholder_rows = df.sparkSession.tvf.explode(lit(columns)).select(
        "col", lit(0), lit(0), lit(None).cast("date")
    )
    return (
        value_stats.union(placeholder_rows)
        .groupBy("column_name")
        .agg(
            F.sum("_rows").alias("n_rows"),
            F.sum("_missing").alias("n_missing"),
            count_if(col("_rows") > 0).alias("n_distinct"),
            F.min("_date").alias("earliest"),
            F.max("_date").alias("latest"),
        )
    )


def compute_size_distribution(
    group_sizes: DataFrame, keys: Sequence[str], size_col: str
) -> DataFrame:
    """Count the groups of each size, and add the cumulative percentage, mean and median size.

    ``group_sizes`` has one row per group. N underlying rows yield fewer than sqrt(2N) distinct
    group sizes, so the window input stays small.
    """
    histogram = group_sizes.groupBy(*keys, size_col).agg(count("*").alias("n_groups"))
    key_window = Window.partitionBy(*keys)
    with_totals = histogram.withColumns(
        {
            "_through": F.sum("n_groups").over(key_window.orderBy(size_col)),
            "_all": F.sum("n_groups").over(key_window),
        }
    )
    cumulative = col("_through")
    total = col("_all")
    is_median = (2 * cumulative >= total) & (
        2 * (cumulative - col("n_groups")) <= total
    )
    return with_totals.select(
        *keys,
        size_col,
        "n_groups",
        (100.0 * cumulative / total).alias("cumulative_pct"),
        (F.sum(col(size_col) * col("n_groups")).over(key_window) / total).alias(
            "mean_size"
        ),
        avg(when(is_median, col(size_col))).over(key_window).alias("median_size"),
    )


def compute_inverse_frequency_weights(
    counts: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Compute ``sample_weight`` as total rows / rows per key, so all keys have equal weight."""
    total_rows = counts.select(F.sum(count_col)).scalar()
    key_counts = counts.groupBy(*keys).agg(F.sum(count_col).alias("_rows"))
    return key_counts.select(*keys, (total_rows / col("_rows")).alias("sample_weight"))


def compute_volume_features(
    df: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Compute the mean, sample stddev and count of each key's finite values, or 0 if undefined."""
    finite_values = finite(value)
    return df.groupBy(*keys).agg(
        coalesce(avg(finite_values), lit(0.0)).alias("y_mean"),
        coalesce(stddev_samp(finite_values), lit(0.0)).alias("y_std"),
        count(finite_values).alias("y_count"),
    )


def stddev_or_null(value: str) -> Column:
    """Aggregate to the population stddev, or null if values are constant up to rounding error."""
    low, high = F.min(value), F.max(value)
    return when(
        high - low > 1e-14 * greatest(F.abs(low), F.abs(high)), stddev_pop(value)
    )


def z_score(value: Column, mean: Column, stddev: Column) -> Column:
    """Standardize a value. Non-null values become 0 where ``stddev_or_null`` returned null."""
    return coalesce(try_divide(value - mean, stddev), when(value.isNotNull(), 0.0))


def standardize(
    df: DataFrame, keys: Sequence[str], output_cols: Mapping[str, str]
) -> DataFrame:
    """Add z-scores within each group. ``output_cols`` maps new columns to their source columns.

    The statistics are aggregated and joined back, since a window would put a group in one task.
    """
    stats_exprs = {
        f"_moments_{name}": struct(
            avg(source).alias("mean"), stddev_or_null(source).alias("scale")
        )
        for name, source in output_cols.items()
    }
    group_stats = df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in stats_exprs.items()]
    )
    z_scores = [
        z_score(col(source), col(stats_col)["mean"], col(stats_col)["scale"]).alias(
            name
        )
        for (name, source), stats_col in zip(output_cols.items(), stats_exprs)
    ]
    return lookup_join(df, group_stats, keys).select(*df.columns, *z_scores)


def calendar_profile(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    count_col: str | None = None,
) -> DataFrame:
    """Compute the count, total and mean by month of year (``grain`` 'month') and by year ('year').

    If ``value`` is a pre-aggregated sum, ``count_col`` holds the number of values in each sum.
    """
    n = col(count_col) if count_col else col(value).isNotNull().cast("long")
    periods = [month(time).alias("month"), year(time).alias("year")]
    partial_sums = df.select(
        *keys, when(n > 0, col(value)).alias("_sum"), n.alias("_n"), *periods
    )
    return (
        partial_sums.unpivot(
            [*keys, "_sum", "_n"], ["month", "year"], "grain", "period_no"
        )
        .groupBy(*keys, "grain", "period_no")
        .agg(
            F.sum("_n").alias("n"),
            F.sum("_sum").alias("total_qty"),
            try_divide(F.sum("_sum"), F.sum("_n")).alias("mean_qty"),
        )
    )


def materialize_grouping_sets(
    df: DataFrame, groupings: Mapping[str, Sequence[str]], *aggregates: Column
) -> dict[str, DataFrame]:
    """Aggregate over several named grouping sets in one scan and return a DataFrame for each."""
    keys = list(
        dict.fromkeys(key for grouping in groupings.values() for key in grouping)
    )
    grouped = df.groupingSets(
        [list(grouping) for grouping in groupings.values()], *keys
    )
    materialized = materialize(
        grouped.agg(F.grouping_id().alias("_grouping"), *aggregates)
    )

    def select_grouping_set(grouping: Sequence[str]) -> DataFrame:
        excluded_keys = [key for key in keys if key not in grouping]
        grouping_id = sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key in excluded_keys
        )
        return materialized.filter(col("_grouping") == grouping_id).drop(
            "_grouping", *excluded_keys
        )

    return {name: select_grouping_set(grouping) for name, grouping in groupings.items()}
