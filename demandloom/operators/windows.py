"""Row-based window operators. Offsets count a series' existing rows, not calendar periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    floor,
    last,
    max_by,
    row_number,
    struct,
    try_divide,
    when,
)

from demandloom.functions.text import null_if_blank


def series_window(keys: Sequence[str], time: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``time``."""
    return Window.partitionBy(*keys).orderBy(time)


def lag_columns(
    value: str, lags: Sequence[int], window: WindowSpec
) -> dict[str, Column]:
    """Return a ``lag_<k>`` expression for each lag, holding the value ``k`` rows earlier."""
    return {f"lag_{lag}": F.lag(value, lag).over(window) for lag in lags}


def rolling_mean(value: str, size: int, window: WindowSpec, lag: int = 0) -> Column:
    """Return the mean of ``size`` values ending ``lag`` rows earlier, or null if any is missing."""
    frame = window.rowsBetween(1 - size - lag, -lag)
    return when(count(value).over(frame) == size, avg(value).over(frame))


def expanding_mean(value: str, window: WindowSpec) -> Column:
    """Return the mean of all preceding values, excluding the current row."""
    return avg(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


def with_lags_and_rolling_means(
    series: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    lags: Sequence[int] = (1, 2, 3, 7),
    window_sizes: Sequence[int] = (3, 7),
) -> DataFrame:
    """Add lag and rolling mean columns.

    The means include the current row, so using them as model features would leak the target.
    """
    window = series_window(keys, time)
    means = {
        f"rolling_mean_{size}": rolling_mean(value, size, window)
        for size in window_sizes
    }
    return series.withColumns({**lag_columns(value, lags, window), **means})


def interpolate(
    series: DataFrame, keys: Sequence[str], time: str, value: str
) -> DataFrame:
    """Fill nulls by linear interpolation and flag the filled rows in ``was_filled``.

    Leading nulls are left as is. Trailing nulls are forward-filled.
    """
    asc_window = series_window(keys, time)
    desc_window = Window.partitionBy(*keys).orderBy(desc(time))
    known_point = when(col(value).isNotNull(), struct("_at", col(value).alias("value")))
    # Two running frames take linear time. An unbounded following frame would be quadratic.
    with_neighbors = (
        series.withColumn("_at", row_number().over(asc_window))
        .withColumn("_left", last(known_point, ignorenulls=True).over(asc_window))
        .withColumn("_right", last(known_point, ignorenulls=True).over(desc_window))
    )
    left, right = col("_left"), col("_right")
    slope = try_divide(right["value"] - left["value"], right["_at"] - left["_at"])
    interpolated = left["value"] + slope * (col("_at") - left["_at"])
    filled = coalesce(value, interpolated, left["value"])
    return with_neighbors.withColumns(
        {value: filled, "was_filled": col(value).isNull() & left.isNotNull()}
    ).drop("_at", "_left", "_right")


def reverse_row_number(keys: Sequence[str], time: str) -> Column:
    """Return the row number within each series in descending time order (the latest row is 1)."""
    return row_number().over(Window.partitionBy(*keys).orderBy(desc(time)))


def mark_holdout(
    series: DataFrame, keys: Sequence[str], time: str, size: int
) -> DataFrame:
    """Flag the last ``size`` rows of each series as the holdout.

    ``is_tail`` is always set for these rows. ``is_test`` is set only if a training row remains.
    """
    window = series_window(keys, time)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = series.withColumn("_length", count("*").over(full_frame)).withColumn(
        "from_end", (col("_length") - row_number().over(window) + 1).cast("int")
    )
    is_tail = col("from_end") <= size
    flags = {"is_test": is_tail & (col("_length") > size), "is_tail": is_tail}
    return numbered.withColumns(flags).drop("_length")


def split_train_test(
    df: DataFrame, flag_col: str = "is_test"
) -> tuple[DataFrame, DataFrame]:
    """Split all rows into disjoint train and test sets using a flag from ``mark_holdout``."""
    holdout_cols = ("from_end", "is_test", "is_tail")
    return df.filter(~col(flag_col)).drop(*holdout_cols), df.filter(flag_col).drop(
        *holdout_cols
    )


def compute_tail_mean(
    series: DataFrame, keys: Sequence[str], time: str, value: str, size: int
) -> DataFrame:
    """Return each series' latest time, the mean of its last ``size`` values, and ``n_used``."""
    return (
        series.withColumn("_from_end", reverse_row_number(keys, time))
        .filter(col("_from_end") <= size)
        .groupBy(*keys)
        .agg(
            F.max(time).alias(time),
            avg(value).alias(value),
            count(value).cast("int").alias("n_used"),
        )
    )


def forward_fill(
    df: DataFrame,
    sheet_col: str,
    row_number_col: str,
    columns: Sequence[str],
    runs_of: str,
    block_size: int = 65_536,
) -> DataFrame:
    """Forward-fill blank values within each sheet to restore merged cells.

    ``starts_run`` flags a sheet's first row and each row where the filled ``runs_of`` changes.
    Rows are partitioned into blocks by row number to support sheets of any length. Carrying values
    across blocks needs only one summary row per block, at most 65,536 for 32-bit row numbers.
    """
    blocks = df.withColumns(
        {
            "_block": floor(col(row_number_col) / block_size),
            **{c: null_if_blank(c) for c in columns},
        }
    )

    def get_previous_non_null(name: str, window: WindowSpec) -> Column:
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return last(name, ignorenulls=True).over(preceding_frame)

    block_summaries = blocks.groupBy(sheet_col, "_block").agg(
        F.min(row_number_col).alias("_first_row"),
        *[
            max_by(c, when(col(c).isNotNull(), col(row_number_col))).alias(c)
            for c in columns
        ],
    )
    sheet_window = series_window([sheet_col], "_block")
    carryover = block_summaries.select(
        sheet_col,
        "_block",
        F.min("_first_row").over(sheet_window).alias("_first_row"),
        *[
            get_previous_non_null(name, sheet_window).alias(f"_carried_{name}")
            for name in columns
        ],
    )

    block_window = series_window([sheet_col, "_block"], row_number_col)
    previous = {
        name: coalesce(get_previous_non_null(name, block_window), f"_carried_{name}")
        for name in columns
    }
    filled = {name: coalesce(name, previous[name]) for name in columns}
    has_changed = ~filled[runs_of].eqNullSafe(previous[runs_of])
    starts_run = (col(row_number_col) == col("_first_row")) | has_changed
    return (
        blocks.join(carryover, [sheet_col, "_block"])
        .withColumns({**filled, "starts_run": starts_run})
        .select(*df.columns, "starts_run")
    )
