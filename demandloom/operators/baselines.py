"""Baseline forecasts that need no fitting, used for short histories and to benchmark models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    date_diff,
    inline,
    lead,
    posexplode,
    struct,
    when,
)

from demandloom.functions import ColumnOrName, as_column
from demandloom.functions.reshape import stack_columns
from demandloom.operators.series import explode_horizon
from demandloom.operators.windows import (
    reverse_row_number,
    series_window,
    compute_tail_mean,
)

MOVING_AVERAGE_WINDOW = 3
BASELINE_MODELS = ("moving_average", "last_value", "history_mean")


def classify_history_length(
    length: ColumnOrName, min_medium: int = 12, min_long: int = 30
) -> Column:
    """Classify a series as 'short', 'medium' or 'long' by its number of observations."""
    length = as_column(length)
    short_or_medium = when(length < min_medium, "short").when(
        length < min_long, "medium"
    )
    return short_or_medium.otherwise("long")


def moving_average(
    series: DataFrame,
    keys: Sequence[str],
    horizon: int,
    window_size: int = MOVING_AVERAGE_WINDOW,
    time_col: str = "ds",
    value_col: str = "y",
) -> DataFrame:
    """Forecast the ``horizon`` days after each series' last date as its trailing mean."""
    origins = compute_tail_mean(
        series, keys, time_col, value_col, window_size
    ).withColumnRenamed(value_col, "y_pred")
    forecast = explode_horizon(origins, horizon, time_col, "day")
    return forecast.select(*keys, time_col, "step", "n_used", "y_pred")


def baseline_forecasts(
    series: DataFrame,
    keys: Sequence[str],
    horizon: int,
    time_col: str = "ds",
    value_col: str = "y",
) -> DataFrame:
    """Return a constant forecast for each of ``BASELINE_MODELS``, identified by ``model``."""

    def trailing_mean(window_size: int) -> Column:
        return avg(when(col("_from_end") <= window_size, col(value_col)))

    levels = (trailing_mean(MOVING_AVERAGE_WINDOW), trailing_mean(1), avg(value_col))
    origins = (
        series.withColumn("_from_end", reverse_row_number(keys, time_col))
        .groupBy(*keys)
        .agg(
            F.max(time_col).alias(time_col),
            *[level.alias(name) for level, name in zip(levels, BASELINE_MODELS)],
        )
        .select(
            *keys, time_col, stack_columns(BASELINE_MODELS).alias("model", "y_pred")
        )
    )
    return explode_horizon(origins, horizon, time_col, "day")


def backtest_moving_average(
    series: DataFrame,
    keys: Sequence[str],
    horizon: int,
    window_size: int = MOVING_AVERAGE_WINDOW,
    time_col: str = "ds",
    value_col: str = "y",
) -> DataFrame:
    """Pair each rolling-origin forecast with the actual value ``step`` days later, if it exists.

    All days within the horizon fall in the next ``horizon`` rows, so no self-join is needed.
    """
    window = series_window(keys, time_col)
    actuals = [
        struct(
            date_diff(lead(time_col, offset).over(window), time_col).alias("step"),
            lead(value_col, offset).over(window).alias("_actual"),
        )
        for offset in range(1, horizon + 1)
    ]
    y_pred = avg(value_col).over(window.rowsBetween(1 - window_size, Window.currentRow))
    return (
        series.withColumns({"y_pred": y_pred, "_outcomes": array(*actuals)})
        .select("*", inline("_outcomes"))
        .filter(col("step") <= horizon)
        .withColumn(value_col, col("_actual"))
        .drop("_outcomes", "_actual")
    )


def seasonal_naive_forecasts(
    monthly: DataFrame,
    keys: Sequence[str],
    last_month: Column,
    horizon: int,
    time_col: str = "periodo",
    value_col: str = "qty",
) -> DataFrame:
    """Forecast the months after ``last_month`` as each key's sum one year earlier, 0 if none."""

    def sum_source_month(step: int) -> Column:
        source_month = add_months(last_month, (step - 1) % 12 - 11)
        return F.sum(when(col(time_col) == source_month, col(value_col)).otherwise(0.0))

    sums = monthly.groupBy(*keys).agg(
        array(*map(sum_source_month, range(1, horizon + 1))).alias("_sums")
    )
    return sums.select(*keys, posexplode("_sums").alias("_at", "y_pred")).select(
        *keys, add_months(last_month, col("_at") + 1).alias(time_col), "y_pred"
    )
