"""Top-down allocation: a group's forecast is split by its members' shares of recent sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    collect_list,
    expr,
    inline,
    struct,
    when,
)

from demandloom.functions.numbers import ratio_or_zero
from demandloom.operators.joins import lookup_join
from demandloom.sources.storage import materialize

SHARE_LOOKBACK_MONTHS = 6


def allocate_forecasts(
    forecasts: DataFrame,
    monthly: DataFrame,
    group_col: str,
    member_col: str,
    last_month: Column,
    lookback_months: int = SHARE_LOOKBACK_MONTHS,
    time_col: str = "periodo",
    value_col: str = "qty",
) -> DataFrame:
    """Allocate each group's ``y_pred`` to its members by ``share``, as ``member_qty``.

    Shares are computed from ``monthly`` over the ``lookback_months`` up to ``last_month``. If a
    group had no sales in that period, shares are 0 and ``member_qty`` is null. ``total_qty`` sums a
    month's forecasts over all groups. Each group's few forecast rows are collected into one, so the
    lookup join can handle the largest group like any other hot key.
    """
    is_recent = col(time_col) > add_months(last_month, -lookback_months)
    recent_sales = F.sum(when(is_recent, col(value_col)).otherwise(0.0))
    member_sales = materialize(
        monthly.groupBy(group_col, member_col).agg(recent_sales.alias("_recent"))
    )
    group_sales = member_sales.groupBy(group_col).agg(
        F.sum("_recent").alias("_group_recent")
    )

    monthly_totals = forecasts.groupBy(time_col).agg(F.sum("y_pred").alias("total_qty"))
    forecast_cols = [name for name in forecasts.columns if name != group_col]
    forecasts_by_group = (
        forecasts.join(broadcast(monthly_totals), time_col)
        .groupBy(group_col)
        .agg(collect_list(struct(*forecast_cols, "total_qty")).alias("_months"))
    )
    share = ratio_or_zero("_recent", "_group_recent")
    return (
        lookup_join(
            member_sales,
            group_sales.join(forecasts_by_group, group_col),
            [group_col],
            "inner",
        )
        .select(
            member_col,
            group_col,
            "_group_recent",
            share.alias("share"),
            inline("_months"),
        )
        .withColumn(
            "member_qty", when(col("_group_recent") != 0, expr("y_pred * share"))
        )
        .drop("_group_recent")
    )
