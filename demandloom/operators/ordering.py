"""Top-N selection, plus exact ranks and running totals that avoid sorting a group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from demandloom.functions import ColumnOrName, as_column
from demandloom.sources.storage import materialize


def get_top_n(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the first ``n`` rows in ascending ``order_by`` order, with a 1-based ``rank_no``."""
    sort_cols = [as_column(expr).alias(f"_order{i}") for i, expr in enumerate(order_by)]
    top_df = df.orderBy(*order_by).limit(n)
    collected_df = top_df.agg(
        sort_array(collect_list(struct(*sort_cols, *df.columns))).alias("rows")
    )
    return collected_df.select(posexplode("rows")).select(
        *[col("col")[name].alias(name) for name in df.columns],
        (col("pos") + 1).alias("rank_no"),
    )


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank_no``."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= n)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    amount_cols: Sequence[str],
) -> DataFrame:
    """Add each amount column's sum over the group's preceding rows and over the whole group.

    The new columns are ``<amount>_before`` and ``<amount>_total``. Keys must not be null, and
    ``order_by`` must be unique within a group.

    Groups can be of any size: rows are range-partitioned evenly and summed within each partition.
    At most two groups per partition cross a partition boundary, so the offsets table is bounded by
    the number of partitions and is broadcast.
    """
    ranged_df = df.repartitionByRange(*keys, *order_by)
    partitioned_df = materialize(ranged_df.withColumn("_slice", spark_partition_id()))
    partition_keys = [*keys, "_slice"]

    local_window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    offsets_df = broadcast(
        _compute_partition_offsets(partitioned_df, keys, amount_cols)
    )
    sum_cols = {}
    for amount in amount_cols:
        sum_cols[f"{amount}_before"] = _sum_preceding(
            amount, local_window
        ) + _coalesce_zero(f"_earlier_{amount}")
        sum_cols[f"{amount}_total"] = coalesce(
            f"_whole_{amount}", _sum_over_partition(amount, local_window)
        )
    return (
        partitioned_df.join(offsets_df, partition_keys, "left")
        .withColumns(sum_cols)
        .select(*df.columns, *sum_cols)
    )


def rank_rows(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add a global 1-based ``rank_no``. ``order_by`` must be unique across the DataFrame."""
    keyed_df = df.withColumns({"_table": lit(0), "_one": lit(1)})
    counted_df = with_running_totals(keyed_df, ["_table"], order_by, ["_one"])
    return counted_df.select(*df.columns, (col("_one_before") + 1).alias("rank_no"))


def _compute_partition_offsets(
    partitioned_df: DataFrame, keys: Sequence[str], amount_cols: Sequence[str]
) -> DataFrame:
    """Compute preceding-partition sums and group totals for groups that span multiple partitions."""
    subtotals_df = partitioned_df.groupBy(*keys, "_slice").agg(
        *[F.sum(name).alias(name) for name in amount_cols]
    )
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    offsets_df = subtotals_df.select(
        *keys,
        "_slice",
        _sum_over_partition(lit(1), group_window).alias("_pieces"),
        *[
            _sum_preceding(name, group_window).alias(f"_earlier_{name}")
            for name in amount_cols
        ],
        *[
            _sum_over_partition(name, group_window).alias(f"_whole_{name}")
            for name in amount_cols
        ],
    )
    return offsets_df.filter(col("_pieces") > 1).drop("_pieces")


def _sum_preceding(amount: str, window: WindowSpec) -> Column:
    return _coalesce_zero(
        F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def _sum_over_partition(amount: ColumnOrName, window: WindowSpec) -> Column:
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.sum(amount).over(unbounded_window)


def _coalesce_zero(amount: ColumnOrName) -> Column:
    return coalesce(amount, lit(0))
