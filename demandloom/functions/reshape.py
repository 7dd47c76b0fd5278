"""Reshape between wide and long formats using a fixed list of column names."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    inline,
    lit,
    sort_array,
    struct,
    when,
)


def stack_columns(columns: Sequence[str]) -> Column:
    """Generate one (name, value) row per column. Unlike ``unpivot``, this preserves partitioning."""
    return inline(arrays_zip(lit(list(columns)), array(*columns)))


def pivot_aggregates(
    pivot_col: str,
    value_col: str,
    pivot_values: Mapping[str, Any],
    agg_func: Callable[[Column], Column],
) -> list[Column]:
    """Build one aggregate per entry of ``pivot_values``, which maps output names to pivot values.

    Unlike ``pivot``, this requires only one shuffle.
    """
    return [
        agg_func(when(col(pivot_col) == pivot_value, col(value_col))).alias(name)
        for name, pivot_value in pivot_values.items()
    ]


def collect_ordered_list(value_col: str, *order_by: str) -> Column:
    """Collect a group's values into an array sorted by ``order_by``. Group size must be bounded."""
    return sort_array(collect_list(struct(*order_by, col(value_col).alias("_item"))))[
        "_item"
    ]
