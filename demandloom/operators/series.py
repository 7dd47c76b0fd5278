"""Monthly time series operators: gap filling, horizon expansion and batched NumPy execution."""

from __future__ import annotations

import datetime
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_if,
    explode,
    explode_outer,
    flatten,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from demandloom.functions.dates import add_periods, month_diff
from demandloom.functions.reshape import collect_ordered_list
from demandloom.session import get_shuffle_partitions

# Series per NumPy call: large enough to amortize Python overhead, small enough for the CPU cache.
_BLOCK_SIZE = 64


class MonthSpan(NamedTuple):
    """The first and last month of a table. Both are ``None`` if it is empty."""

    first: datetime.date | None
    last: datetime.date | None

    @property
    def start(self) -> Column:
        """The first month as a date literal."""
        return lit(self.first).cast("date")

    @property
    def end(self) -> Column:
        """The last month as a date literal."""
        return lit(self.last).cast("date")


def get_month_span(df: DataFrame, time: str = "periodo") -> MonthSpan:
    """Return the first and last month in the DataFrame."""
    return MonthSpan(*df.agg(F.min(time), F.max(time)).first())


def repartition_by_series(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by series key so that downstream windows and aggregations share one shuffle.

    The partition count is explicit because the work is CPU-heavy relative to the data size, and
    adaptive query execution would otherwise coalesce it into a few partitions.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def fill_missing_months(
    monthly: DataFrame,
    keys: Sequence[str],
    defaults: Mapping[str, Any],
    span: MonthSpan | None = None,
    time: str = "periodo",
) -> DataFrame:
    """Return a row per series and month, over the series' own date range or ``span`` if given.

    In added rows, columns take their value from ``defaults`` or are null. Each row is exploded
    into the missing months that follow it, which avoids a join with a calendar table.
    """
    window = Window.partitionBy(*keys).orderBy(time)
    min_offset, max_offset = lit(0), lit(0)
    if span is not None:
        is_first = lag(time).over(window).isNull()
        min_offset = when(
            is_first, least(month_diff(time, span.start), min_offset)
        ).otherwise(0)
        max_offset = greatest(month_diff(time, span.end), max_offset)
    max_offset = coalesce(month_diff(time, lead(time).over(window)) - 1, max_offset)

    def fill_column(name: str) -> Column:
        if name in keys:
            return col(name)
        if name == time:
            return add_months(time, "_offset").alias(time)
        return (
            when(col("_offset") == 0, col(name))
            .otherwise(defaults.get(name))
            .alias(name)
        )

    filled = (
        repartition_by_series(monthly, keys)
        .withColumn("_offsets", sequence(min_offset, max_offset))
        .withColumn("_offset", explode_outer("_offsets"))
        .select([fill_column(name) for name in monthly.columns])
    )
    return (
        filled
        if span is None
        else filled.where(col(time).between(span.start, span.end))
    )


def filter_eligible_series(
    series: DataFrame, keys: Sequence[str], condition: Column, min_rows: int
) -> DataFrame:
    """Keep the series in which at least ``min_rows`` rows satisfy ``condition``."""
    with_counts = series.withColumn(
        "_counted", count_if(condition).over(Window.partitionBy(*keys))
    )
    return with_counts.where(col("_counted") >= min_rows).drop("_counted")


def explode_horizon(
    origins: DataFrame, horizon: int, time: str, unit: str
) -> DataFrame:
    """Explode each row into the next ``horizon`` days or months, numbered by ``step``."""
    if horizon < 1:
        raise ValueError("The horizon must be at least one step")
    exploded = origins.withColumn("step", explode(sequence(lit(1), lit(horizon))))
    return exploded.withColumn(time, add_periods(time, "step", unit))


def map_series(
    series: DataFrame,
    keys: Sequence[str],
    kernel: Callable[..., Mapping[str, np.ndarray]],
    schema: str,
    value: str = "qty",
    time: str = "periodo",
    extra_inputs: DataFrame | None = None,
) -> DataFrame:
    """Apply a NumPy function to gap-free monthly series, batched by series length.

    Each series is collected into one row. An array-typed ``value`` is flattened in time order.
    ``kernel`` receives a matrix with one series per row and returns an array per ``schema`` column.
    The arrays are broadcast to shape (series, result rows), and NaN becomes null. ``extra_inputs``
    must have at most one row per key, and its non-key columns are passed to the kernel as
    list-valued keyword arguments. The output also includes the keys and, in ``time``, the first
    month of each series.
    """
    packed = repartition_by_series(series.select(*keys, time, value), keys).groupBy(
        *keys
    )
    values = collect_ordered_list(value, time)
    if isinstance(series.schema[value].dataType, ArrayType):
        values = flatten(values)
    packed = packed.agg(F.min(time).alias(time), values.alias("_values"))
    extra_cols = []
    if extra_inputs is not None:
        packed = packed.join(extra_inputs, list(keys), "left")
        extra_cols = [name for name in extra_inputs.columns if name not in keys]
    id_cols = [*keys, time]
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def apply_kernel(batches):
        for batch in batches:
            for block in _iter_equal_length_blocks(batch):
                matrix = block["_values"].flatten().to_numpy(zero_copy_only=False)
                kwargs = {name: block[name].to_pylist() for name in extra_cols}
                outputs = kernel(
                    matrix.reshape(block.num_rows, -1).astype(float), **kwargs
                )
                yield _build_result_batch(block.select(id_cols), outputs, arrow_schema)

    return packed.mapInArrow(
        apply_kernel,
        StructType(packed.select(id_cols).schema.fields + result_schema.fields),
    )


def _iter_equal_length_blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    lengths = batch["_values"].value_lengths().to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        for start in range(0, len(indices), _BLOCK_SIZE):
            yield batch.take(indices[start : start + _BLOCK_SIZE])


def _build_result_batch(
    id_batch: pa.RecordBatch, outputs: Mapping[str, np.ndarray], schema: pa.Schema
) -> pa.RecordBatch:
    series_indices, *columns = np.broadcast_arrays(
        np.arange(id_batch.num_rows)[:, None], *[outputs[name] for name in schema.names]
    )
    result = id_batch.take(series_indices.ravel())
    for field, values in zip(schema, columns):
        result = result.append_column(
            field, pa.array(values.ravel(), field.type, from_pandas=True)
        )
    return result
