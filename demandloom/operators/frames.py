"""DataFrame helpers for bounded collects, local relations, labelled unions and repartitioning."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_TASK = 500_000


def collect_bounded(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect a DataFrame of bounded size as an Arrow table, raising if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"Expected at most {max_rows} rows of {', '.join(df.columns)}")
    return table


def to_local_relation(df: DataFrame, max_rows: int) -> DataFrame:
    """Evaluate a bounded DataFrame once and return it as a local relation, ready to broadcast."""
    return df.sparkSession.createDataFrame(collect_bounded(df, max_rows), df.schema)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small local relation via Arrow, avoiding the Python task a plain list would need."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union tables by column name, recording each row's source table in ``label_col``."""
    labelled_dfs = [
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, to parallelize expensive parsing."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def repartition_by_size(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition a large DataFrame by ``keys``, scaling the partition count with the row count.

    This keeps per-task memory bounded for aggregations, sorts and windows on these keys.
    """
    n_partitions = math.ceil(df.count() / ROWS_PER_TASK)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if n_partitions <= 1
        else df.repartition(max(n_partitions, parallelism), *keys)
    )
