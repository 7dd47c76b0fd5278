"""Helpers for passing input columns through an operator without column name collisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    least,
    lit,
    lpad,
    make_valid_utf8,
    sequence,
    struct,
    unhex,
    xxhash64,
)

from demandloom.session import get_shuffle_partitions
from demandloom.sources.storage import materialize

KeepColumns = Sequence[str] | None


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def text_of(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(column(name)), lit(""))


def pack_columns(df: DataFrame, keep: KeepColumns, **derived_cols: Column) -> DataFrame:
    """Pack the ``keep`` columns (all if None) into a ``row`` struct and add the derived columns."""
    row_struct = struct(*map(column, df.columns if keep is None else keep))
    return df.select(
        row_struct.alias("row"),
        *[expr.alias(name) for name, expr in derived_cols.items()],
    )


def identity(df: DataFrame) -> Column:
    """Compute a 128-bit row hash that identifies rows that are equal in every column."""
    hash_inputs = [
        expr for c in map(column, df.columns) for expr in (c.cast("string"), c.isNull())
    ]
    hex_hashes = [
        lpad(F.hex(xxhash64(lit(salt), *hash_inputs)), 16, "0") for salt in range(2)
    ]
    return unhex(concat(*hex_hashes))


def repeat_rows(
    df: DataFrame, copies_df: DataFrame, chunk_size: int = 10_000
) -> DataFrame:
    """Emit each distinct row of a stored table ``copies`` times, matched on its ``identity`` hash.

    This applies decisions computed on narrow tables with a single shuffle of the wide rows. Rows
    are deduplicated before the shuffle to avoid hot keys. If a row needs more than ``chunk_size``
    copies, a second shuffle distributes them across partitions in chunks.
    """
    copies_df = materialize(copies_df.filter(col("copies") > 0))
    distinct_df = pack_columns(df, None, identity=identity(df)).dropDuplicates(
        ["identity"]
    )
    selected_df = distinct_df.join(copies_df, "identity")
    if copies_df.filter(col("copies") > chunk_size).count():
        chunk_starts = explode(sequence(lit(0), col("copies") - 1, lit(chunk_size)))
        chunks_df = selected_df.withColumn("done", chunk_starts)
        chunks_df = chunks_df.repartition(
            get_shuffle_partitions(df.sparkSession), "identity", "done"
        )
        selected_df = chunks_df.withColumn(
            "copies", least(col("copies") - col("done"), lit(chunk_size))
        )
    return unpack_columns(
        selected_df.select("row", explode(sequence(lit(1), "copies")))
    )


def unpack_columns(
    packed_df: DataFrame, *col_names: str, **derived_cols: Column
) -> DataFrame:
    """Unpack ``row`` and append the named and derived columns, which override same-named fields."""
    result_cols = {**{name: col(name) for name in col_names}, **derived_cols}
    passthrough_cols = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return packed_df.select(
        *[col("row").getField(name).alias(name) for name in passthrough_cols],
        *[expr.alias(name) for name, expr in result_cols.items()],
    )
