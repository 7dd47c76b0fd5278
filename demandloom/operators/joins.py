"""Lookup joins for large fact tables that handle any lookup size and skewed join keys."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    assert_true,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    contains,
    count,
    explode,
    first,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    substring_index,
    to_json,
    transform,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from demandloom.operators.frames import create_literal_df
from demandloom.session import get_shuffle_partitions
from demandloom.sources.storage import materialize

# With this many hash buckets per task, salting replicates at most 1/8 of a uniform lookup.
_BUCKETS_PER_TASK = 16
# Target decoded size of the lookup partition that each task holds as a hash table.
_HASHED_BYTES_PER_TASK = 32 << 20
_SEPARATOR = "\x1f"

FACT_COUNT_COLUMN = "_n_facts"


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    count_on: DataFrame | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Join facts to a lookup with one row per key, as a left, inner, semi or anti join.

    The lookup is materialized and, if its size is within ``spark.sql.autoBroadcastJoinThreshold``,
    broadcast to avoid shuffling the facts. Otherwise both sides are shuffled and hot keys salted.

    When chaining lookups, pass the original facts as ``count_on`` so that skew detection does not
    recompute the earlier joins. If they are already counted by key, supply those counts in
    ``FACT_COUNT_COLUMN``.

    With ``hashed``, a lookup too large to broadcast uses a shuffle hash join with partitions that
    fit in memory, so the facts are streamed without sorting or spilling.
    """
    if not lookup.isLocal():
        lookup = materialize(lookup)
    if can_broadcast(lookup):
        return facts.join(broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, how, count_on, hashed)


def join_monthly_lookup(
    facts: DataFrame, lookup: DataFrame, key: str, time_col: str = "periodo"
) -> DataFrame:
    """Join a lookup that has one row per key and month, with fact counts in ``FACT_COUNT_COLUMN``.

    The month comparison is null-safe, so a single join adds both dated and undated attributes
    without recounting the facts.
    """
    month = coalesce(unix_date(time_col), lit(-(2**31)))
    lookup = materialize(lookup.withColumn("_month", month).drop(time_col))
    keyed_df = facts.withColumn("_month", month)
    return lookup_join(
        keyed_df, lookup.drop(FACT_COUNT_COLUMN), [key, "_month"], count_on=lookup
    ).drop("_month")


def can_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame's decoded size is within the broadcast threshold.

    File size is unreliable because dictionary encoding stores repeated values only once.
    """
    threshold = _get_broadcast_threshold(df.sparkSession)
    return threshold >= 0 and _estimate_table_bytes(df) <= threshold


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    count_on: DataFrame | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Run a shuffle join, salting hot keys (including null) in proportion to their row counts.

    One pass over the key columns counts the facts per hash bucket. Only lookup rows in skewed
    buckets are replicated. The salt is derived from the input partition ID, so it also splits
    identical rows and is stable across task retries. The lookup is never broadcast, regardless of
    its file size.
    """
    spark = facts.sparkSession
    n_partitions = get_shuffle_partitions(spark)
    if hashed:
        n_partitions = max(
            n_partitions,
            math.ceil(_estimate_table_bytes(lookup) / _HASHED_BYTES_PER_TASK),
        )

    def shuffle_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if hashed:
            left = left.repartition(n_partitions, *on)
            right = right.repartition(n_partitions, *on)
        return left.join(right.hint("shuffle_hash" if hashed else "merge"), on, how)

    typed_keys = [col(key).cast(facts.schema[key].dataType) for key in keys]
    bucket = pmod(xxhash64(*typed_keys), lit(n_partitions * _BUCKETS_PER_TASK))

    weight = (
        col(FACT_COUNT_COLUMN)
        if count_on and FACT_COUNT_COLUMN in count_on.columns
        else lit(1)
    )
    bucket_counts = dict(
        (count_on or facts).groupBy(bucket).agg(F.sum(weight)).collect()
    )
    target_rows = max(sum(bucket_counts.values()) / n_partitions, 1)
    salt_counts = {
        key: math.ceil(n / target_rows)
        for key, n in bucket_counts.items()
        if n > target_rows
    }
    if not salt_counts:
        return shuffle_join(facts, lookup, list(keys))
    hot_buckets_df = create_literal_df(
        spark, list(salt_counts.items()), "_bucket long, _splits int"
    )

    def add_salt_counts(df: DataFrame) -> DataFrame:
        bucketed_df = df.withColumn("_bucket", bucket).join(
            broadcast(hot_buckets_df), "_bucket", "left"
        )
        return bucketed_df.fillna({"_splits": 1}).drop("_bucket")

    salted_facts_df = add_salt_counts(facts).withColumn(
        "_salt", pmod(spark_partition_id(), "_splits")
    )
    salt_values = explode(sequence(lit(0), col("_splits") - 1))
    salted_lookup_df = (
        add_salt_counts(lookup).withColumn("_salt", salt_values).drop("_splits")
    )
    return shuffle_join(salted_facts_df, salted_lookup_df, [*keys, "_salt"]).drop(
        "_salt", "_splits"
    )


def join_with_packed_strings(
    facts: DataFrame, keys: Sequence[str], join_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``join_fn`` with the non-key string columns packed into one to reduce shuffle size.

    Packing saves each string's offset and padding. Rows where any string is null or contains the
    separator fall back to a struct of the original values.
    """
    string_cols = [
        name for name, dtype in facts.dtypes if dtype == "string" and name not in keys
    ]
    if len(string_cols) < 3:
        return join_fn(facts)
    is_packable = contains(concat(*string_cols), lit(_SEPARATOR)).eqNullSafe(False)
    encoded_cols = {
        "_packed": when(is_packable, concat_ws(_SEPARATOR, *string_cols)),
        "_loose": when(~is_packable, struct(*string_cols)),
    }
    joined_df = join_fn(facts.withColumns(encoded_cols).drop(*string_cols))

    def unpack_column(name: str) -> Column:
        prefix = substring_index("_packed", _SEPARATOR, string_cols.index(name) + 1)
        return coalesce(substring_index(prefix, _SEPARATOR, -1), col("_loose")[name])

    added_cols = [
        name
        for name in joined_df.columns
        if name not in (*facts.columns, *encoded_cols)
    ]
    unpacked_df = joined_df.withColumns(
        {name: unpack_column(name) for name in string_cols}
    )
    return unpacked_df.select(*facts.columns, *added_cols)


def assert_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the lookup with a check that fails the job on duplicate keys, preventing join fan-out."""
    value_cols = [name for name in df.columns if name not in keys]
    counted_df = df.groupBy(*keys).agg(
        count("*").alias("_copies"), *[first(name).alias(name) for name in value_cols]
    )
    error_message = concat(lit("Repeated lookup key "), to_json(struct(*keys)))
    validated_df = counted_df.filter(
        assert_true(col("_copies") == 1, error_message).isNull()
    )
    return validated_df.select(df.columns)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def _estimate_table_bytes(df: DataFrame) -> int:
    return (
        df.agg(F.sum(_estimate_decoded_bytes(struct("*"), df.schema))).collect()[0][0]
        or 0
    )


def _estimate_decoded_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate size as eight bytes per value, as in Spark's row format, plus variable-length data."""
    if isinstance(dtype, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(dtype, StructType):
        payload_bytes = sum(
            (_estimate_decoded_bytes(value[f.name], f.dataType) for f in dtype), lit(0)
        )
    elif isinstance(dtype, ArrayType):
        sizes = transform(
            value, lambda element: _estimate_decoded_bytes(element, dtype.elementType)
        )
        payload_bytes = aggregate(
            sizes, lit(0).cast("long"), lambda total, size: total + size
        )
    elif isinstance(dtype, MapType):
        payload_bytes = _estimate_decoded_bytes(
            map_keys(value), ArrayType(dtype.keyType)
        )
        payload_bytes += _estimate_decoded_bytes(
            map_values(value), ArrayType(dtype.valueType)
        )
    else:
        return lit(8)
    return 8 + coalesce(payload_bytes.cast("long"), lit(0))
