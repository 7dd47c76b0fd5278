"""Mix sources to target weights using systematic sampling (Madow, 1949).

A source's documents are assigned consecutive intervals, each as long as its expected copy count.
The intervals are shifted by one random offset, and a document is sampled once per integer in its
interval. Documents are sorted by size, so each source deviates from its target by less than the
size of its largest document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nanvl,
    pmod,
    regexp_count,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from demandloom.llm.rows import (
    KeepColumns,
    column,
    identity,
    pack_columns,
    repeat_rows,
    unpack_columns,
)
from demandloom.operators.joins import lookup_join, assert_unique_keys
from demandloom.operators.ordering import rank_rows, with_running_totals
from demandloom.sources.storage import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Interval lengths are integer multiples of 1 / _COPY_SCALE, so their sums are exact in any order.
_COPY_SCALE = 1 << 24


@dataclass(frozen=True)
class MixConfig:
    """The mix targets ``volume`` times the corpus word count, with each source capped at
    ``max_epochs`` epochs. Any shortfall is redistributed among the other sources by weight.
    """

    volume: float = 1.5
    max_epochs: float = 2.0
    seed: int = 42


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    keep: KeepColumns = None,
) -> DataFrame:
    """Add each document's ``size`` in words, ``source_size``, ``target``, ``taken`` and ``copies``.

    ``weights`` has one (``source``, ``weight``) row per source; null is a valid source. Sources
    with no positive weight or no words get a target of 0. A null text has size 0. Duplicate rows
    are sampled separately. The key may be null and is only used to break size ties randomly.
    """
    rows = _with_word_counts(docs, config, key, text, source, keep)
    planned = rows.select("row", "row_no").join(
        _sample_copy_counts(rows, weights, config), "row_no"
    )
    planned = planned.withColumn("taken", col("copies") * col("size"))
    return unpack_columns(planned, "size", "source_size", "target", "taken", "copies")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Repeat each row by its ``plan_mix`` copy count, leaving its columns unchanged.

    ``docs`` is read twice and should be materialized.
    """
    copy_counts = _sample_copy_counts(
        _with_word_counts(docs, config, key, text, source, [key]), weights, config
    )
    return repeat_rows(
        docs, copy_counts.groupBy("identity").agg(F.sum("copies").alias("copies"))
    )


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sources = materialize(docs.select(column(source).alias("source")).distinct())
    ranked = rank_rows(sources, [col("source").asc_nulls_last()])
    cycle_index = ((col("rank_no") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", lit([float(weight) for weight in cycle])[cycle_index].alias("weight")
    )


def _with_word_counts(
    docs: DataFrame,
    config: MixConfig,
    key: str,
    text: str,
    source: str,
    keep: KeepColumns,
) -> DataFrame:
    """Add word counts and sampling keys, materialized so ``row_no`` is stable across task retries."""
    packed = pack_columns(
        docs,
        keep,
        pool=_null_safe_source_key(column(source)),
        size=coalesce(regexp_count(column(text), lit(WORD_PATTERN)), lit(0)).cast(
            "long"
        ),
        lot=xxhash64(lit(config.seed), column(key), column(text)),
        identity=identity(docs),
    )
    return materialize(packed.withColumn("row_no", monotonically_increasing_id()))


def _null_safe_source_key(source: Column) -> Column:
    """Encode a source as a non-null join key."""
    return to_json(array(source.cast("string")))


def _sample_copy_counts(
    rows: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Sample ``copies`` for each ``row_no``. The sort is distributed and excludes the row payload."""
    with_targets = lookup_join(
        rows.drop("row"), _compute_source_targets(rows, weights, config), ["pool"]
    )
    epochs = coalesce(try_divide("target", "source_size"), lit(0.0))
    with_expected = with_targets.withColumn(
        "expected", F.round(epochs * _COPY_SCALE).cast("long")
    )
    cumulative = with_running_totals(
        with_expected, ["pool"], ["size", "lot", "identity", "row_no"], ["expected"]
    )
    offset = pmod(xxhash64(lit(config.seed), "pool"), lit(_COPY_SCALE))
    remainder = (col("expected_before") + offset) % _COPY_SCALE
    return cumulative.withColumn(
        "copies", floor((remainder + col("expected")) / _COPY_SCALE)
    )


def _compute_source_targets(
    rows: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's ``source_size`` and ``target`` with the water-filling algorithm.

    Sources saturate in order of capacity per unit weight. For each source, assuming that all earlier
    ones are saturated gives a candidate level (words per unit weight) for the rest. The actual level
    is the maximum candidate.
    """
    sizes = rows.groupBy("pool").agg(F.sum("size").alias("source_size"))
    source_weights = assert_unique_keys(
        weights.select(_null_safe_source_key(col("source")).alias("pool"), "weight"),
        ["pool"],
    )
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    capacity = when(weight > 0, config.max_epochs * col("source_size")).otherwise(0.0)
    derived_columns = {"weight": weight, "supply": capacity, "corpus": lit(0)}
    sources = materialize(
        sizes.join(source_weights, "pool", "left").withColumns(derived_columns)
    )

    saturation_order = [try_divide("supply", "weight"), "pool"]
    cumulative = with_running_totals(
        sources, ["corpus"], saturation_order, ["source_size", "supply", "weight"]
    )
    remaining_words = config.volume * col("source_size_total") - col("supply_before")
    candidate_levels = try_divide(
        remaining_words, col("weight_total") - col("weight_before")
    )
    level = cumulative.agg(F.max(candidate_levels)).first()[0] or 0.0
    target = least("supply", level * col("weight"))
    return sources.select("pool", "source_size", target.alias("target"))
