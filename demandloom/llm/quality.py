"""Document quality filtering with adaptive thresholds per language and source.

Signal distributions vary: German words are long, and source code is full of symbols. Each document
is therefore compared with the quartiles of its cohort (documents of the same language and source).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
)

from demandloom.llm import sketches
from demandloom.llm.batches import (
    factorize,
    offsets_to_row_indices,
    row_sums,
    sliced_udf,
    split_words,
    to_struct_array,
)
from demandloom.llm.rows import (
    KeepColumns,
    column,
    pack_columns,
    text_of,
    unpack_columns,
)
from demandloom.operators.joins import lookup_join
from demandloom.sources.storage import materialize

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capital_words",
    "n_letterless_words",
    "n_stutter_words",
)
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8


class Signal(NamedTuple):
    """A ratio of two counts. ``min_spread`` is a floor on the spread for low-variance cohorts."""

    part: str
    whole: str
    min_spread: float
    low_is_bad: bool = False


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 0.6, low_is_bad=True),
    "symbols": Signal("n_symbols", "n_words", 0.04),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", 0.13),
    "capitals": Signal("n_capital_words", "n_words", 0.08),
    "letterless_words": Signal("n_letterless_words", "n_words", 0.1),
    "stutter": Signal("n_stutter_words", "n_words", 0.06),
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A document fails the base checks if it has fewer than ``min_words`` words or more than
    ``max_repeat_percent`` of them are in repeated passages. For the remaining documents, each
    signal may deviate from its cohort's median by up to ``tolerance`` times the spread. A cohort
    with fewer than ``min_cohort`` such documents falls back to its language's limits, or to the
    corpus-wide limits if the language is also too small.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    tolerance: float = 4.0
    min_cohort: int = 50


def judge_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    history: DataFrame | None = None,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    keep: KeepColumns = None,
) -> DataFrame:
    """Add ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``outliers`` (out-of-range signals).

    ``history`` is the ``build_signal_sketches`` output of earlier batches and is merged with this
    batch's sketches. Null text is treated as empty and fails the base checks. A null language or
    source is a regular grouping value. Duplicate rows are each counted and get the same result.
    Limits are inclusive.
    """
    metrics_df = materialize(
        _compute_quality_metrics(docs, rules, text, lang, source, keep)
    )
    return unpack_columns(
        _apply_quality_rules(metrics_df, rules, history),
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "outliers",
    )


def filter_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    history: DataFrame | None = None,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
) -> DataFrame:
    """Return the rows that pass ``judge_quality``, with the input columns unchanged."""
    metrics_df = materialize(
        _compute_quality_metrics(docs, rules, text, lang, source, None)
    )
    return unpack_columns(
        _apply_quality_rules(metrics_df, rules, history).filter("kept")
    )


def build_signal_sketches(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
) -> DataFrame:
    """Build a quantile sketch per language, source and signal. Outputs can safely be unioned."""
    return _sketch_metrics(
        _compute_quality_metrics(docs, rules, text, lang, source, None)
    )


def compute_cohort_limits(
    sketches_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per ``cohort``, with ``limits`` as an array of (signal, low, high) structs."""
    scopes = array(
        _cohort_join_key("lang", "source"), _cohort_join_key("lang"), _cohort_join_key()
    )
    keys = ["scope", "signal"]
    merged_df = sketches.merge(sketches_df.withColumn("scope", explode(scopes)), keys)
    quartiles_df = sketches.estimate_quantiles(
        merged_df, keys, {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
    eligible_df = quartiles_df.filter(
        (col("n") >= rules.min_cohort) | (col("scope") == _cohort_join_key())
    )
    bounds = sort_array(collect_list(_outlier_bounds(rules.tolerance))).alias("fences")
    scope_bounds_df = materialize(eligible_df.groupBy("scope").agg(bounds))

    cohorts_df = sketches_df.select("lang", "source").distinct()
    cohort_scopes_df = cohorts_df.select(
        scopes[0].alias("cohort"), posexplode(scopes).alias("rank", "scope")
    )
    candidates_df = lookup_join(cohort_scopes_df, scope_bounds_df, ["scope"], "inner")
    return candidates_df.groupBy("cohort").agg(min_by("fences", "rank").alias("limits"))


def _outlier_bounds(tolerance: float) -> Column:
    """Build a struct with a signal's lower and upper outlier bounds.

    The spread is twice the smaller median-to-quartile distance, so outliers on one side cannot
    inflate it.
    """
    signal, median = col("signal"), col("median")
    min_spreads = map_from_arrays(
        lit([*SIGNALS]), lit([spec.min_spread for spec in SIGNALS.values()])
    )
    spread = greatest(
        2 * least(median - col("q1"), col("q3") - median), min_spreads[signal]
    )
    is_two_sided = signal.isin(
        [name for name, spec in SIGNALS.items() if spec.low_is_bad]
    )
    lower_bound = when(is_two_sided, median - tolerance * spread).otherwise(0.0)
    return struct(
        signal, lower_bound.alias("low"), (median + tolerance * spread).alias("high")
    )


def _cohort_join_key(*col_names: str) -> Column:
    """Build a null-safe join key for a cohort, a language or the whole corpus."""
    return to_json(array(*col_names).cast("array<string>"))


def _signal_values() -> Column:
    ratios = [try_divide(signal.part, signal.whole) for signal in SIGNALS.values()]
    return map_from_arrays(lit([*SIGNALS]), array(*ratios))


def _compute_quality_metrics(
    docs: DataFrame,
    rules: QualityRules,
    text: str,
    lang: str,
    source: str,
    keep: KeepColumns,
) -> DataFrame:
    counts_udf = sliced_udf(
        _count_signals, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )
    cohort_cols = {
        "lang": column(lang).cast("string"),
        "source": column(source).cast("string"),
    }
    counts_df = pack_columns(
        docs, keep, **cohort_cols, counts=counts_udf(text_of(text))
    )
    is_too_short = col("n_words") < rules.min_words
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return counts_df.select("row", *cohort_cols, "counts.*").withColumn(
        "base_failed", is_too_short | is_repetitive
    )


def _sketch_metrics(metrics_df: DataFrame) -> DataFrame:
    signal_values = explode(_signal_values()).alias("signal", "value")
    passed_df = metrics_df.filter(~col("base_failed")).select(
        "lang", "source", signal_values
    )
    return sketches.build_sketches(passed_df, ["lang", "source", "signal"], "value")


def _apply_quality_rules(
    metrics_df: DataFrame, rules: QualityRules, history: DataFrame | None
) -> DataFrame:
    sketches_df = _sketch_metrics(metrics_df)
    sketches_df = materialize(
        sketches_df if history is None else sketches_df.unionByName(history)
    )
    signals_df = metrics_df.withColumns(
        {"cohort": _cohort_join_key("lang", "source"), "values": _signal_values()}
    )
    joined_df = lookup_join(
        signals_df, compute_cohort_limits(sketches_df, rules), ["cohort"]
    )
    violations = F.filter(
        "limits",
        lambda limit: ~col("values")[limit.signal].between(limit.low, limit.high),
    )
    flagged_df = joined_df.withColumn(
        "outliers", coalesce(violations.getField("signal"), array())
    )
    return flagged_df.withColumn("kept", ~col("base_failed") & (size("outliers") == 0))


def _count_signals(texts: pa.Array) -> pa.Array:
    words, offsets = split_words(texts)
    word_ids, distinct_words = factorize(words)
    row_indices = offsets_to_row_indices(offsets)
    row_word_ids = row_indices * len(distinct_words) + word_ids

    def sum_per_text(per_distinct_word: pa.Array) -> np.ndarray:
        return row_sums(
            per_distinct_word.to_numpy(zero_copy_only=False)[word_ids], offsets
        )

    n_lines, n_distinct_lines = _count_lines(texts)
    return to_struct_array(
        n_words=np.diff(offsets),
        word_chars=sum_per_text(pc.utf8_length(distinct_words)),
        n_symbols=sum_per_text(
            pc.count_substring_regex(distinct_words, SYMBOL_PATTERN)
        ),
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=row_sums(_in_repeated_window(row_word_ids), offsets),
        n_lines=n_lines,
        n_capital_words=sum_per_text(pc.utf8_is_upper(distinct_words)),
        n_letterless_words=sum_per_text(
            pc.invert(pc.match_substring_regex(distinct_words, r"\pL"))
        ),
        n_stutter_words=row_sums(np.diff(row_word_ids, prepend=-1) == 0, offsets),
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = pc.split_pattern(texts, "\n")
    is_non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.values)).to_numpy() > 0
    )
    row_indices = offsets_to_row_indices(lines.offsets.to_numpy())[is_non_blank]
    distinct_line_rows = (
        np.unique(row_indices << 32 | factorize(lines.values)[0][is_non_blank]) >> 32
    )
    return np.bincount(row_indices, minlength=len(texts)), np.bincount(
        distinct_line_rows, minlength=len(texts)
    )


def _in_repeated_window(word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once.

    Windows get collision-free IDs through prefix doubling. Word IDs are never shared between texts,
    so a window that crosses a text boundary is never repeated.
    """
    window_ids, width = factorize(word_ids)[0], 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        window_ids = factorize(
            window_ids[:-step].astype(np.int64) << 32 | window_ids[step:]
        )[0]
        width += step
    repeat_starts = np.flatnonzero(np.bincount(window_ids)[window_ids] > 1)
    is_covered = np.zeros(len(word_ids), bool)
    for shift in range(REPEAT_WINDOW):
        is_covered[repeat_starts + shift] = True
    return is_covered
