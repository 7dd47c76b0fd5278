"""Numeric expressions that handle nulls, NaN, infinities and constant columns."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    covar_pop,
    lit,
    regexp_extract,
    rint,
    sqrt,
    translate,
    trim,
    try_divide,
    var_pop,
    when,
)

from demandloom.functions import ColumnOrName, as_column

ROUNDING_TOLERANCE = 1e-9


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a value is finite. NaN is excluded because Spark orders it above infinity."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null so they don't propagate through aggregates."""
    return when(is_finite(value), as_column(value))


def total(value: ColumnOrName) -> Column:
    """Return a group's signed sum, treating null and non-finite values as 0."""
    return coalesce(F.sum(finite(value)), lit(0.0))


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Return the weighted mean of a group's non-null values, or null if there are none."""
    value = as_column(value)
    weight = as_column(weight)
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))


def array_sum(values: ColumnOrName) -> Column:
    """Sum array elements from left to right. Return null if any element is null."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or 0 if the ratio is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def zero_small_values(
    value: ColumnOrName, threshold: float = ROUNDING_TOLERANCE
) -> Column:
    """Zero out magnitudes below ``threshold``, which are rounding noise from summation order."""
    value = as_column(value)
    return when(F.abs(value) < threshold, 0.0).otherwise(value)


def round_for_ranking(value: ColumnOrName, decimals: int | None = 6) -> Column:
    """Round a value for ranking so that floating-point summation order doesn't break ties."""
    value = as_column(value)
    if decimals is None:
        return value
    scale = 10.0**decimals
    return rint(value * scale) / scale + 0.0


def has_variation(value: ColumnOrName, decimals: int | None = None) -> Column:
    """Check whether a group contains at least two distinct values."""
    return round_for_ranking(F.min(value), decimals) < round_for_ranking(
        F.max(value), decimals
    )


def pearson_corr(
    x: ColumnOrName, y: ColumnOrName, decimals: int | None = None
) -> Column:
    """Return a group's correlation over non-null pairs, or null if either column is constant.

    The built-in ``corr`` raises on a constant column in ANSI mode.
    """
    x, y = as_column(x), as_column(y)
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    correlation = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    return when(
        has_variation(x, decimals) & has_variation(y, decimals),
        clamp(correlation, -1.0, 1.0),
    )


def parse_decimal_point(text: ColumnOrName) -> Column:
    """Parse a number with an optional minus sign and decimal point. Return null if invalid."""
    trimmed = trim(text)
    return finite(when(trimmed.rlike(r"\A-?\d+(\.\d+)?\z"), trimmed).try_cast("double"))


def parse_decimal_comma(text: ColumnOrName) -> Column:
    """Parse a number with a decimal comma and optional thousands separators, e.g. ``-1.234,5``."""
    return parse_decimal_point(translate(text, ",.", "."))


def parse_integer(text: ColumnOrName, integer_type: str) -> Column:
    """Parse an integer such as ``07`` or ``2021.0``. Return null on invalid input or overflow."""
    return regexp_extract(trim(text), r"\A(-?\d+)(\.0+)?\z", 1).try_cast(integer_type)
