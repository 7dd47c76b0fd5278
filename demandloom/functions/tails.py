"""Survival functions for the chi-squared, F and studentized range distributions.

Spark SQL has no built-in equivalents. They run on rows already aggregated to one test statistic each.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, log, pandas_udf

from demandloom.functions import ColumnOrName, as_column
from demandloom.functions.numbers import zero_small_values

MIN_P_VALUE = 1e-300


def chi2_p_value(statistic: ColumnOrName, dof: int) -> Column:
    """Return the chi-squared p-value. Even degrees of freedom use a finite sum in the JVM."""
    if dof % 2:

        @pandas_udf("double")
        def chi2_sf_udf(values: pd.Series) -> pd.Series:
            return pd.Series(chi2_sf(values.to_numpy(float), dof))

        return chi2_sf_udf(statistic)
    half_stat = as_column(statistic) / 2
    series = lit(1.0)
    for term in range(dof // 2 - 1, 0, -1):
        series = 1 + series * half_stat / term
    return zero_small_values(exp(log(series) - half_stat), MIN_P_VALUE)


def f_p_value(
    statistic: ColumnOrName, dof_between: ColumnOrName, dof_within: ColumnOrName
) -> Column:
    """Return the F-test p-value for the given degrees of freedom."""

    @pandas_udf("double")
    def f_sf_udf(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
        return pd.Series(
            f_sf(f.to_numpy(float), d1.to_numpy(float), d2.to_numpy(float))
        )

    return f_sf_udf(statistic, dof_between, dof_within)


def studentized_range_test(
    statistic: ColumnOrName, n_groups: ColumnOrName, dof: ColumnOrName, alpha: float
) -> Column:
    """Return the studentized range p-value (``tail``) and the ``critical`` value at ``alpha``."""

    @pandas_udf("tail double, critical double")
    def studentized_range_udf(
        q: pd.Series, k: pd.Series, nu: pd.Series
    ) -> pd.DataFrame:
        result = pd.DataFrame({"tail": np.nan, "critical": np.nan}, index=q.index)
        for shape_params, q_values in q.dropna().groupby([k, nu]):
            sf = make_studentized_range_sf(*shape_params)
            result.loc[q_values.index, "tail"] = sf(q_values.to_numpy())
            result.loc[q_values.index, "critical"] = _find_critical_value(sf, alpha)
        return result

    return studentized_range_udf(statistic, n_groups, dof)


def chi2_sf(statistic: np.ndarray, dof: int) -> np.ndarray:
    """Compute the chi-squared upper tail as a finite Poisson sum, plus a normal tail for odd ``dof``."""
    half_stat = np.maximum(statistic / 2, MIN_P_VALUE)
    p_values = (
        _elementwise(math.erfc, np.sqrt(half_stat))
        if dof % 2
        else np.zeros_like(half_stat)
    )
    for power in np.arange(dof % 2 / 2, dof / 2):
        p_values += np.exp(
            power * np.log(half_stat) - half_stat - math.lgamma(power + 1)
        )
    return np.where(p_values < MIN_P_VALUE, 0.0, np.minimum(p_values, 1.0))


def f_sf(statistic: np.ndarray, dof_between, dof_within) -> np.ndarray:
    """Compute the F survival function using the regularized incomplete beta function."""
    # Cap the degrees of freedom at 1e9: the distribution has converged, but rounding error grows.
    f, b, a = np.broadcast_arrays(
        statistic, dof_between / 2, np.minimum(dof_within, 1e9) / 2
    )
    p_values = np.full(f.shape, np.nan)
    is_valid = np.isfinite(f) & (a > 0) & (b > 0)
    a, b = a[is_valid], b[is_valid]
    odds = np.maximum(f[is_valid] * b / a, MIN_P_VALUE)
    x, one_minus_x = 1 / (1 + odds), odds / (1 + odds)
    log_prefactor = b * np.log(odds) - (a + b) * np.log1p(odds) - _log_beta(a, b)
    # The continued fraction converges quickly only below the mode; use symmetry above it.
    use_direct = x < (a + 1) / (a + b + 2)
    a, b, x = (
        np.where(use_direct, a, b),
        np.where(use_direct, b, a),
        np.where(use_direct, x, one_minus_x),
    )
    incomplete_beta = np.exp(
        log_prefactor + np.log(_beta_continued_fraction(a, b, x) / a)
    )
    p_values[is_valid] = np.where(use_direct, incomplete_beta, 1 - incomplete_beta)
    return np.where(p_values < MIN_P_VALUE, 0.0, p_values)


def make_studentized_range_sf(n_groups: int, dof: float):
    """Build the studentized range survival function, using the trapezoid rule for both integrals."""
    step = 0.002
    normal_cdf = (
        _elementwise(math.erfc, np.arange(-11000, 4001) * -step / math.sqrt(2)) / 2
    )
    max_grid = np.arange(-4000, 4001, 50)
    range_grid = np.arange(7001)
    interval_prob = (
        normal_cdf[max_grid + 11000]
        - normal_cdf[max_grid - range_grid[:, None] + 11000]
    )
    range_cdf = interval_prob ** (n_groups - 1) @ np.exp(-((max_grid * step) ** 2) / 2)
    range_sf = np.maximum(1 - range_cdf / range_cdf[-1], 0.0)

    half_width = 7 / math.sqrt(dof)
    log_scale = np.linspace(-half_width - 15 / dof, min(half_width, 2.5), 4001)
    weight = np.exp(dof * (log_scale - np.expm1(2 * log_scale) / 2))
    scale, weight = np.exp(log_scale), weight / weight.sum()

    def sf(q: np.ndarray | float) -> np.ndarray:
        chunks = np.array_split(np.ravel(q), np.size(q) // 256 + 1)
        integrals = [
            np.interp(np.outer(chunk, scale), range_grid * step, range_sf) @ weight
            for chunk in chunks
        ]
        return np.minimum(np.concatenate(integrals), 1.0).reshape(np.shape(q))

    return sf


def _find_critical_value(sf, alpha: float) -> float:
    low, high = 1e-3, 1e6
    while high / low > 1 + 1e-9:
        mid = math.sqrt(low * high)
        low, high = (mid, high) if sf(mid) > alpha else (low, mid)
    return high


def _beta_continued_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Evaluate the continued fraction in Abramowitz and Stegun 26.5.8 using Lentz's method."""
    value = np.ones_like(x)
    c = np.ones_like(x)
    d = np.zeros_like(x)
    not_converged = np.ones(x.shape, bool)
    for m in range(10_000):
        odd_term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        even_term = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        delta = 1.0
        for term in (odd_term, even_term):
            d = 1 / (1 + term * d + MIN_P_VALUE)
            c = 1 + term / c + MIN_P_VALUE
            delta = delta * c * d
        value = np.where(not_converged, value * delta, value)
        not_converged &= np.abs(delta - 1) > 1e-14
        if not not_converged.any():
            break
    return 1 / value


def _log_beta(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    # For large a, Stirling's series avoids catastrophic cancellation in the log-gamma difference.
    stirling = (
        (a - 0.5) * np.log1p(b / a) + b * np.log(a + b) - b - b / (12 * a * (a + b))
    )
    exact = _elementwise(math.lgamma, a + b) - _elementwise(math.lgamma, a)
    return _elementwise(math.lgamma, b) - np.where(a > 1e4, stirling, exact)


def _elementwise(func, values: np.ndarray) -> np.ndarray:
    return np.frompyfunc(func, 1, 1)(values).astype(float)
