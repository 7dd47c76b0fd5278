"""Granger causality tests of whether an indicator's lags help predict a series beyond its own lags."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_set,
    sort_array,
    struct,
    when,
)

from demandloom.functions.dates import MAX_MONTHS
from demandloom.functions.reshape import collect_ordered_list
from demandloom.functions.tails import chi2_sf, f_sf
from demandloom.functions.text import lag_label
from demandloom.operators.frames import collect_bounded
from demandloom.operators.regression import (
    COLLINEARITY_TOLERANCE,
    subtract_mean,
    build_lag_windows,
    scale_to_unit_norm,
)
from demandloom.operators.series import map_series

# Below this fraction of unexplained variance, a regression is a perfect fit and cannot be tested.
_PERFECT_FIT_TOLERANCE = 1e-10


def granger_tests(
    series: DataFrame,
    keys: Sequence[str],
    indicators: DataFrame,
    max_lag: int,
    tests: Sequence[str] = ("f", "chi2"),
    value_col: str = "qty",
    time_col: str = "periodo",
) -> DataFrame:
    """Test every series against every indicator column at lags 1 to ``max_lag``.

    ``indicators`` must have one row per month and no nulls, and each series must cover exactly
    those months. The result has ``<test>_stat`` and ``<test>_p``, which are null if there are too
    few months, the regressors are constant or collinear, or the fit is perfect.

    The indicators are bounded by the number of months and are serialized in the task closure, so
    each series is shuffled once rather than once per indicator and lag.
    """
    kernel = partial(
        _run_block_tests,
        **_collect_indicator_arrays(indicators, time_col),
        max_lag=max_lag,
        tests=tests,
    )
    test_fields = ", ".join(f"{test}_stat double, {test}_p double" for test in tests)
    schema = f"indicator string, lag_months int, {test_fields}"
    return map_series(series, keys, kernel, schema, value_col, time_col).drop(time_col)


def screen_indicators(
    tests: DataFrame, keys: Sequence[str], max_lag: int = 4, alpha: float = 0.1
) -> DataFrame:
    """Return each series' ``predictors``: indicators that pass the F-test at any lag up to ``max_lag``."""
    is_significant = (col("lag_months") <= max_lag) & (col("f_p") < alpha)
    names = sort_array(collect_set(when(is_significant, col("indicator"))))
    return tests.groupBy(*keys).agg(names.alias("predictors"))


def select_best_lags(
    tests: DataFrame, keys: Sequence[str], p_value_col: str
) -> DataFrame:
    """Return the minimum p-value ``p_min`` and its lag for each series and indicator.

    Ties resolve to the shortest lag. ``all_feasible`` indicates whether every lag could be tested.
    """
    p = col(p_value_col)
    best = F.min(when(p.isNotNull(), struct(p.alias("p"), "lag_months")))
    return tests.groupBy(*keys, "indicator").agg(
        best["lag_months"].alias("best_lag"),
        best["p"].alias("p_min"),
        bool_and(p.isNotNull()).alias("all_feasible"),
    )


def select_drivers(
    series: DataFrame,
    keys: Sequence[str],
    indicators: DataFrame,
    max_lag: int = 6,
    max_drivers: int = 6,
    alpha: float = 0.05,
) -> DataFrame:
    """Select each series' most significant leading indicators and lags using the chi-squared test.

    ``p_min`` is the minimum p-value across lags and is not corrected for multiple testing. It ranks
    candidates for a forecast and does not prove causation. Selection runs in the same task as the
    tests, so only the top drivers for each series are emitted.
    """
    arrays = _collect_indicator_arrays(indicators, "periodo")
    kernel = partial(
        _select_block_drivers, **arrays, max_lag=max_lag, max_drivers=max_drivers
    )
    schema = "indicator string, rank_no int, best_lag int, p_min double"
    return (
        map_series(series, keys, kernel, schema)
        .filter(col("p_min") < alpha)
        .drop("periodo")
    )


def build_driver_lists(
    series_keys_df: DataFrame, drivers: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each series' lagged ``drivers`` as an array in rank order, empty if it has none."""
    labelled_df = drivers.withColumn("feature", lag_label("indicator", "best_lag"))
    driver_lists_df = labelled_df.groupBy(*keys).agg(
        collect_ordered_list("feature", "rank_no").alias("drivers")
    )
    joined_df = series_keys_df.join(driver_lists_df, list(keys), "left")
    return joined_df.withColumn(
        "drivers", coalesce("drivers", array().cast("array<string>"))
    )


def _collect_indicator_arrays(
    indicators: DataFrame, time_col: str
) -> dict[str, np.ndarray]:
    """Collect the sorted indicator names and a matrix with one row of monthly values per indicator."""
    table = (
        collect_bounded(indicators, MAX_MONTHS).sort_by(time_col).drop_columns(time_col)
    )
    names = sorted(table.column_names)
    matrix = np.array([table[name].to_numpy() for name in names], dtype=float)
    return {"names": np.array(names, dtype=object), "indicators": matrix}


def _select_block_drivers(
    values: np.ndarray,
    names: np.ndarray,
    indicators: np.ndarray,
    max_lag: int,
    max_drivers: int,
) -> dict[str, np.ndarray]:
    """Select the indicators with the smallest p-values. Those with an untestable lag rank last."""
    results = _run_block_tests(values, names, indicators, max_lag, ["chi2"])
    p_values = results["chi2_p"].reshape(len(values), len(names), max_lag)
    p_min = p_values.min(axis=2)
    top_indices = np.argsort(p_min, axis=1, kind="stable")[:, :max_drivers]
    return {
        "indicator": names[top_indices],
        "rank_no": np.arange(1, top_indices.shape[1] + 1),
        "best_lag": np.take_along_axis(
            p_values.argmin(axis=2) + 1, top_indices, axis=1
        ),
        "p_min": np.take_along_axis(p_min, top_indices, axis=1),
    }


def _run_block_tests(
    values: np.ndarray,
    names: np.ndarray,
    indicators: np.ndarray,
    max_lag: int,
    tests: Sequence[str],
) -> dict[str, np.ndarray]:
    n_series, n_months = values.shape
    if n_months != indicators.shape[1]:
        raise ValueError("Every series must cover exactly the months of the indicators")
    results = {
        f"{test}_{suffix}": np.full((n_series, len(names), max_lag), np.nan)
        for test in tests
        for suffix in ("stat", "p")
    }
    for lag in range(1, min(max_lag, (n_months - 2) // 3) + 1):
        gain = _compute_relative_gain(values, indicators, lag)
        n_obs = n_months - lag
        if "f" in tests:
            residual_dof = n_obs - 2 * lag - 1
            results["f_stat"][..., lag - 1] = statistic = gain * residual_dof / lag
            results["f_p"][..., lag - 1] = f_sf(statistic, lag, residual_dof)
        if "chi2" in tests:
            results["chi2_stat"][..., lag - 1] = statistic = gain * n_obs
            results["chi2_p"][..., lag - 1] = chi2_sf(statistic, lag)
    return {
        "indicator": np.repeat(names, max_lag),
        "lag_months": np.tile(np.arange(1, max_lag + 1), len(names)),
        **{name: result.reshape(n_series, -1) for name, result in results.items()},
    }


def _compute_relative_gain(
    values: np.ndarray, indicators: np.ndarray, lag: int
) -> np.ndarray:
    """Compute (restricted RSS - unrestricted RSS) / unrestricted RSS per series and indicator.

    Uses the Cholesky factor of the correlation matrix of (target lags, indicator lags, target). Its
    last row gives each regressor's incremental contribution to the explained variance, so one
    factorization covers both regressions.
    """
    series_windows, _ = scale_to_unit_norm(
        subtract_mean(build_lag_windows(values, lag))
    )
    indicator_lags, _ = scale_to_unit_norm(
        subtract_mean(build_lag_windows(indicators, lag)[:, 1:])
    )
    autocorr = (series_windows @ series_windows.mT)[:, None]
    cross_corr = (
        indicator_lags.reshape(-1, indicator_lags.shape[-1]) @ series_windows.mT
    )
    cross_corr = cross_corr.reshape(
        len(series_windows), len(indicator_lags), lag, lag + 1
    )

    ar_slice = slice(0, lag)
    indicator_slice = slice(lag, 2 * lag)
    lower_corr = np.zeros(
        (len(series_windows), len(indicator_lags), 2 * lag + 1, 2 * lag + 1)
    )
    lower_corr[..., ar_slice, ar_slice] = autocorr[..., 1:, 1:]
    lower_corr[..., indicator_slice, ar_slice] = cross_corr[..., 1:]
    lower_corr[..., indicator_slice, indicator_slice] = (
        indicator_lags @ indicator_lags.mT
    )
    lower_corr[..., -1, ar_slice] = autocorr[..., 0, 1:]
    lower_corr[..., -1, indicator_slice] = cross_corr[..., 0]
    # The target's diagonal entry is unused. A value above 1 keeps even a perfect fit factorizable.
    lower_corr[..., -1, -1] = 2.0

    is_full_rank = (
        np.linalg.eigvalsh(lower_corr[..., :-1, :-1])[..., 0] >= COLLINEARITY_TOLERANCE
    )
    is_feasible = is_full_rank & (autocorr[..., 0, 0] > 0)
    lower_corr[~is_feasible] = np.eye(2 * lag + 1)
    explained = np.linalg.cholesky(lower_corr)[..., -1, :-1] ** 2
    rss = 1 - explained.sum(axis=-1)
    rss[~is_feasible | (rss < _PERFECT_FIT_TOLERANCE)] = np.nan
    return explained[..., indicator_slice].sum(axis=-1) / rss
