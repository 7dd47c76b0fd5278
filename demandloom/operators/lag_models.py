"""Regression-based lag selection and lagged predictors for models and plots.

``wide_df`` has one row per series and month, with a target column and one column per indicator.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    exp,
    explode,
    get,
    lit,
    log,
    reverse,
    row_number,
    sequence,
    size,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from demandloom.functions.numbers import array_sum
from demandloom.functions.reshape import stack_columns, collect_ordered_list
from demandloom.functions.text import lag_label
from demandloom.operators.regression import (
    subtract_mean,
    build_lag_windows,
    scale_to_unit_norm,
)
from demandloom.operators.series import repartition_by_series
from demandloom.operators.windows import lag_columns, series_window

INFORMATION_CRITERIA = ("aic", "bic", "hqic")

# Unit-norm columns are treated as linearly dependent below this singular value.
_RANK_TOLERANCE = 1e-9


def build_lag_matrix(
    wide_df: DataFrame,
    keys: Sequence[str],
    predictors: Sequence[str],
    lags: Sequence[int],
    warm_up: int,
    target_col: str = "qty",
    time_col: str = "periodo",
) -> DataFrame:
    """Return the target and each predictor's lagged values, dropping the first ``warm_up`` months."""
    long_df = repartition_by_series(wide_df, keys).select(
        *keys, time_col, target_col, stack_columns(predictors).alias("predictor", "_x")
    )
    window = series_window([*keys, "predictor"], time_col)
    lagged_cols = lag_columns("_x", lags, window)
    return (
        long_df.withColumns({**lagged_cols, "_at": row_number().over(window)})
        .where(col("_at") > warm_up)
        .select(*keys, time_col, "predictor", target_col, *lagged_cols)
    )


def build_lagged_regressors(
    drivers: DataFrame,
    keys: Sequence[str],
    indicators: DataFrame,
    horizon: int,
    trailing_months: int = 3,
    time_col: str = "periodo",
) -> DataFrame:
    """Build each series' regressors by lagging its drivers and extending them over the horizon.

    Each driver uses its own lag. The output starts in the first month where all of the series'
    drivers are available. Future months are filled with the mean of the last ``trailing_months``
    lagged values. ``indicators`` has one row per month, so each indicator's history fits in one row
    and is broadcast.
    """
    indicator_cols = [name for name in indicators.columns if name != time_col]
    histories_df = (
        indicators.select(
            time_col, stack_columns(indicator_cols).alias("indicator", "_x")
        )
        .groupBy("indicator")
        .agg(
            F.min(time_col).alias("_start"),
            collect_ordered_list("_x", time_col).alias("_history"),
        )
    )
    history = col("_history")
    lag = col("best_lag")
    month_index = col("_at")
    trailing_values = F.slice(reverse(history), lag + 1, trailing_months)
    trailing_mean = array_sum(trailing_values) / size(trailing_values)
    is_future = month_index >= size(history)
    return (
        drivers.withColumn("_warm_up", F.max(lag).over(Window.partitionBy(*keys)))
        .join(broadcast(histories_df), "indicator")
        .withColumn("_at", explode(sequence("_warm_up", size(history) + horizon - 1)))
        .select(
            *keys,
            lag_label("indicator", lag).alias("feature"),
            add_months("_start", month_index).alias(time_col),
            when(is_future, trailing_mean)
            .otherwise(get(history, month_index - lag))
            .alias("feature_value"),
            is_future.alias("is_future"),
        )
    )


def score_var_orders(
    wide_df: DataFrame,
    keys: Sequence[str],
    predictors: DataFrame,
    max_order: int = 3,
    target_col: str = "qty",
    time_col: str = "periodo",
) -> DataFrame:
    """Compute information criteria per series for vector autoregressions of order 0 to ``max_order``.

    Each model includes the series' target and the columns listed in its ``predictors``. All orders
    are fitted on the same months, and ``best_<criterion>`` flags the order with the lowest score.
    """

    def fit_var_orders(names: list[str], values: np.ndarray) -> pd.DataFrame:
        orders = range(max_order + 1)
        log_det = [
            _log_residual_determinant(values, order, max_order) for order in orders
        ]
        shape = {"n_variables": len(names), "_n": values.shape[1] - max_order}
        return pd.DataFrame({"var_order": orders, **shape, "_log_det": log_det})

    schema = "var_order int, n_variables int, _n int, _log_det double"
    fitted_df = _fit_per_series(
        wide_df, keys, predictors, fit_var_orders, schema, target_col, time_col
    )

    n_obs = col("_n")
    k = col("n_variables")
    log_det = col("_log_det")
    n_terms = col("var_order") * k + 1
    penalties = dict(
        zip(INFORMATION_CRITERIA, (lit(2.0), log(n_obs), 2 * log(log(n_obs))))
    )
    scored_df = fitted_df.select(
        *keys,
        "var_order",
        "n_variables",
        *[
            (log_det + try_divide(c * n_terms * k, n_obs)).alias(name)
            for name, c in penalties.items()
        ],
        (exp(log_det) * try_divide(n_obs + n_terms, n_obs - n_terms) ** k).alias("fpe"),
    )

    def is_best(criterion: str) -> Column:
        candidate = when(col(criterion).isNotNull(), struct(criterion, "var_order"))
        best = F.min(candidate).over(Window.partitionBy(*keys))
        return col("var_order").eqNullSafe(best["var_order"])

    return scored_df.withColumns(
        {f"best_{name}": is_best(name) for name in INFORMATION_CRITERIA}
    )


def select_lags(
    wide_df: DataFrame,
    keys: Sequence[str],
    predictors: DataFrame,
    max_lag: int = 4,
    keep: int = 10,
    standardize: bool = False,
    target_col: str = "qty",
    time_col: str = "periodo",
) -> DataFrame:
    """Select lags of each series' target and ``predictors`` by recursive feature elimination.

    The lag with the smallest absolute coefficient is dropped until ``keep`` remain. Coefficients
    are in original units, which favours indicators on a small scale. With ``standardize`` they
    are per standard deviation instead.
    """

    def fit_rfe(names: list[str], values: np.ndarray) -> pd.DataFrame:
        if values.shape[1] < max_lag + 2:
            return pd.DataFrame(columns=["predictor", "lag_months", "coefficient"])
        windows = subtract_mean(build_lag_windows(values, max_lag))
        candidates = sorted(
            (name, lag) for name in names for lag in range(1, max_lag + 1)
        )
        design = np.array([windows[names.index(name), lag] for name, lag in candidates])
        if standardize:
            design = scale_to_unit_norm(design)[0] * np.sqrt(design.shape[1])
        slopes = _solve_min_norm_slopes(design, windows[0, 0])
        while len(candidates) > keep:
            drop_index = np.argmax(np.abs(slopes) <= np.abs(slopes).min() * (1 + 1e-9))
            candidates.pop(drop_index)
            design = np.delete(design, drop_index, axis=0)
            slopes = _solve_min_norm_slopes(design, windows[0, 0])
        selected_pdf = pd.DataFrame(candidates, columns=["predictor", "lag_months"])
        return selected_pdf.assign(coefficient=slopes)

    schema = "predictor string, lag_months int, coefficient double"
    return _fit_per_series(
        wide_df, keys, predictors, fit_rfe, schema, target_col, time_col
    ).select(
        *keys,
        "predictor",
        "lag_months",
        lag_label("predictor", "lag_months").alias("feature"),
        "coefficient",
    )


def _fit_per_series(
    wide_df: DataFrame,
    keys: Sequence[str],
    predictors: DataFrame,
    fit_fn: Callable[[list[str], np.ndarray], pd.DataFrame],
    schema: str,
    target_col: str,
    time_col: str,
) -> DataFrame:
    """Call ``fit_fn`` for each series with its variable names and values, target first."""

    def fit_series(series_pdf: pd.DataFrame) -> pd.DataFrame:
        names = [target_col, *series_pdf["predictors"].iloc[0]]
        fitted_pdf = fit_fn(
            names, series_pdf.sort_values(time_col)[names].to_numpy(float).T
        )
        return fitted_pdf.assign(**{key: series_pdf[key].iloc[0] for key in keys})

    fields = wide_df.select(*keys).schema.fields + StructType.fromDDL(schema).fields
    joined_df = repartition_by_series(wide_df, keys).join(predictors, list(keys))
    return joined_df.groupBy(*keys).applyInPandas(fit_series, StructType(fields))


def _log_residual_determinant(values: np.ndarray, order: int, max_order: int) -> float:
    """Return the residual covariance log-determinant, or NaN if regressors or residuals are collinear."""
    n_variables = len(values)
    n_obs = values.shape[1] - max_order
    if n_obs - (order * n_variables + 1) < n_variables:
        return np.nan
    windows, norms = scale_to_unit_norm(
        subtract_mean(build_lag_windows(values, max_order))
    )
    augmented = np.vstack(
        [windows[:, 1 : order + 1].reshape(-1, n_obs), windows[:, 0]]
    ).T
    r = np.linalg.qr(augmented, mode="r")
    if np.linalg.svdvals(r)[-1] < _RANK_TOLERANCE:
        return np.nan
    residual_norms = np.abs(r.diagonal()[-n_variables:]) * norms[:, 0]
    return 2 * np.log(residual_norms).sum() - n_variables * np.log(n_obs)


def _solve_min_norm_slopes(design: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return least-squares slopes for centred rows, using the minimum-norm solution if not unique.

    The rank is computed on unit-norm rows so that it does not depend on the indicators' units.
    """
    scaled, norms = scale_to_unit_norm(design)
    u, singular_values, vt = np.linalg.svd(scaled, full_matrices=False)
    rank = np.count_nonzero(singular_values > _RANK_TOLERANCE)
    components = vt[:rank] @ target / singular_values[:rank]
    if rank == len(design):
        return u @ components / norms
    # Sort by descending norm to keep QR accurate when row magnitudes differ widely.
    order = np.argsort(-norms, kind="stable")
    q, r = np.linalg.qr((u[:, :rank] * norms[:, None])[order])
    slopes = np.zeros(len(design))
    slopes[order] = q @ np.linalg.solve(r.T, components)
    return slopes
