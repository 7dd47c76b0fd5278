"""Seasonal ARIMA (1,1,1)(1,1,1) forecasts with period 12, one model per series.

The four ARMA coefficients and any regression slopes are fitted jointly by minimizing the
conditional sum of squares of the differenced series (Box and Jenkins, 1970). The ARMA coefficients
are bounded to keep the process stationary and invertible, which prevents explosive forecasts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, greatest, lit, when

from demandloom.functions.reshape import collect_ordered_list
from demandloom.operators.regression import scale_to_unit_norm
from demandloom.operators.series import map_series

SEASONAL_PERIOD = 12
MIN_MONTHS_FOR_DRIVERS = 18

# The lags of the terms, in the order: autoregressive, seasonal autoregressive, moving average,
# seasonal moving average. Each is a factor (1 - coefficient * backshift ** lag).
_TERM_LAGS = (1, SEASONAL_PERIOD, 1, SEASONAL_PERIOD)
_INITIAL_COEFFICIENTS = (0.0, 0.0, 0.4, 0.6)
_MAX_ABS_COEFFICIENT = 0.98


def sarimax_forecast(
    series: DataFrame,
    keys: Sequence[str],
    horizon: int,
    regressors: DataFrame | None = None,
    floor: float | None = None,
    value: str = "qty",
    time: str = "periodo",
    max_iterations: int = 50,
) -> DataFrame:
    """Forecast each gap-free series ``horizon`` months ahead, with optional lower bound ``floor``.

    ``regressors`` is the output of ``build_lagged_regressors``. ``status`` reports the model used:
    'with_drivers', 'no_drivers', or 'fallback' (seasonal naive). A series that cannot be fitted
    falls back to the next model in that order instead of failing the job. ``converged`` is false
    if the fit did not converge within ``max_iterations``, and null for 'fallback'.
    """
    extra_inputs = None
    if regressors is not None:
        feature_arrays = regressors.groupBy(*keys, "feature").agg(
            collect_ordered_list("feature_value", time).alias("_column")
        )
        extra_inputs = feature_arrays.groupBy(*keys).agg(
            collect_ordered_list("_column", "feature").alias("regressors")
        )
    kernel = partial(_forecast_block, horizon=horizon, max_iterations=max_iterations)
    schema = "_at int, step int, n_drivers int, y_pred double, status string, converged boolean"
    forecasts = map_series(series, keys, kernel, schema, value, time, extra_inputs)
    if floor is not None:
        forecasts = forecasts.withColumn(
            "y_pred", greatest("y_pred", lit(float(floor)))
        )
    converged = when(col("status") != "fallback", col("converged"))
    with_dates = forecasts.withColumns(
        {time: add_months(time, "_at"), "converged": converged}
    )
    return with_dates.drop("_at")


def _forecast_block(
    values: np.ndarray,
    horizon: int,
    max_iterations: int,
    regressors: Sequence[list | None] = (),
) -> dict[str, np.ndarray]:
    n_series, n_obs = values.shape
    steps = np.arange(horizon)
    seasonal_indices = n_obs - SEASONAL_PERIOD + steps % SEASONAL_PERIOD
    forecast = values[:, np.where(seasonal_indices >= 0, seasonal_indices, n_obs - 1)]
    status = np.full((n_series, 1), "fallback", dtype=object)
    n_drivers = np.zeros((n_series, 1), int)
    converged = np.zeros((n_series, 1), bool)

    def try_fit(rows: np.ndarray, x: np.ndarray, status_label: str) -> None:
        n_months = x.shape[2] - horizon
        n_params = len(_TERM_LAGS) + x.shape[1]
        if len(rows) and n_months - SEASONAL_PERIOD - 1 > n_params:
            with np.errstate(all="ignore"):
                predictions, fit_converged = _fit_and_forecast(
                    values[rows, -n_months:], x, max_iterations
                )
            converged[rows, 0] = fit_converged
            is_finite = np.isfinite(predictions).all(axis=1)
            forecast[rows[is_finite]], status[rows[is_finite]] = (
                predictions[is_finite],
                status_label,
            )

    rows_by_shape = defaultdict(list)
    for row, columns in enumerate(regressors):
        n_drivers[row] = len(columns or [])
        if columns and len(columns[0]) - horizon >= MIN_MONTHS_FOR_DRIVERS:
            rows_by_shape[len(columns), len(columns[0])].append(row)
    for rows in rows_by_shape.values():
        try_fit(
            np.array(rows),
            np.array([regressors[row] for row in rows], float),
            "with_drivers",
        )
    unfitted_rows = np.flatnonzero(status == "fallback")
    try_fit(
        unfitted_rows, np.empty((len(unfitted_rows), 0, n_obs + horizon)), "no_drivers"
    )
    step_columns = {"_at": n_obs + steps, "step": steps + 1}
    diagnostics = {"status": status, "converged": converged}
    return {**step_columns, "n_drivers": n_drivers, "y_pred": forecast, **diagnostics}


def _fit_and_forecast(
    y: np.ndarray, x: np.ndarray, max_iterations: int
) -> tuple[np.ndarray, ...]:
    """Return forecasts of ``y`` through the end of the regressors ``x``, and convergence flags."""
    y_diff, y_norm = scale_to_unit_norm(_apply_differencing(y))
    n_obs = y_diff.shape[1]
    horizon = x.shape[2] - y.shape[1]
    x_diff = _apply_differencing(x)
    x_norm = np.linalg.norm(x_diff[..., :n_obs], axis=2, keepdims=True)
    # Zero out regressors that differencing reduces to rounding error, as they carry no signal.
    is_informative = x_norm > 1e-9 * np.abs(x).max(axis=2, keepdims=True)
    x_diff = np.where(is_informative, x_diff / x_norm, 0.0)

    params, converged = _fit_least_squares(y_diff, x_diff[..., :n_obs], max_iterations)
    arma_coefs, slopes = params[:, :4], params[:, 4:]
    exog_effect = (slopes[..., None] * x_diff).sum(axis=1)
    innovations = np.pad(
        _compute_innovations(y_diff - exog_effect[:, :n_obs], arma_coefs),
        ((0, 0), (0, horizon)),
    )
    # Swapping the autoregressive and moving-average coefficients inverts the filter.
    predicted_diffs = (
        exog_effect + _compute_innovations(innovations, arma_coefs[:, [2, 3, 0, 1]])
    ) * y_norm[:, None]
    for diff in predicted_diffs[:, n_obs:].T:
        y = np.column_stack(
            [y, diff + y[:, -1] + y[:, -SEASONAL_PERIOD] - y[:, -SEASONAL_PERIOD - 1]]
        )
    return y[:, -horizon:], converged


def _fit_least_squares(
    y_diff: np.ndarray, x_diff: np.ndarray, max_iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run vectorized Levenberg-Marquardt with per-series damping and convergence checks."""
    n_series = len(y_diff)
    n_params = len(_TERM_LAGS) + x_diff.shape[1]
    params = np.zeros((n_series, n_params))
    params[:, :4] = _INITIAL_COEFFICIENTS

    def compute_residuals(estimate: np.ndarray, rows: np.ndarray) -> np.ndarray:
        exog_effect = (estimate[:, 4:, None] * x_diff[rows]).sum(axis=1)
        return _compute_innovations(y_diff[rows] - exog_effect, estimate[:, :4])

    active_rows = np.arange(n_series)
    damping = np.full(n_series, 1e-2)
    residuals = compute_residuals(params, active_rows)
    for _ in range(max_iterations):
        estimate, active_residuals = params[active_rows], residuals[active_rows]
        jacobian = _compute_innovation_gradients(
            active_residuals, x_diff[active_rows], estimate[:, :4]
        )
        neg_gradient = -(jacobian @ active_residuals[..., None])
        at_bound = (np.abs(estimate[:, :4]) >= _MAX_ABS_COEFFICIENT) & (
            neg_gradient[:, :4, 0] * estimate[:, :4] > 0
        )
        jacobian[:, :4][at_bound], neg_gradient[:, :4][at_bound] = 0.0, 0.0
        hessian = jacobian @ jacobian.mT
        hessian += np.eye(n_params) * (
            hessian * damping[active_rows, None, None] + 1e-12
        )
        trial = estimate + np.linalg.solve(hessian, neg_gradient)[..., 0]
        trial[:, :4] = np.clip(
            trial[:, :4], -_MAX_ABS_COEFFICIENT, _MAX_ABS_COEFFICIENT
        )

        trial_residuals = compute_residuals(trial, active_rows)
        sse = (active_residuals**2).sum(axis=1)
        trial_sse = (trial_residuals**2).sum(axis=1)
        improved = trial_sse < sse
        params[active_rows[improved]], residuals[active_rows[improved]] = (
            trial[improved],
            trial_residuals[improved],
        )
        damping[active_rows] = np.maximum(
            damping[active_rows] * np.where(improved, 0.25, 8.0), 1e-8
        )
        active_rows = active_rows[np.abs(sse - trial_sse) > 1e-7 * sse]
        if not len(active_rows):
            break
    return params, ~np.isin(np.arange(n_series), active_rows)


def _compute_innovation_gradients(
    innovations: np.ndarray, x_diff: np.ndarray, arma_coefs: np.ndarray
) -> np.ndarray:
    """Return the Jacobian of the innovations, with shape (series, parameter, month)."""
    arma_gradients = [
        sign
        * _shift(_solve_linear_recurrence(innovations, arma_coefs[:, [i]], lag), lag)
        for i, (lag, sign) in enumerate(zip(_TERM_LAGS, (-1, -1, 1, 1)))
    ]
    slope_gradients = (
        -_compute_innovations(x_diff.swapaxes(0, 1), arma_coefs) if x_diff.size else []
    )
    return np.stack([*arma_gradients, *slope_gradients], axis=1)


def _compute_innovations(errors: np.ndarray, arma_coefs: np.ndarray) -> np.ndarray:
    """Recover the innovations from ARMA errors, assuming all presample values are 0."""
    for i, lag in enumerate(_TERM_LAGS):
        if i < 2:
            errors = errors - arma_coefs[:, [i]] * _shift(errors, lag)
        else:
            errors = _solve_linear_recurrence(errors, arma_coefs[:, [i]], lag)
    return errors


def _solve_linear_recurrence(
    values: np.ndarray, coefficient: np.ndarray, lag: int
) -> np.ndarray:
    """Solve ``result[t] = values[t] + coefficient * result[t - lag]`` by recursive doubling."""
    result = values.copy()
    while lag < values.shape[-1]:
        result[..., lag:] += coefficient * result[..., :-lag]
        coefficient = coefficient * coefficient
        lag = 2 * lag
    return result


def _shift(values: np.ndarray, lag: int) -> np.ndarray:
    result = np.zeros_like(values)
    result[..., lag:] = values[..., :-lag]
    return result


def _apply_differencing(values: np.ndarray) -> np.ndarray:
    return np.diff(values[..., SEASONAL_PERIOD:] - values[..., :-SEASONAL_PERIOD])
