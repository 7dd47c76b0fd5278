"""Brute-force, single-series reference statistics used to validate the Spark jobs."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def integrate_upper_tail(log_density, x: float) -> float:
    """Integrate a density from ``x`` to infinity with double-exponential quadrature."""
    steps = np.arange(-4.5, 4.5, 1 / 64)
    offsets = np.exp(math.pi / 2 * np.sinh(steps))
    log_terms = log_density(x + offsets) + np.log(
        offsets * math.pi / 2 * np.cosh(steps) / 64
    )
    tail = math.exp(
        log_terms.max() + math.log(np.exp(log_terms - log_terms.max()).sum())
    )
    return tail if tail >= 1e-300 else 0.0


def chi2_p(x: float, dof: int) -> float:
    half_dof = dof / 2
    log_norm = half_dof * math.log(2) + math.lgamma(half_dof)
    return integrate_upper_tail(
        lambda t: (half_dof - 1) * np.log(t) - t / 2 - log_norm, x
    )


def f_p(x: float, d1: int, d2: int) -> float:
    a, b = d1 / 2, d2 / 2
    log_norm = (
        a * math.log(a / b) + math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    )
    return integrate_upper_tail(
        lambda t: log_norm + (a - 1) * np.log(t) - (a + b) * np.log1p(t * a / b), x
    )


def anova(groups: list[np.ndarray]) -> tuple[float, float]:
    """Return the one-way ANOVA F statistic and its p-value."""
    values, k = np.concatenate(groups), len(groups)
    if k < 2 or all(np.ptp(group) == 0 for group in groups):
        return np.nan, np.nan
    ss_between = sum(
        len(group) * (group.mean() - values.mean()) ** 2 for group in groups
    )
    ss_within = sum(len(group) * group.var() for group in groups)
    statistic = ss_between / (k - 1) / (ss_within / (len(values) - k))
    return statistic, f_p(statistic, k - 1, len(values) - k)


def lags(values: np.ndarray, n_lags: int, skip: int | None = None) -> np.ndarray:
    """Build a matrix of lags 1 to ``n_lags``, omitting the first ``skip`` rows."""
    rows = range(n_lags if skip is None else skip, len(values))
    return np.array([[values[t - lag] for lag in range(1, n_lags + 1)] for t in rows])


def least_squares(
    design: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an OLS regression with an intercept and return its slopes and residuals."""
    design = design - design.mean(axis=0)
    target = target - target.mean(axis=0)
    slopes = np.linalg.lstsq(design, target, rcond=1e-13)[0]
    return slopes, target - design @ slopes


def regression_pacf(y: np.ndarray) -> list[float]:
    pacf = []
    for k in range(1, min(20, len(y) // 2 - 1) + 1):
        eigenvalues = np.linalg.eigvalsh(np.atleast_2d(np.cov(lags(y - y[0], k).T)))
        is_full_rank = eigenvalues[0] > 1e-10 * eigenvalues[-1]
        pacf.append(least_squares(lags(y, k), y[k:])[0][-1] if is_full_rank else np.nan)
    return pacf


def yule_walker(y: np.ndarray) -> list[tuple[float, float]]:
    """Return the autocorrelation and partial autocorrelation at each lag."""
    n, centered = len(y), y - y.mean()
    max_lag = min(36, max(5, n // 3), n // 2 - 1)
    if np.ptp(y) == 0:
        return [(np.nan, np.nan)] * max_lag
    sums = np.array([centered[k:] @ centered[: n - k] for k in range(max_lag + 1)])
    covariances = sums / (n - np.arange(max_lag + 1))
    toeplitz_idx = np.abs(np.subtract.outer(range(max_lag), range(max_lag)))
    return [
        (
            sums[k] / sums[0],
            np.linalg.solve(covariances[toeplitz_idx[:k, :k]], covariances[1 : k + 1])[
                -1
            ],
        )
        for k in range(1, max_lag + 1)
    ]


def granger(
    y: np.ndarray, x: np.ndarray, lag: int
) -> tuple[float, float, float, float]:
    """Return the Granger causality F and chi-squared statistics, each followed by its p-value."""
    nan_result, n = (np.nan,) * 4, len(y) - lag
    if len(y) <= 3 * lag + 1:
        return nan_result
    design = np.hstack([lags(y, lag), lags(x, lag)])
    target = y[lag:]
    if np.ptp(target) == 0 or (np.ptp(design, axis=0) == 0).any():
        return nan_result
    design = design / design.std(axis=0)
    rss_restricted = (least_squares(design[:, :lag], target)[1] ** 2).sum()
    rss_full = (least_squares(design, target)[1] ** 2).sum()
    if (
        np.linalg.eigvalsh(np.corrcoef(design.T))[0] < 1e-10
        or rss_full < 1e-10 * n * target.var()
    ):
        return nan_result
    dof = n - 2 * lag - 1
    gain = max(rss_restricted - rss_full, 0.0) / rss_full
    return (
        gain * dof / lag,
        f_p(gain * dof / lag, lag, dof),
        n * gain,
        chi2_p(n * gain, lag),
    )


def drivers(
    y: np.ndarray, indicators: pd.DataFrame
) -> list[tuple[str, int, int, float]]:
    """Return the name, rank, best lag and minimum p-value of up to six significant indicators."""
    significant = []
    for name in indicators:
        p = np.array(
            [granger(y, indicators[name].to_numpy(), lag)[3] for lag in range(1, 7)]
        )
        if p.min() < 0.05:
            significant.append((p.min(), name, int(p.argmin()) + 1))
    return [
        (name, rank, lag, p)
        for rank, (p, name, lag) in enumerate(sorted(significant)[:6], 1)
    ]


def screened(y: np.ndarray, indicators: pd.DataFrame) -> list[str]:
    def is_significant(x: np.ndarray) -> bool:
        return any(granger(y, x, lag)[1] < 0.1 for lag in range(1, 5))

    return [name for name in indicators if is_significant(indicators[name].to_numpy())]


def var_criteria(series: np.ndarray, max_order: int) -> np.ndarray:
    """Return AIC, BIC, HQIC and FPE for each VAR order, given a (month, variable) matrix."""
    n, k = len(series) - max_order, series.shape[1]
    criteria = np.full((max_order + 1, 4), np.nan)
    for order in range(max_order + 1):
        m = order * k + 1
        design = lags(series / series.std(axis=0), order, max_order).reshape(
            n, order * k
        )
        if (
            n - m >= k
            and np.linalg.matrix_rank(np.column_stack([np.ones(n), design])) == m
        ):
            residuals = least_squares(design, series[max_order:])[1]
            log_det = np.linalg.slogdet(residuals.T @ residuals / n)[1]
            penalties = np.array([2, math.log(n), 2 * math.log(math.log(n))])
            criteria[order] = [
                *(log_det + penalties * m * k / n),
                math.exp(log_det) * ((n + m) / (n - m)) ** k,
            ]
    return criteria


def select_lag_features(df: pd.DataFrame) -> list[tuple[str, int, float]]:
    """Select ten lag features for predicting ``qty`` by recursive feature elimination."""
    features = pd.DataFrame(
        {(name, lag): df[name].shift(lag) for name in sorted(df) for lag in range(1, 5)}
    )[4:]
    while True:
        slopes = least_squares(features.to_numpy(), df["qty"].to_numpy()[4:])[0]
        if len(slopes) <= 10:
            return [(*feature, slope) for feature, slope in zip(features, slopes)]
        features = features.drop(columns=features.columns[np.abs(slopes).argmin()])


def lagged_correlations(y: pd.Series, x: pd.Series, max_lag: int) -> list[tuple]:
    """Return (lag, pair count, Pearson correlation, Spearman correlation) for each lag."""
    results = []
    for lag in range(max_lag + 1):
        pairs = pd.DataFrame({"y": y, "x": x.shift(lag)}).dropna()
        ranks = pairs.round(6).rank()
        is_defined = len(pairs) >= 3 and ranks.nunique().min() > 1
        correlations = [
            df.corr().iloc[0, 1] if is_defined else np.nan for df in (pairs, ranks)
        ]
        results.append((lag, len(pairs), *correlations))
    return results


def aggregate_cluster_months(enriched: pd.DataFrame, labels: pd.Series) -> pd.DataFrame:
    """Aggregate sales by ``cluster`` and month, counting each town's credit and prices once."""
    group_keys = ["cluster", "periodo"]
    sales = enriched.assign(cluster=labels)
    aggregations = {name: "sum" for name in sales if name.endswith("_custeio")}
    aggregations |= {name: "mean" for name in sales if name.startswith("preco_")}
    monthly = (
        sales.drop_duplicates([*group_keys, "cod_ibge"])
        .groupby(group_keys)
        .agg(aggregations)
    )
    return monthly.assign(qty=sales.groupby(group_keys).qcom.sum())


def stl(y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return robust STL trend and seasonal components, using one weighted regression per point."""
    n = len(y)
    trend = np.zeros(len(y))
    weights = np.ones(len(y))
    for _ in range(16):
        for _ in range(2):
            cycles = np.zeros(n + 24)
            for phase in range(12):
                cycles[phase::12] = _loess_smooth(
                    (y - trend)[phase::12], weights[phase::12], 7, beyond=1
                )
            low_pass = cycles
            for size in (12, 12, 3):
                low_pass = np.convolve(low_pass, np.ones(size) / size, "valid")
            seasonal = cycles[12:-12] - _loess_smooth(low_pass, np.ones(n), 13)
            trend = _loess_smooth(y - seasonal, weights, 23)
        abs_residuals = np.abs(y - trend - seasonal)
        weights = np.array(
            [_kernel_weight(r, 6 * np.median(abs_residuals), 2) for r in abs_residuals]
        )
    return trend, seasonal


def best_kmeans_inertia(points: np.ndarray, k: int) -> float:
    """Return the lowest inertia of ten converged k-means runs from random distinct points."""
    rng = np.random.default_rng(0)
    unique_points = np.unique(points, axis=0)
    inertias = []
    for _ in range(10):
        centroids = rng.choice(unique_points, k, replace=False)
        prev_centroids = None
        while not np.array_equal(centroids, prev_centroids):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels, prev_centroids = distances.argmin(axis=1), centroids
            centroids = np.array(
                [points[labels == c].mean(axis=0) for c in np.unique(labels)]
            )
        inertias.append(distances.min(axis=1).sum())
    return min(inertias)


def _loess_smooth(
    y: np.ndarray, robustness_weights: np.ndarray, span: int, beyond: int = 0
) -> np.ndarray:
    n = len(y)

    def fit(x: int) -> float:
        offsets = np.arange(n) - x
        radius = np.sort(np.abs(offsets))[min(span, n) - 1] + max(span - n, 0) // 2
        neighbors = np.flatnonzero(np.abs(offsets) < radius)
        w = (
            np.array(
                [_kernel_weight(abs(d), radius, 3) for d in offsets[neighbors].tolist()]
            )
            * robustness_weights[neighbors]
        )
        if w.sum() <= 0:
            return y[x] if 0 <= x < n else fit(min(max(x, 0), n - 1))
        w = w / w.sum()
        d = offsets[neighbors] - w @ offsets[neighbors]
        slope = (
            w @ (d * y[neighbors]) / (w @ d**2)
            if (w @ d**2) ** 0.5 > 0.001 * (n - 1)
            else 0.0
        )
        return w @ y[neighbors] - slope * (w @ offsets[neighbors])

    return np.array([fit(x) for x in range(-beyond, n + beyond)])


def _kernel_weight(distance: float, radius: float, power: int) -> float:
    if distance <= 0.001 * radius:
        return 1.0
    return (
        (1 - (distance / radius) ** power) ** power
        if distance <= 0.999 * radius
        else 0.0
    )
