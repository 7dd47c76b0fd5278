"""NumPy helpers shared by the lag regressions that run on executors. Time is the last axis."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Regressors are treated as collinear if their correlation matrix has an eigenvalue below this.
COLLINEARITY_TOLERANCE = 1e-10


def build_lag_windows(values: np.ndarray, max_lag: int) -> np.ndarray:
    """Return a view with an axis for lags 0 to ``max_lag`` inserted before the time axis.

    Only time steps for which every lag is available are included.
    """
    return sliding_window_view(values, values.shape[-1] - max_lag, axis=-1)[
        ..., ::-1, :
    ]


def subtract_mean(values: np.ndarray) -> np.ndarray:
    """Center each series on its mean. A constant series yields exact zeros."""
    shifted = values - values[..., :1]
    return shifted - shifted.mean(axis=-1, keepdims=True)


def scale_to_unit_norm(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scale each series to unit L2 norm, so conditioning does not depend on an indicator's units.

    Returns the scaled series and their original norms. All-zero series are unchanged.
    """
    norm = np.linalg.norm(values, axis=-1)
    return values / np.where(norm > 0, norm, 1.0)[..., None], norm
