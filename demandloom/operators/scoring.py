"""Forecast error metrics and model selection."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, isnull, lit, sqrt

from demandloom.operators.ordering import get_top_n


def compute_forecast_errors(
    forecasts: DataFrame,
    group_keys: Sequence[str],
    series_keys: Sequence[str],
    actual: str = "y",
) -> DataFrame:
    """Compute MAE, MAPE and weighted RMSE of ``y_pred`` per group, skipping null actuals.

    ``mape`` is a fraction, and becomes very large when an actual is 0. ``weighted_rmse`` is the
    mean of the per-series RMSEs weighted by row count, not a pooled RMSE.
    """
    abs_error = F.abs(col(actual) - col("y_pred"))
    relative_error = abs_error / greatest(F.abs(actual), lit(sys.float_info.epsilon))
    per_series = (
        forecasts.filter(col(actual).isNotNull())
        .groupBy(*group_keys, *series_keys)
        .agg(
            count("*").alias("n"),
            F.sum(abs_error).alias("mae"),
            F.sum(relative_error).alias("mape"),
            sqrt(F.sum(abs_error * abs_error) * count("*")).alias("weighted_rmse"),
        )
    )
    return per_series.groupBy(*group_keys).agg(
        count("*").alias("n_series"),
        coalesce(F.sum("n"), lit(0)).alias("n_scored"),
        *[
            (F.sum(metric) / F.sum("n")).alias(metric)
            for metric in ("mae", "mape", "weighted_rmse")
        ],
    )


def score_models(
    forecasts: DataFrame,
    model_names: Sequence[str],
    series_keys: Sequence[str],
    actual: str = "y",
) -> DataFrame:
    """Return error metrics for each model, including models with no scored rows.

    ``is_best`` flags the model with the lowest MAPE, however large. Null MAPEs rank last, and ties
    are broken by the order of ``model_names``.
    """
    models_df = forecasts.sparkSession.tvf.posexplode(lit(list(model_names))).toDF(
        "_order", "model"
    )
    metrics = compute_forecast_errors(forecasts, ["model"], series_keys, actual)
    scores = models_df.join(metrics, "model", "left").fillna(
        0, ["n_series", "n_scored"]
    )
    ranked = get_top_n(scores, [isnull("mape"), "mape", "_order"], len(model_names))
    return ranked.select(*metrics.columns, (col("rank_no") == 1).alias("is_best"))
