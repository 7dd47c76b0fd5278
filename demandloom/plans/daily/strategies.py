"""Segmented and global strategies for daily forecasting, compared on the same holdout set."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from demandloom.operators.baselines import moving_average
from demandloom.operators.frames import create_literal_df
from demandloom.operators.scoring import compute_forecast_errors, score_models
from demandloom.operators.tree_forecasts import default_estimators
from demandloom.operators.windows import split_train_test
from demandloom.plans import job, query
from demandloom.plans.daily.demand import (
    HORIZON_DAYS,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    segment_series,
    materialize_holdout,
)
from demandloom.plans.daily.models import Estimators, train_models
from demandloom.session import run_concurrently
from demandloom.sources.outputs import OutputStore
from demandloom.sources.storage import materialize

_COMPARISON_SCHEMA = (
    "strategy string, n_series bigint, n_scored bigint, tree_model string, "
    "weighted_rmse double, is_winner boolean"
)


class StrategyResult(NamedTuple):
    """A strategy's saved forecast and its holdout metrics."""

    forecast: DataFrame
    n_series: int
    n_scored: int
    tree_model: str
    weighted_rmse: float | None


@job
def segmented_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    estimators: Estimators = None,
) -> DataFrame:
    """Forecast a week with a moving average for short series and the best tree model otherwise."""
    flagged_demand = materialize_holdout(spark, input_dir)
    return _run_segmented_strategy(
        flagged_demand, OutputStore(spark, output_dir), estimators
    ).forecast


@job
def global_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    estimators: Estimators = None,
) -> DataFrame:
    """Train the tree models on all series and return the best model's scored holdout forecast."""
    flagged_demand = materialize_holdout(spark, input_dir)
    return _run_global_strategy(
        flagged_demand, OutputStore(spark, output_dir), estimators
    ).forecast


@query
def compare_strategies(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    estimators: Estimators = None,
) -> DataFrame:
    """Run both strategies, write their forecasts and compare their weighted RMSE.

    The segmented strategy wins only if its error is strictly lower.
    """
    outputs = OutputStore(spark, output_dir)
    flagged_demand = materialize_holdout(spark, input_dir)
    segmented_result, global_result = run_concurrently(
        spark,
        lambda: _run_segmented_strategy(flagged_demand, outputs, estimators),
        lambda: _run_global_strategy(flagged_demand, outputs, estimators),
    )
    segmented_wins = (
        segmented_result.n_scored > 0
        and segmented_result.weighted_rmse < global_result.weighted_rmse
    )
    rows = [
        ("segmented", *segmented_result[1:], segmented_wins),
        ("global", *global_result[1:], not segmented_wins),
    ]
    return create_literal_df(spark, rows, _COMPARISON_SCHEMA)


def _run_segmented_strategy(
    flagged_demand: DataFrame, outputs: OutputStore, estimators: Estimators
) -> StrategyResult:
    train_df, test_df = split_train_test(flagged_demand)
    segments = materialize(
        segment_series(flagged_demand).select(*SERIES_KEYS, "segment")
    )
    is_short = col("segment") == "short"
    route = when(is_short, "moving_average").otherwise("trees").alias("route")
    outputs.report(
        "routes", segments.groupBy("segment", route).agg(count("*").alias("n_series"))
    )

    short_series = train_df.join(segments.filter(is_short), SERIES_KEYS, "semi")
    baseline_forecast = moving_average(short_series, SERIES_KEYS, HORIZON_DAYS).join(
        test_df, SERIES_DAY_KEYS, "left"
    )
    longer_series = train_df.join(segments.filter(~is_short), SERIES_KEYS, "semi")
    model_name, tree_forecast = _select_best_tree_model(
        "segmented", longer_series, test_df, outputs, estimators
    )

    baseline_forecast = baseline_forecast.withColumn(
        "model", lit("moving_average")
    ).select(tree_forecast.columns)
    combined_forecast = tree_forecast.union(baseline_forecast).join(
        segments, SERIES_KEYS
    )
    forecast = materialize(
        combined_forecast.select(*SERIES_DAY_KEYS, "segment", "model", "y", "y_pred")
    )
    return _write_and_score_forecast("segmented", forecast, model_name, outputs)


def _run_global_strategy(
    flagged_demand: DataFrame, outputs: OutputStore, estimators: Estimators
) -> StrategyResult:
    model_name, tree_forecast = _select_best_tree_model(
        "global", *split_train_test(flagged_demand), outputs, estimators
    )
    forecast = tree_forecast.filter(col("y").isNotNull()).select(
        *SERIES_DAY_KEYS, "model", "y", "y_pred"
    )
    return _write_and_score_forecast("global", forecast, model_name, outputs)


def _select_best_tree_model(
    strategy: str,
    train_df: DataFrame,
    test_df: DataFrame,
    outputs: OutputStore,
    estimators: Estimators,
) -> tuple[str, DataFrame]:
    """Train and score all tree models, and return the best one's name and forecast."""
    estimators = estimators or default_estimators()
    forecasts = train_models(train_df, estimators).holdout_forecast(train_df, test_df)
    scores = outputs.report(
        f"{strategy}_scores", score_models(forecasts, list(estimators), SERIES_KEYS)
    )
    model_name = scores.filter("is_best").first().model
    return model_name, forecasts.filter(col("model") == model_name)


def _write_and_score_forecast(
    strategy: str, forecast: DataFrame, model_name: str, outputs: OutputStore
) -> StrategyResult:
    metrics = compute_forecast_errors(forecast, [], SERIES_KEYS).first()
    scored_forecast = forecast.withColumn(
        "weighted_rmse", lit(metrics.weighted_rmse).cast("double")
    )
    saved_forecast = outputs.table(f"{strategy}_forecast", scored_forecast)
    return StrategyResult(
        saved_forecast,
        metrics.n_series,
        metrics.n_scored,
        model_name,
        metrics.weighted_rmse,
    )
