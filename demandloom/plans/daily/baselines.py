"""Seven-day baseline forecasts that need no training, and their evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count

from demandloom.operators.baselines import (
    BASELINE_MODELS,
    baseline_forecasts,
    classify_history_length,
    moving_average,
    backtest_moving_average,
)
from demandloom.operators.scoring import compute_forecast_errors, score_models
from demandloom.operators.series import repartition_by_series
from demandloom.operators.windows import split_train_test
from demandloom.plans import query
from demandloom.plans.daily.demand import (
    HORIZON_DAYS,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    read_daily_demand,
    materialize_holdout,
)


@query
def moving_average_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forecast the next seven days of every series as the mean of its last three values."""
    return moving_average(
        read_daily_demand(spark, input_dir), SERIES_KEYS, HORIZON_DAYS
    )


@query
def moving_average_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backtest the moving average from every past day, by history segment and forecast step."""
    segment = classify_history_length(count("*").over(Window.partitionBy(*SERIES_KEYS)))
    daily_demand = repartition_by_series(
        read_daily_demand(spark, input_dir), SERIES_KEYS
    ).withColumn("segment", segment)
    backtest = backtest_moving_average(daily_demand, SERIES_KEYS, HORIZON_DAYS)
    return compute_forecast_errors(backtest, ["segment", "step"], SERIES_KEYS).drop(
        "mape"
    )


@query
def forecast_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score the three baseline forecasts on the holdout set and flag the best one."""
    train_df, test_df = split_train_test(materialize_holdout(spark, input_dir))
    forecasts_with_actuals = baseline_forecasts(
        train_df, SERIES_KEYS, HORIZON_DAYS
    ).join(test_df, SERIES_DAY_KEYS)
    return score_models(forecasts_with_actuals, BASELINE_MODELS, SERIES_KEYS)
