"""Daily demand series: segmentation by history length, holdout split and model features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from demandloom.functions.numbers import is_finite
from demandloom.operators.baselines import classify_history_length
from demandloom.operators.profiles import compute_inverse_frequency_weights
from demandloom.operators.series import repartition_by_series
from demandloom.operators.tree_forecasts import FeatureSpec, with_features
from demandloom.operators.windows import (
    mark_holdout,
    split_train_test,
    with_lags_and_rolling_means,
)
from demandloom.plans import job, query
from demandloom.session import run_concurrently
from demandloom.sources.outputs import OutputStore
from demandloom.sources.storage import materialize
from demandloom.sources.tables import read_table

SERIES_KEYS = ["unique_id"]
SERIES_DAY_KEYS = ["unique_id", "ds"]
HORIZON_DAYS = 7
DAILY_FEATURES = FeatureSpec(
    key="unique_id",
    time="ds",
    target="y",
    step="day",
    lags=(1, 3, 7, 14),
    calendar=("day_of_week", "is_weekend", "day_of_year", "day_of_month", "month_no"),
    static=("cluster_id",),
    weight="sample_weight",
)


@query
def history_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each series as short, medium or long to route it to a suitable forecast method."""
    return segment_series(read_daily_demand(spark, input_dir))


@job
def holdout_split(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Hold out the last seven days of each series and write the training and test sets.

    Series with seven days or fewer go entirely into the training set.
    """
    outputs = OutputStore(spark, output_dir)
    flagged_demand = materialize_holdout(spark, input_dir)
    train_df, test_df = split_train_test(flagged_demand)
    run_concurrently(
        spark,
        lambda: outputs.table("training_days", train_df),
        lambda: outputs.table("test_days", test_df),
    )
    return flagged_demand


@query
def daily_lag_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add lags, rolling means and an inverse-frequency weight to every day of every series."""
    daily_demand = materialize(read_daily_demand(spark, input_dir))
    lag_features = with_lags_and_rolling_means(
        repartition_by_series(daily_demand, SERIES_KEYS), SERIES_KEYS, "ds", "y"
    )
    return lag_features.join(compute_series_weights(daily_demand), SERIES_KEYS)


@query
def daily_model_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the tree model features for each series and day, without target leakage."""
    return with_features(
        repartition_by_series(read_daily_demand(spark, input_dir), SERIES_KEYS),
        DAILY_FEATURES,
    )


def filter_valid_demand(demand: DataFrame) -> DataFrame:
    """Keep rows with a non-null series ID, a non-null date and a finite quantity."""
    return demand.filter(
        col("unique_id").isNotNull() & col("ds").isNotNull() & is_finite("y")
    )


def read_daily_demand(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read demand and sum ``y`` per series and day. Days with no valid rows are not filled in."""
    demand = filter_valid_demand(read_table(spark, input_dir, "daily_demand"))
    return demand.groupBy(*SERIES_DAY_KEYS).agg(F.sum("y").alias("y"))


def materialize_holdout(spark: SparkSession, input_dir: str) -> DataFrame:
    """Materialize daily demand with holdout flags so the raw rows are scanned only once."""
    daily_demand = repartition_by_series(
        read_daily_demand(spark, input_dir), SERIES_KEYS
    )
    return materialize(mark_holdout(daily_demand, SERIES_KEYS, "ds", HORIZON_DAYS))


def segment_series(daily_demand: DataFrame) -> DataFrame:
    """Return the day count, first and last date, and history ``segment`` of each series."""
    series_stats = daily_demand.groupBy(*SERIES_KEYS).agg(
        count("*").alias("n_days"),
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
    )
    return series_stats.withColumn("segment", classify_history_length("n_days"))


def compute_series_weights(daily_demand: DataFrame) -> DataFrame:
    """Compute ``sample_weight`` per series as the total row count divided by its own row count."""
    return compute_inverse_frequency_weights(
        daily_demand.withColumn("_day", lit(1)), SERIES_KEYS, "_day"
    )
