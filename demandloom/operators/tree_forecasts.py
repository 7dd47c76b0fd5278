"""Recursive forecasting with a global tree ensemble trained across all series."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    get,
    lit,
    posexplode,
    reverse,
    when,
)

from demandloom.functions.dates import CALENDAR_FEATURES, add_periods
from demandloom.functions.numbers import array_sum, clamp
from demandloom.functions.reshape import collect_ordered_list
from demandloom.operators.binned_trees import (
    BinnedDataset,
    TreeEnsembleModel,
    bin_rows,
    can_fit_binned,
    fit_binned,
    is_in_binning_sample,
)
from demandloom.operators.series import repartition_by_series
from demandloom.operators.windows import (
    expanding_mean,
    lag_columns,
    rolling_mean,
    reverse_row_number,
    series_window,
)
from demandloom.session import run_concurrently
from demandloom.sources.storage import ensure_checkpoint_folder, materialize

TREE_MODELS = ("boosted", "forest")

# Use this ``labelCol`` to train on the target minus its expanding mean instead of the raw target.
# Shallow trees then do not need to use their few splits to model the level of each series.
DEVIATION = "deviation"

# Training data is split into at most ``_SMALL_TASKS`` small partitions before partition size grows.
# Boosting runs hundreds of short jobs, so tasks should be neither too small nor too numerous.
_ROWS_PER_TASK, _SMALL_TASKS = 25_000, 256
_MAX_ROWS_PER_TASK = 2_000_000
# Row count at which per-row cost outweighs per-job overhead, making binned blocks worthwhile.
BINNED_FROM_ROWS = 500_000


@dataclass(frozen=True)
class FeatureSpec:
    """The column roles and feature configuration of a model.

    Besides ``lags``, the features include the expanding mean of all earlier values and, for each k
    in ``mean_sizes``, a k-row rolling mean lagged by k rows. ``calendar`` names entries of
    ``CALENDAR_FEATURES``, and ``static`` names numeric columns that are constant within a series.
    """

    key: str
    time: str
    target: str
    step: str
    lags: Sequence[int]
    calendar: Sequence[str]
    mean_sizes: Sequence[int] = (3, 7, 14)
    static: Sequence[str] = ()
    weight: str | None = None

    @property
    def history_inputs(self) -> list[str]:
        """The names of the features derived from past target values."""
        lag_names = [f"lag_{lag}" for lag in self.lags]
        return [
            *lag_names,
            "expanding_mean",
            *[f"lagged_mean_{size}" for size in self.mean_sizes],
        ]

    @property
    def memory(self) -> int:
        """The lookback, in rows, required by the lag and rolling mean features."""
        return max(1, *self.lags, *[2 * size - 1 for size in self.mean_sizes])


@dataclass(frozen=True)
class TreeForecaster:
    """A fitted ensemble with its feature spec and the range of its training target."""

    name: str
    spec: FeatureSpec
    model: Model
    lowest: float
    highest: float

    def forecast(
        self, history: DataFrame, horizon: int, static_df: DataFrame | None = None
    ) -> DataFrame:
        """Forecast ``horizon`` steps recursively, feeding each prediction back in as history.

        Each series is aggregated to one state row with its latest values, sum and count, and joined
        to ``static_df``. The steps are then chained projections, with no shuffle between them.
        """
        return self.forecast_from(
            _build_initial_state(history, self.spec, static_df), horizon
        )

    def forecast_from(self, state: DataFrame, horizon: int) -> DataFrame:
        """Forecast from a precomputed state with one row per series. See ``forecast``."""
        spec = self.spec
        next_time = add_periods(spec.time, 1, spec.step)
        feature_exprs = _build_features_from_state(spec, next_time)
        features = array_to_vector(_assemble_features(feature_exprs, spec))
        y_pred = self._as_target(col("prediction"), feature_exprs)
        next_state_cols = [
            spec.key,
            *spec.static,
            next_time.alias(spec.time),
            concat(array(y_pred), "_latest").alias("_latest"),
            (col("_sum") + y_pred).alias("_sum"),
            (col("_count") + 1).alias("_count"),
        ]
        for _ in range(horizon):
            state = self.model.transform(state.withColumn("features", features)).select(
                next_state_cols
            )
            if isinstance(self.model, TreeEnsembleModel):
                # Force a stage boundary, or every chained step would hold its own Python worker.
                state = materialize(state)

        predictions = posexplode(F.slice("_latest", 1, horizon)).alias(
            "_back", "y_pred"
        )
        return state.select(spec.key, spec.time, predictions).select(
            spec.key,
            add_periods(spec.time, -col("_back"), spec.step).alias(spec.time),
            (horizon - col("_back")).alias("step"),
            lit(self.name).alias("model"),
            "y_pred",
        )

    def _as_target(
        self, prediction: Column, feature_exprs: Mapping[str, Column]
    ) -> Column:
        if self.model.getLabelCol() == DEVIATION:
            return _expanding_mean_or_zero(feature_exprs) + prediction
        # A tree with an empty bootstrap sample predicts 0, which on tiny datasets can push the
        # ensemble's prediction outside the target range.
        return clamp(prediction, self.lowest, self.highest)


def default_estimators(names: Sequence[str] = TREE_MODELS) -> dict[str, Estimator]:
    """Return the named default estimators: gradient boosting or random forest, 100 trees each."""
    estimators = {
        "boosted": GBTRegressor(
            labelCol=DEVIATION,
            maxIter=100,
            maxDepth=3,
            maxBins=32,
            minInstancesPerNode=30,
            seed=42,
        ),
        "forest": RandomForestRegressor(
            numTrees=100, maxDepth=8, maxBins=32, featureSubsetStrategy="all", seed=42
        ),
    }
    return {name: estimators[name] for name in names}


def with_features(series: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add the features defined by ``spec``, without leaking current or future target values."""
    window = series_window([spec.key], spec.time)
    history = [
        *lag_columns(spec.target, spec.lags, window).values(),
        expanding_mean(spec.target, window),
        *[
            rolling_mean(spec.target, size, window, lag=size)
            for size in spec.mean_sizes
        ],
    ]
    calendar = {name: CALENDAR_FEATURES[name](spec.time) for name in spec.calendar}
    return series.withColumns({**dict(zip(spec.history_inputs, history)), **calendar})


def fit_forecasters(
    series: DataFrame, spec: FeatureSpec, estimators: Mapping[str, Estimator]
) -> list[TreeForecaster]:
    """Fit each estimator on all rows of all series. Return an empty list for empty input.

    On large datasets, supported ensembles are trained by ``fit_binned`` with the same
    hyperparameters. Its bin edges and bootstrap samples differ from MLlib's.
    """
    spark = series.sparkSession
    n_rows, min_target, max_target = series.agg(
        count("*"), F.min(spec.target), F.max(spec.target)
    ).first()
    if not n_rows:
        return []
    feature_exprs = {name: col(name) for name in (*spec.history_inputs, *spec.calendar)}
    features = _assemble_features(feature_exprs, spec)
    row_hash = F.hash(spec.key, spec.time)
    label_and_weight_cols = [
        col(spec.target).alias("label"),
        (col(spec.target) - _expanding_mean_or_zero(feature_exprs)).alias(DEVIATION),
        # Sums of single-precision weights are exact in any order, which keeps runs deterministic.
        (col(spec.weight) if spec.weight else lit(1.0)).cast("float").alias("weight"),
    ]
    is_large = n_rows >= BINNED_FROM_ROWS
    binned_estimators = {
        name: est
        for name, est in estimators.items()
        if is_large and can_fit_binned(est)
    }
    mllib_estimators = {
        name: est for name, est in estimators.items() if name not in binned_estimators
    }

    def featurize(df: DataFrame) -> DataFrame:
        return with_features(repartition_by_series(df, [spec.key]), spec)

    def build_array_dataset(df: DataFrame) -> DataFrame:
        feature_array = features.cast("array<double>").alias("features")
        return featurize(df).select(
            feature_array, *label_and_weight_cols, row_hash.alias("lot")
        )

    @cache
    def get_binned_dataset(n_bins: int) -> BinnedDataset:
        # Computing bin edges up front lets features be binned on the fly without storing them raw.
        candidates = build_array_dataset(
            _sample_with_history(series, spec, is_in_binning_sample(row_hash, n_rows))
        )
        matching_estimators = [
            est for est in binned_estimators.values() if est.getMaxBins() == n_bins
        ]
        return bin_rows(
            build_array_dataset(series), n_rows, matching_estimators, candidates
        )

    @cache
    def get_vector_dataset() -> DataFrame:
        # Bagging and split candidates depend on partitioning and row order, so both are derived
        # from the data alone and are independent of cluster size.
        min_partitions = min(math.ceil(n_rows / _ROWS_PER_TASK), _SMALL_TASKS)
        n_partitions = max(min_partitions, math.ceil(n_rows / _MAX_ROWS_PER_TASK))
        repartitioned = featurize(series).repartition(n_partitions, spec.key, spec.time)
        ordered = repartitioned.sortWithinPartitions(spec.key, spec.time)
        ensure_checkpoint_folder(spark)
        return ordered.select(
            array_to_vector(features).alias("features"), *label_and_weight_cols
        ).checkpoint()

    fit_jobs = [
        partial(est.fit, get_vector_dataset(), {est.weightCol: "weight"})
        for est in mllib_estimators.values()
    ]
    models = dict(zip(mllib_estimators, run_concurrently(spark, *fit_jobs)))
    # Fit sequentially, since a concurrent fit would cache its blocks on the few idle executors.
    models |= {
        name: fit_binned(get_binned_dataset(est.getMaxBins()), est)
        for name, est in binned_estimators.items()
    }
    return [
        TreeForecaster(name, spec, models[name], min_target, max_target)
        for name in estimators
    ]


def forecast_all(
    forecasters: Sequence[TreeForecaster],
    history: DataFrame,
    spec: FeatureSpec,
    horizon: int,
    static_df: DataFrame | None = None,
) -> DataFrame:
    """Union the forecasts of all models. The result is empty if there are no forecasters.

    Models with the same feature spec share a materialized initial state, so the history is read
    once per spec.
    """
    empty_df = history.limit(0).select(
        spec.key,
        spec.time,
        lit(0).alias("step"),
        lit("").alias("model"),
        lit(0.0).alias("y_pred"),
    )
    specs = [forecaster.spec for forecaster in forecasters]
    get_state = cache(
        lambda index: materialize(
            _build_initial_state(history, specs[index], static_df)
        )
    )
    states = [get_state(specs.index(model_spec)) for model_spec in specs]
    jobs = [
        partial(forecaster.forecast_from, state, horizon)
        for forecaster, state in zip(forecasters, states)
    ]
    return reduce(
        DataFrame.union, run_concurrently(history.sparkSession, *jobs), empty_df
    )


def _sample_with_history(
    series: DataFrame, spec: FeatureSpec, is_sampled: Column
) -> DataFrame:
    """Return a bounded sample of rows, plus the earlier rows needed to compute their features."""
    key, time = col(spec.key), col(spec.time)
    cutoffs = (
        series.filter(is_sampled)
        .groupBy(key.alias("_key"))
        .agg(F.max(time).alias("_end"))
    )
    join_condition = key.eqNullSafe(col("_key")) & (
        time.isNull() | (time <= col("_end"))
    )
    return series.join(broadcast(cutoffs), join_condition, "semi")


def _build_initial_state(
    history: DataFrame, spec: FeatureSpec, static_df: DataFrame | None
) -> DataFrame:
    state = _get_latest_state(history, spec)
    return (
        state.join(static_df.select(spec.key, *spec.static), spec.key)
        if spec.static
        else state
    )


def _get_latest_state(history: DataFrame, spec: FeatureSpec) -> DataFrame:
    # Match the sort order of ``reverse_row_number`` to compute all three columns in one pass.
    desc_window = Window.partitionBy(spec.key).orderBy(desc(spec.time))
    full_frame = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_stats = repartition_by_series(history, [spec.key]).withColumns(
        {
            "_from_end": reverse_row_number([spec.key], spec.time),
            "_sum": F.sum(spec.target).over(full_frame),
            "_count": count("*").over(full_frame),
        }
    )
    return (
        with_stats.filter(col("_from_end") <= spec.memory)
        .groupBy(spec.key)
        .agg(
            collect_ordered_list(spec.target, "_from_end").alias("_latest"),
            *[F.max(name).alias(name) for name in (spec.time, "_sum", "_count")],
        )
    )


def _build_features_from_state(spec: FeatureSpec, date: Column) -> dict[str, Column]:
    """Build the same features as ``with_features`` for the next step, from a series' state row."""

    def compute_lagged_mean(size: int) -> Column:
        values = F.slice("_latest", size, size)
        return when(
            F.size("_latest") >= 2 * size - 1, array_sum(reverse(values)) / size
        )

    history = [
        *[get("_latest", lag - 1) for lag in spec.lags],
        col("_sum") / col("_count"),
        *map(compute_lagged_mean, spec.mean_sizes),
    ]
    calendar = {name: CALENDAR_FEATURES[name](date) for name in spec.calendar}
    return {**dict(zip(spec.history_inputs, history)), **calendar}


def _assemble_features(
    feature_exprs: Mapping[str, Column], spec: FeatureSpec
) -> Column:
    """Build the feature array, imputing null lags with the expanding mean (MLlib rejects nulls)."""
    history = [
        coalesce(feature_exprs[name], _expanding_mean_or_zero(feature_exprs))
        for name in spec.history_inputs
    ]
    covariates = [*[feature_exprs[name] for name in spec.calendar], *spec.static]
    return array(*history, *covariates)


def _expanding_mean_or_zero(feature_exprs: Mapping[str, Column]) -> Column:
    return coalesce(feature_exprs["expanding_mean"], lit(0.0))
