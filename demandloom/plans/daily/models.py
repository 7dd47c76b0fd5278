"""Tree models for daily demand: training, holdout evaluation, persistence and inference."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from demandloom.operators.clustering import ClusteringModel, fit_kmeans
from demandloom.operators.profiles import (
    VOLUME_FEATURES,
    compute_volume_features,
    compute_inverse_frequency_weights,
)
from demandloom.operators.scoring import score_models
from demandloom.operators.tree_forecasts import (
    FeatureSpec,
    TreeForecaster,
    default_estimators,
    fit_forecasters,
    forecast_all,
)
from demandloom.operators.windows import split_train_test
from demandloom.plans import job, query
from demandloom.plans.daily.demand import (
    DAILY_FEATURES,
    HORIZON_DAYS,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    read_daily_demand,
    materialize_holdout,
)
from demandloom.sources.model_store import (
    has_forecaster,
    load_forecaster,
    save_forecaster,
)
from demandloom.sources.outputs import OutputStore
from demandloom.sources.storage import materialize

Estimators = Mapping[str, Estimator] | None

N_SERIES_CLUSTERS = 3
SAVED_MODEL_FEATURES = replace(DAILY_FEATURES, lags=(1, 3, 7))
MODEL_FOLDER = "best_model"


@dataclass(frozen=True)
class DailyModels:
    """Fitted forecasters and the clustering model that assigns the static ``cluster_id`` feature.

    For newly trained models, ``volumes`` holds the training set's materialized volume features.
    """

    forecasters: list[TreeForecaster]
    clustering: ClusteringModel | None
    volumes: DataFrame | None = None

    def forecast(self, days: DataFrame, volumes: DataFrame | None = None) -> DataFrame:
        """Forecast each series' next week with every model, using only that series' history."""
        cluster_ids = _assign_cluster_ids(
            volumes or compute_volume_features(days, SERIES_KEYS, "y"), self.clustering
        )
        return forecast_all(
            self.forecasters, days, DAILY_FEATURES, HORIZON_DAYS, cluster_ids
        )

    def holdout_forecast(self, train_df: DataFrame, test_df: DataFrame) -> DataFrame:
        """Forecast from the training set, left join the actual ``y`` and materialize the result."""
        forecast = self.forecast(train_df, self.volumes)
        return materialize(forecast.join(test_df, SERIES_DAY_KEYS, "left"))


@query
def boosted_tree_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forecast the holdout week of every series recursively with gradient-boosted trees."""
    return _forecast_holdout(spark, input_dir, "boosted")


@query
def random_forest_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forecast the holdout week of every series recursively with a random forest."""
    return _forecast_holdout(spark, input_dir, "forest")


@job
def train_and_save_best_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    estimators: Estimators = None,
) -> DataFrame:
    """Train the tree models, score them on the holdout set and save the best one.

    The model is saved to ``best_model`` in the output folder with its metrics and feature settings.
    """
    outputs = OutputStore(spark, output_dir)
    estimators = estimators or default_estimators()
    train_df, test_df = split_train_test(materialize_holdout(spark, input_dir))
    models = train_models(train_df, estimators, SAVED_MODEL_FEATURES)
    forecasts_with_actuals = models.holdout_forecast(train_df, test_df)
    scores = outputs.report(
        "daily_scores",
        score_models(forecasts_with_actuals, list(estimators), SERIES_KEYS),
    )

    best_row = scores.filter("is_best").first()
    if best_forecaster := {
        forecaster.name: forecaster for forecaster in models.forecasters
    }.get(best_row.model):
        metrics = {name: best_row[name] for name in ("mae", "mape", "weighted_rmse")}
        metadata = {"metrics": metrics, "clustering": asdict(models.clustering)}
        save_forecaster(
            spark, outputs.location(MODEL_FOLDER), best_forecaster, metadata
        )
    return scores.drop("n_series")


@job
def forecast_from_saved_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast the next week of every series with the model saved in the output folder.

    If no saved model exists, one is trained and saved first.
    """
    outputs = OutputStore(spark, output_dir)
    folder = outputs.location(MODEL_FOLDER)
    if not has_forecaster(spark, folder):
        train_and_save_best_model(spark, input_dir, outputs.folder)
    daily_demand = materialize(read_daily_demand(spark, input_dir))
    return outputs.table(
        "coming_week", load_models(spark, folder).forecast(daily_demand)
    )


def train_models(
    train_df: DataFrame,
    estimators: Mapping[str, Estimator],
    spec: FeatureSpec = DAILY_FEATURES,
) -> DailyModels:
    """Cluster and weight the series in a materialized training set, then fit the estimators."""
    volumes = materialize(compute_volume_features(train_df, SERIES_KEYS, "y"))
    kmeans_models = fit_kmeans(volumes, VOLUME_FEATURES, [N_SERIES_CLUSTERS])
    clustering = next(iter(kmeans_models.values()), None)
    weights = compute_inverse_frequency_weights(volumes, SERIES_KEYS, "y_count")
    examples = train_df.join(
        materialize(
            _assign_cluster_ids(volumes, clustering).join(weights, SERIES_KEYS)
        ),
        SERIES_KEYS,
    )
    return DailyModels(fit_forecasters(examples, spec, estimators), clustering, volumes)


def load_models(spark: SparkSession, folder: str) -> DailyModels:
    """Load the saved best model, if any. No model is saved when there is no training data."""
    if not has_forecaster(spark, folder):
        return DailyModels([], None)
    forecaster, metadata = load_forecaster(spark, folder)
    return DailyModels([forecaster], ClusteringModel(**metadata["clustering"]))


def _forecast_holdout(spark: SparkSession, input_dir: str, model: str) -> DataFrame:
    train_df, test_df = split_train_test(materialize_holdout(spark, input_dir))
    forecast = train_models(train_df, default_estimators([model])).holdout_forecast(
        train_df, test_df
    )
    return forecast.select(*SERIES_DAY_KEYS, "step", "y", "y_pred")


def _assign_cluster_ids(
    volumes: DataFrame, clustering: ClusteringModel | None
) -> DataFrame:
    cluster_id = clustering.label() if clustering else lit(0)
    return volumes.select(*SERIES_KEYS, cluster_id.alias("cluster_id"))
