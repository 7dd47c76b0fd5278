"""Save and load fitted forecasters with their settings."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from demandloom.operators.tree_forecasts import FeatureSpec, TreeForecaster
from demandloom.sources.storage import join_path, exists, publishing

_SETTINGS_FOLDER = "settings"


def save_forecaster(
    spark: SparkSession,
    model_dir: str,
    forecaster: TreeForecaster,
    metadata: Mapping[str, Any],
) -> None:
    """Save the model under its name alongside a JSON settings file, replacing any previous save.

    The settings include the step, lags, date features and column roles, plus ``metadata`` such as
    evaluation metrics.
    """
    settings = {
        "name": forecaster.name,
        "features": asdict(forecaster.spec),
        "target_range": [forecaster.lowest, forecaster.highest],
        **metadata,
    }
    with publishing(spark, model_dir) as staging_dir:
        PipelineModel([forecaster.model]).save(join_path(staging_dir, forecaster.name))
        settings_df = spark.range(1, numPartitions=1).select(lit(json.dumps(settings)))
        settings_df.write.text(join_path(staging_dir, _SETTINGS_FOLDER))


def has_forecaster(spark: SparkSession, model_dir: str) -> bool:
    """Return whether the directory contains a saved forecaster."""
    return exists(spark, join_path(model_dir, _SETTINGS_FOLDER))


def load_forecaster(
    spark: SparkSession, model_dir: str
) -> tuple[TreeForecaster, dict[str, Any]]:
    """Load a saved forecaster and return it with its full settings."""
    settings = json.loads(
        spark.read.text(join_path(model_dir, _SETTINGS_FOLDER)).first().value
    )
    (model,) = PipelineModel.load(join_path(model_dir, settings["name"])).stages
    spec = FeatureSpec(**settings["features"])
    return (
        TreeForecaster(settings["name"], spec, model, *settings["target_range"]),
        settings,
    )
