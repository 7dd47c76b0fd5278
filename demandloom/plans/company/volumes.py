"""Sales volume features and cluster count selection for all products and branches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from demandloom.operators.clustering import compute_elbow_curve
from demandloom.operators.profiles import (
    VOLUME_FEATURES,
    compute_volume_features,
    standardize,
)
from demandloom.plans import query
from demandloom.plans.products.sales import PRODUCT_KEYS, read_product_months
from demandloom.plans.regional.segments import entity_volumes
from demandloom.sources.storage import materialize
from demandloom.sources.tables import read_table


@query
def volume_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute quantity mean, standard deviation and count per product and branch, with z-scores."""
    z_score_columns = dict(zip(("z_mean", "z_std", "z_count"), VOLUME_FEATURES))
    return standardize(
        _materialize_all_volumes(spark, input_dir), ["entity"], z_score_columns
    )


@query
def elbow_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the clustering error for k = 1 to 10, separately for products and branches."""
    return compute_elbow_curve(
        _materialize_all_volumes(spark, input_dir), VOLUME_FEATURES, "entity"
    )


def _materialize_all_volumes(spark: SparkSession, input_dir: str) -> DataFrame:
    product_volumes = compute_volume_features(
        read_product_months(spark, input_dir), PRODUCT_KEYS, "qty"
    ).select(
        lit("codigo").alias("entity"),
        col("codigo").cast("string").alias("entity_key"),
        *VOLUME_FEATURES,
    )
    regional_volumes = entity_volumes(read_table(spark, input_dir, "branch_sales"))
    return materialize(product_volumes.unionByName(regional_volumes))
