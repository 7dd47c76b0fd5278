"""Product clustering by sales volume and by demand pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from demandloom.operators.clustering import cluster
from demandloom.operators.profiles import VOLUME_FEATURES, compute_volume_features
from demandloom.operators.seasonality import PATTERN_FEATURES, describe_pattern
from demandloom.plans import query
from demandloom.plans.products.sales import (
    PRODUCT_KEYS,
    fill_global_span,
    read_product_months,
    materialize_product_months,
)
from demandloom.session import run_concurrently
from demandloom.sources.outputs import OutputStore
from demandloom.sources.storage import materialize

N_CLUSTERS = 3


@query
def product_volume_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group products into three clusters by monthly sales level, dispersion and history length."""
    volumes = materialize_product_volumes(read_product_months(spark, input_dir))
    return cluster(volumes, VOLUME_FEATURES, N_CLUSTERS)


@query
def product_pattern_clusters(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster products by level, dispersion, yearly autocorrelation and seasonal strength."""
    clusters = cluster_by_pattern(materialize_product_months(spark, input_dir))
    export_clusters(clusters, OutputStore(spark, output_dir))
    return clusters


def materialize_product_volumes(monthly_sales: DataFrame) -> DataFrame:
    """Compute and materialize the volume features of each product."""
    return materialize(compute_volume_features(monthly_sales, PRODUCT_KEYS, "qty"))


def cluster_by_pattern(materialized_sales: DataFrame) -> DataFrame:
    """Return pattern features and ``cluster_id``, using k=3, or k=2 for fewer than six products."""
    patterns = describe_pattern(fill_global_span(materialized_sales), PRODUCT_KEYS)
    patterns = materialize(patterns.select("codigo", *PATTERN_FEATURES))
    k = N_CLUSTERS if len(patterns.take(2 * N_CLUSTERS)) == 2 * N_CLUSTERS else 2
    return cluster(patterns, PATTERN_FEATURES, k, tie_breaker="codigo")


def export_clusters(clusters: DataFrame, outputs: OutputStore) -> None:
    """Write product features and cluster assignments as CSV, and report cluster sizes."""
    run_concurrently(
        outputs.spark,
        lambda: outputs.csv("product_clusters", clusters),
        lambda: outputs.report("cluster_sizes", cluster_sizes(clusters)),
    )


def cluster_sizes(clusters: DataFrame) -> DataFrame:
    """Count the products in each cluster."""
    return clusters.groupBy("cluster_id").agg(count("*").alias("n_products"))
