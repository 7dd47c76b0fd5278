"""Build the branch sales feature table and monthly tree-based forecasts per branch cluster."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count, greatest, lit

from demandloom.functions.dates import MAX_MONTHS
from demandloom.functions.numbers import total
from demandloom.operators.frames import to_local_relation
from demandloom.operators.joins import FACT_COUNT_COLUMN, join_monthly_lookup
from demandloom.operators.profiles import compute_inverse_frequency_weights
from demandloom.operators.scoring import score_models
from demandloom.operators.series import fill_missing_months
from demandloom.operators.tree_forecasts import (
    FeatureSpec,
    default_estimators,
    fit_forecasters,
    forecast_all,
)
from demandloom.operators.windows import (
    mark_holdout,
    split_train_test,
    with_lags_and_rolling_means,
)
from demandloom.plans import job, query
from demandloom.plans.regional.sales import with_month
from demandloom.plans.regional.segments import CLUSTERS, cluster_entities, with_clusters
from demandloom.session import run_concurrently
from demandloom.sources.outputs import OutputStore
from demandloom.sources.storage import materialize
from demandloom.sources.tables import read_table

HOLDOUT_MONTHS = 7
MONTHLY_FEATURES = FeatureSpec(
    key="cluster_id",
    time="periodo",
    target="y",
    step="month",
    lags=(1, 7, 14),
    calendar=("month_no", "year_no"),
    weight="sample_weight",
)


@job
def sales_feature_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the feature table: every sale with cluster, weight, lags and rolling means.

    Clusters are assigned by branch, and sample weights by inverse product frequency. Lags and
    rolling means use each product's monthly totals. The written table keeps all input columns.
    """
    raw_sales = read_table(spark, input_dir, "branch_sales")
    sales = with_month(raw_sales)
    aggregated = sales.groupBy("cod", "periodo").agg(
        count("*").alias(FACT_COUNT_COLUMN), total("qcom").alias("month_qty")
    )
    clusters, monthly_totals = run_concurrently(
        spark,
        lambda: cluster_entities(raw_sales, ["xfantemit"]),
        lambda: materialize(aggregated),
    )
    lag_features = with_lags_and_rolling_means(
        monthly_totals.dropna().drop(FACT_COUNT_COLUMN), ["cod"], "periodo", "month_qty"
    )
    weights = compute_inverse_frequency_weights(
        monthly_totals.dropna(subset="cod"), ["cod"], FACT_COUNT_COLUMN
    )
    feature_lookup = monthly_totals.drop("month_qty").join(weights, "cod", "left")
    feature_lookup = feature_lookup.join(lag_features, ["cod", "periodo"], "left")

    enriched = join_monthly_lookup(
        with_clusters(sales, clusters, {"xfantemit": "cluster_id"}),
        feature_lookup,
        "cod",
    )
    feature_columns = [name for name in enriched.columns if name not in sales.columns]
    outputs = OutputStore(spark, output_dir)
    stored = outputs.table(
        "sales_features", enriched.select(*sales.columns, *feature_columns)
    )
    return stored.select(
        "periodo", "cod", "codfil", "xfantemit", "qcom", *feature_columns
    )


@query
def branch_cluster_monthly_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    feature_table: str | None = None,
    estimators: Mapping[str, Estimator] | None = None,
) -> DataFrame:
    """Forecast each branch cluster's last seven months with two tree models, and flag the best.

    Reads the output of ``sales_feature_table`` from ``feature_table``, or builds it if no path is
    given. A month's sample weight is the sum of its sales' weights. Clusters with no history before
    the seven-month holdout are excluded from training and forecasting.
    """
    outputs = OutputStore(spark, output_dir)
    estimators = estimators or default_estimators()
    if feature_table:
        features = spark.read.parquet(feature_table)
    else:
        features = sales_feature_table(spark, input_dir, outputs.folder)
    outputs.table(
        "branch_clusters",
        features.select("xfantemit", "cluster_id").dropna().distinct(),
    )

    monthly_totals = (
        features.dropna(subset=["cluster_id", "periodo"])
        .groupBy("cluster_id", "periodo")
        .agg(total("qcom").alias("y"), total("sample_weight").alias("sample_weight"))
    )
    series = fill_missing_months(
        monthly_totals, ["cluster_id"], {"y": 0.0, "sample_weight": 0.0}
    )
    flagged_series = mark_holdout(series, ["cluster_id"], "periodo", HOLDOUT_MONTHS)
    training, holdout = split_train_test(
        to_local_relation(flagged_series, CLUSTERS * MAX_MONTHS), "is_tail"
    )

    # Give months without weighted sales the minimum sale weight, so their zero targets affect the fit.
    training = training.withColumn("sample_weight", greatest("sample_weight", lit(1.0)))
    forecasters = fit_forecasters(training, MONTHLY_FEATURES, estimators)
    forecasts = materialize(
        forecast_all(forecasters, training, MONTHLY_FEATURES, HOLDOUT_MONTHS)
    )
    with_actuals = forecasts.join(broadcast(holdout), ["cluster_id", "periodo"])
    scores = score_models(with_actuals, list(estimators), ["cluster_id"])
    scored = with_actuals.join(
        broadcast(outputs.report("monthly_scores", scores)), "model"
    )
    return scored.select("cluster_id", "model", "periodo", "y", "y_pred", "is_best")
