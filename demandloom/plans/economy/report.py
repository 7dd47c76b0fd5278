"""End-to-end analysis of product sales and economic indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from demandloom.operators.anova import one_way_anova, tukey_pairs
from demandloom.operators.autocorrelation import (
    autocorrelation,
    cross_correlation,
    partial_autocorrelation,
)
from demandloom.operators.clustering import cluster, compute_elbow_curve
from demandloom.operators.correlation import monthly_correlation_matrix
from demandloom.operators.distributions import density
from demandloom.operators.profiles import (
    VOLUME_FEATURES,
    calendar_profile,
    get_numeric_columns,
)
from demandloom.plans import job
from demandloom.plans.company import seasonality
from demandloom.plans.economy import discovery, panel
from demandloom.plans.economy.aligned import align_with_indicators
from demandloom.plans.economy.families import predictor_lags
from demandloom.plans.economy.indicators import INDICATORS, read_monthly_indicators
from demandloom.plans.products import dynamics, sales, segments
from demandloom.plans.study import Tables, write_study
from demandloom.session import run_concurrently
from demandloom.sources.outputs import OutputStore


@job
def product_sales_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full product sales analysis, write each result as a table, and list the tables.

    Net sales are aggregated and materialized once, then reused for the clustering, distribution,
    seasonality, autocorrelation and leading indicator analyses.
    """
    outputs = OutputStore(spark, output_dir)
    monthly_sales, indicators = run_concurrently(
        spark,
        lambda: sales.product_month_sales(spark, input_dir, outputs.folder),
        lambda: read_monthly_indicators(spark, input_dir),
    )
    return write_study(
        outputs,
        {
            "economy": lambda: _build_economy_tables(
                monthly_sales, indicators, outputs
            ),
            "clusters": lambda: _build_cluster_tables(monthly_sales),
            "seasonality": lambda: _build_seasonality_tables(monthly_sales),
            "products": lambda: _build_product_tables(monthly_sales),
        },
    )


def _build_product_tables(monthly_sales: DataFrame) -> Tables:
    best_sellers = dynamics.get_best_sellers(monthly_sales)
    best_seller_series = sales.fill_product_span(
        monthly_sales.join(best_sellers, "codigo", "semi")
    )
    return {
        "largest_net_returns": lambda: sales.get_lowest_sales_months(monthly_sales),
        "best_seller_acf": lambda: autocorrelation(
            best_seller_series, sales.PRODUCT_KEYS
        ),
        "best_seller_patterns": lambda: dynamics.with_autocorrelation_patterns(
            best_sellers, monthly_sales
        ),
    }


def _build_cluster_tables(monthly_sales: DataFrame) -> Tables:
    volumes = segments.materialize_product_volumes(monthly_sales)
    clusters = cluster(volumes, VOLUME_FEATURES, segments.N_CLUSTERS)
    labelled = monthly_sales.join(clusters.select("codigo", "cluster_id"), "codigo")
    points = volumes.withColumn("entity", lit("codigo"))
    return {
        "elbow_curve": lambda: compute_elbow_curve(points, VOLUME_FEATURES, "entity"),
        "members": lambda: clusters,
        "sizes": lambda: segments.cluster_sizes(clusters),
        "calendar_profile": lambda: calendar_profile(
            labelled, ["cluster_id"], "periodo", "qty"
        ),
        "histogram": lambda: sales.compute_quantity_histograms(
            labelled, "cluster_id", "cluster"
        ),
        "density": lambda: density(labelled, ["cluster_id"], "qty"),
    }


def _build_seasonality_tables(monthly_sales: DataFrame) -> Tables:
    source = "product_sales"
    signed_totals = seasonality.source_series(
        {source: seasonality.signed_totals(monthly_sales, "net_qty")}
    )
    absolute_totals = seasonality.source_series(
        {source: panel.month_totals(monthly_sales)}
    )
    moments = seasonality.source_moments(
        {source: seasonality.product_month_moments(monthly_sales)}
    )
    return {
        "monthly_totals": lambda: absolute_totals,
        "total_pacf": lambda: partial_autocorrelation(absolute_totals, ["source"]),
        "decomposition": lambda: seasonality.seasonality_of(signed_totals),
        "month_anova": lambda: one_way_anova(moments, ["source"]),
        "month_tukey": lambda: tukey_pairs(moments, ["source"], "month"),
    }


def _build_economy_tables(
    monthly_sales: DataFrame, indicators: DataFrame, outputs: OutputStore
) -> Tables:
    totals = discovery.build_total_series(monthly_sales)
    total_panel = panel.build_total_panel(totals, indicators)
    aligned = align_with_indicators(totals, "scope", indicators)
    return {
        "driver_discovery": lambda: discovery.discover_drivers(
            totals, indicators, outputs
        ),
        "strong_leaders": lambda: discovery.strong_leaders(totals, indicators),
        "product_panel": lambda: panel.product_panel(monthly_sales, indicators),
        "month_totals": lambda: total_panel,
        "correlations": lambda: monthly_correlation_matrix(
            total_panel, get_numeric_columns(total_panel)
        ),
        "granger_tests": aligned.tests,
        "cross_correlation": lambda: cross_correlation(
            aligned.frame(), aligned.keys, INDICATORS
        ),
        "predictor_lags": lambda: predictor_lags(aligned),
    }
