"""Crop prices by state and main crops by town."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, lit

from demandloom.functions.dates import month_floor, parse_date
from demandloom.functions.numbers import round_for_ranking, is_finite
from demandloom.functions.reshape import pivot_aggregates
from demandloom.operators.joins import lookup_join
from demandloom.operators.ordering import with_running_totals
from demandloom.operators.windows import forward_fill
from demandloom.plans import query
from demandloom.plans.regional.towns import resolve_towns, get_town_codes
from demandloom.session import run_concurrently
from demandloom.sources.outputs import OutputStore
from demandloom.sources.storage import materialize
from demandloom.sources.tables import read_table

CROPS = ("feijao", "laranja", "trigo", "soja", "milho")
PRICE_COLUMNS = tuple(f"preco_{crop}" for crop in CROPS)
MAIN_SHARE_PCT = 90


@query
def state_month_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot quotes to one row per state and month with the mean price of each of five crops."""
    quotes = read_table(spark, input_dir, "crop_prices")
    is_valid = col("uf").isNotNull() & is_finite("preco") & col("cultura").isin(*CROPS)
    return (
        quotes.filter(is_valid)
        .withColumn("periodo", month_floor(parse_date("data_cotacao")))
        .filter(col("periodo").isNotNull())
        .groupBy("uf", "periodo")
        .agg(
            *pivot_aggregates("cultura", "preco", dict(zip(PRICE_COLUMNS, CROPS)), avg)
        )
    )


@query
def crop_sheet_fill_down(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forward-fill merged town and crop cells in harvest sheets and flag each crop's first row."""
    sheets = read_table(spark, input_dir, "crop_output")
    return forward_fill(
        sheets, "sheet_file", "row_no", ["municipio", "produto"], runs_of="produto"
    )


@query
def main_crops(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top crops that together cover over 90% of the farmland in each town with sales.

    The harvest rows for those towns are also exported as semicolon-delimited CSV.
    """
    harvests = materialize(_read_harvests_for_sales_towns(spark, input_dir))
    top_crops, _ = run_concurrently(
        spark,
        lambda: select_main_crops(harvests),
        lambda: OutputStore(spark, output_dir).csv("harvests", harvests, separator=";"),
    )
    return top_crops


@query
def main_crop_reach(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the towns where each crop is a main crop, to identify which prices to track."""
    return (
        select_main_crops(_read_harvests_for_sales_towns(spark, input_dir))
        .groupBy("produto")
        .agg(
            count("*").alias("n_towns"),
            count_if(col("rank_no") == 1).alias("n_towns_led"),
            avg("share").alias("mean_share"),
        )
    )


def select_main_crops(
    harvests: DataFrame, threshold: float = MAIN_SHARE_PCT
) -> DataFrame:
    """Select each town's top crops by mean share until the cumulative share exceeds ``threshold``.

    Shares are sorted in descending order, so only positive shares can cross the threshold.
    """
    shares = (
        harvests.filter(is_finite("percentual_utilizado"))
        .groupBy("municipio", "produto")
        .agg(avg("percentual_utilizado").alias("share"), lit(1).alias("crop"))
        .filter(col("share") > 0)
    )
    sort_order = [round_for_ranking("share").desc(), "produto"]
    ranked = with_running_totals(shares, ["municipio"], sort_order, ["share", "crop"])
    is_main_crop = (round_for_ranking("share_before") <= threshold) & (
        round_for_ranking("share_total") > threshold
    )
    return ranked.filter(is_main_crop).select(
        "municipio",
        "produto",
        (col("crop_before") + 1).cast("int").alias("rank_no"),
        "share",
        (col("share_before") + col("share")).alias("cumulative_share"),
    )


def _read_harvests_for_sales_towns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read forward-filled harvests with non-null town, crop and tonnage for towns with sales."""
    towns = get_town_codes(resolve_towns(spark, input_dir)).toDF("codigo")
    filled = crop_sheet_fill_down(spark, input_dir).drop("starts_run")
    complete = filled.dropna(subset=["municipio", "produto", "quant_produzida_t"])
    return lookup_join(complete, towns, ["codigo"], "semi").select(filled.columns)
