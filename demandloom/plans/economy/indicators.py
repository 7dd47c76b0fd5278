"""Load the twenty monthly economic indicators and interpolate their missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, broadcast, col, lit, sequence, year

from demandloom.functions.dates import MAX_MONTHS, is_valid_year, month_diff
from demandloom.functions.reshape import stack_columns, pivot_aggregates
from demandloom.operators.frames import to_local_relation
from demandloom.operators.series import MonthSpan, get_month_span
from demandloom.operators.windows import interpolate
from demandloom.plans import job, query
from demandloom.plans.products.sales import filter_valid_bookings
from demandloom.session import run_concurrently
from demandloom.sources.indicator_files import (
    parse_indicator_observations,
    get_latest_indicator_values,
    rejected_lines,
    find_invalid_values,
)
from demandloom.sources.landing import land
from demandloom.sources.outputs import OutputStore
from demandloom.sources.tables import read_table

# Indicator names from the source file headers, lowercased and with accents removed.
INDICATORS = (
    "aquisicao_imob",
    "contrucao_imobiliaria",
    "ibc_atividade_economica",
    "ind_custo_credito",
    "geral_ipca",
    "ipca_artigos_residencia",
    "reforma_ou_ampliacao",
    "tax_desocupacao",
    "inadimplencia",
    "fabri_eletrodomesticos",
    "fabricacao_fogoes_refrig_maq_lavar_seca",
    "fabri_outros_eletrodomesticos",
    "concessoes_credito_milhoes",
    "taxa_media_mensal_operacoes_credito",
    "consumo_eletrico_quantgwh",
    "intencao_consumo_familia",
    "rendimento_real_medio",
    "renda_nacional_disponivel_mi",
    "paridade_compra_salario",
    "endividamento_familias",
)


@job
def indicator_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the indicator files into a typed table with one value per indicator and month.

    Lines with invalid dates, non-numeric cells and duplicate months are reported.
    """
    lines = read_table(spark, input_dir, "indicator_lines")
    return write_indicators(lines, OutputStore(spark, output_dir))


@query
def indicator_interpolation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Linearly interpolate missing indicator values over the sales date range."""
    indicators, span = run_concurrently(
        spark,
        lambda: read_monthly_indicators(spark, input_dir),
        lambda: get_month_span(
            filter_valid_bookings(read_table(spark, input_dir, "product_sales"))
        ),
    )
    return interpolate_indicators(indicators, span)


def read_monthly_indicators(
    spark: SparkSession, input_dir: str, indicator_table: str | None = None
) -> DataFrame:
    """Return one row per month and one column per indicator, small enough to broadcast.

    Reads stored monthly values from ``indicator_table`` if given, otherwise parses the input lines.
    """
    if indicator_table:
        values = spark.read.parquet(indicator_table)
    else:
        values = get_latest_indicator_values(
            read_table(spark, input_dir, "indicator_lines")
        )
    return to_local_relation(
        _pivot_indicators(values.filter(is_valid_year(year("periodo"))), INDICATORS),
        MAX_MONTHS,
    )


def write_indicators(lines: DataFrame, outputs: OutputStore) -> DataFrame:
    """Write the ``indicators`` table and report invalid lines and cells and duplicate months."""
    values, _, _ = run_concurrently(
        outputs.spark,
        lambda: outputs.table("indicators", get_latest_indicator_values(lines)),
        lambda: outputs.report("rejected_lines", rejected_lines(lines)),
        lambda: outputs.report("unusable_indicator_cells", find_invalid_values(lines)),
    )
    outputs.report("repeated_months", values.filter(col("n_given") > 1))
    return values.drop("n_given")


def ingest_indicator_files(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    *,
    workbook_files: DataFrame | None = None,
) -> DataFrame:
    """Ingest indicator workbooks and semicolon-delimited files, and return all observations.

    ``is_current`` flags the value used for each indicator and month. Writes ``indicator_lines`` and
    the monthly ``indicators`` table, which can be passed to ``macro_panel``. Unreadable workbooks
    and invalid cells are reported. ``workbook_files`` supplies additional workbooks as a DataFrame
    with ``file_name`` and ``file_bytes`` columns.
    """
    outputs = OutputStore(spark, output_dir)
    lines = land(
        spark, "indicator_lines", folder, outputs.folder, workbook_files=workbook_files
    )
    write_indicators(lines, outputs)
    return parse_indicator_observations(lines)


def interpolate_indicators(
    indicators: DataFrame, span: MonthSpan, names: Sequence[str] = INDICATORS
) -> DataFrame:
    """Return one row per indicator and month in ``span``, interpolating only from values within it.

    Interpolation uses the next observation. In a backtest, pass the training span to avoid leakage.
    """
    offsets = sequence(lit(0), month_diff(span.start, span.end))
    months = indicators.sparkSession.tvf.explode(offsets)
    months = months.select(add_months(span.start, "col").alias("periodo"))
    unpivoted = months.join(broadcast(indicators), "periodo", "left").select(
        stack_columns(names).alias("indicator", "indicator_value"), "periodo"
    )
    interpolated = interpolate(unpivoted, ["indicator"], "periodo", "indicator_value")
    return interpolated.select("indicator", "periodo", "indicator_value", "was_filled")


def get_complete_indicators(
    indicators: DataFrame, span: MonthSpan, names=INDICATORS
) -> DataFrame:
    """Return the consecutive months in ``span`` with no nulls in ``names`` after interpolation."""
    return to_local_relation(
        _pivot_indicators(
            interpolate_indicators(indicators, span, names), names
        ).dropna(),
        MAX_MONTHS,
    )


def _pivot_indicators(values: DataFrame, names: Sequence[str]) -> DataFrame:
    columns = pivot_aggregates(
        "indicator", "indicator_value", {name: name for name in names}, F.max
    )
    return values.groupBy("periodo").agg(*columns)
