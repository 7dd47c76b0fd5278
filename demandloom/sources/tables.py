"""Schemas and readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandloom.sources.storage import join_path

SCHEMAS = {
    "product_sales": "ano int, mes int, codigo bigint, venda double",
    "product_families": "codigo bigint, familia string",
    "sales_workbooks": "file_name string, file_bytes binary",
    "indicator_lines": "source_file string, line_no int, line_text string",
    "branch_sales": (
        "ano int, mes int, xmun string, cod string, xprod string, codfil string, "
        "xfantemit string, tipo string, qcom double"
    ),
    "town_aliases": "xmun string, nome_correto string",
    "gazetteer": "cod_ibge string, nome_oficial string, uf_oficial string",
    "credit_pages": (
        "response_id bigint, cod_ibge string, url string, fetched_at timestamp, "
        "http_status int, body string"
    ),
    "crop_output": (
        "sheet_file string, row_no int, municipio string, produto string, codigo string, "
        "ano int, quant_produzida_t bigint, percentual_utilizado double"
    ),
    "crop_prices": "cultura string, data_cotacao string, uf string, preco double",
    "daily_demand": "unique_id string, ds date, y double",
}


def get_table_path(input_dir: str, table_name: str) -> str:
    """Return the path of an input table, either a single Parquet file or a directory."""
    return join_path(input_dir, f"{table_name}.parquet")


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid inferring it from the file footers."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(input_dir, table_name)
    )
