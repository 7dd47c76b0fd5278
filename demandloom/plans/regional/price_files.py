"""Ingest raw crop price files, which arrive separately for each crop and in varying formats."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    unix_seconds,
    when,
)

from demandloom.functions.dates import parse_date
from demandloom.functions.numbers import finite, parse_decimal_comma
from demandloom.functions.text import null_if_blank, non_empty
from demandloom.operators.frames import create_literal_df
from demandloom.plans.regional.crops import CROPS
from demandloom.session import run_concurrently
from demandloom.sources import workbooks
from demandloom.sources.delimited import read_csv_as_strings
from demandloom.sources.outputs import OutputStore, write_table
from demandloom.sources.storage import join_path, exists, list_files, materialize
from demandloom.sources.tables import read_table, get_table_path

# Name of the price column in each crop's files, which also contain ``data`` and ``uf``.
PRICE_COLUMN_BY_CROP = {
    "feijao": "preco_feijao",
    "laranja": "preco_laranja",
    "trigo": "preco_trigo",
    "soja": "preco_medio",
    "milho": "preco_medio",
}

_RAW_PRICES_SCHEMA = (
    "file_name string, data string, uf string, preco string, cultura string"
)
_FILE_ERRORS_SCHEMA = "file_name string, problem string"
_FORMATS = ("csv", "xlsx", "parquet")
# Spark errors that indicate a bad file. Any other error is a cluster failure and fails the job.
_FILE_ERROR_PATTERN = re.compile(
    "FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER|CANNOT_MERGE|UNRESOLVED_COLUMN"
)


class _RawPriceBatch(NamedTuple):
    """Raw string values and file read errors from a batch of one crop's files."""

    cells: DataFrame | None
    problems: DataFrame | None


def ingest_price_files(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    *,
    workbook_files: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Load crop price files into the ``crop_prices`` table, and return the parsed quotes.

    The crop is inferred from the file or folder name prefix. Files may be semicolon-delimited CSV,
    xlsx or Parquet. Existing quotes are overwritten only for crops with a readable file.
    ``problem`` is 'bad_date', 'no_state', 'no_price' or null. Unreadable files and invalid cells
    are reported. ``workbook_files`` maps crops to additional workbooks, given as DataFrames of
    ``file_name`` and ``file_bytes``.
    """
    outputs = OutputStore(spark, output_dir)
    file_groups = defaultdict(list)
    unrecognized_files = []
    for name in list_files(spark, folder):
        crop = next((crop for crop in CROPS if name.lower().startswith(crop)), None)
        if crop and (file_format := name.rpartition(".")[2]) in _FORMATS:
            file_groups[crop, file_format].append(name)
        else:
            unrecognized_files.append((name, "unknown crop or format"))
    read_actions = [
        partial(_read, spark, folder, *group, names)
        for group, names in file_groups.items()
    ]
    batches_by_group = dict(zip(file_groups, run_concurrently(spark, *read_actions)))
    for crop, files in (workbook_files or {}).items():
        batches_by_group.setdefault((crop, "xlsx"), []).append(
            _read_workbooks(files, crop)
        )
    all_batches = [batch for batches in batches_by_group.values() for batch in batches]
    refreshed_crops = [
        crop
        for (crop, _), batches in batches_by_group.items()
        if any(batch.cells for batch in batches)
    ]

    empty_prices = create_literal_df(spark, [], _RAW_PRICES_SCHEMA)
    name_errors = create_literal_df(spark, unrecognized_files, _FILE_ERRORS_SCHEMA)
    raw_prices = reduce(
        DataFrame.union,
        filter(None, [batch.cells for batch in all_batches]),
        empty_prices,
    )
    file_errors = reduce(
        DataFrame.union,
        filter(None, [batch.problems for batch in all_batches]),
        name_errors,
    )
    raw_prices = raw_prices.dropna("all", subset=["data", "uf", "preco"])
    quotes = _parse_quotes(raw_prices)
    run_concurrently(
        spark,
        lambda: _write_quotes(quotes, refreshed_crops, outputs),
        lambda: outputs.report("rejected_price_files", file_errors),
        lambda: outputs.report("unusable_price_cells", _find_invalid_cells(raw_prices)),
    )
    return quotes


def _read(
    spark: SparkSession, folder: str, crop: str, file_format: str, names: Sequence[str]
) -> list[_RawPriceBatch]:
    """Read files as one batch. On failure, bisect recursively to isolate the unreadable files."""
    paths = [
        join_path(folder, re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", name)) for name in names
    ]
    required_columns = ["data", "uf", PRICE_COLUMN_BY_CROP[crop]]
    crop_column = lit(crop).alias("cultura")
    if file_format == "xlsx":
        return [_read_workbooks(workbooks.read_workbook_files(spark, *paths), crop)]
    try:
        if file_format == "csv":
            df = read_csv_as_strings(spark, paths, separator=";")
        else:
            df = spark.read.parquet(*paths, mergeSchema=True)
        string_columns = [
            _cast_to_string(name, dtype)
            for name, dtype in df.select(required_columns).dtypes
        ]
        return [
            _RawPriceBatch(
                materialize(
                    df.select("_metadata.file_name", *string_columns, crop_column)
                ),
                None,
            )
        ]
    except (PySparkException, Py4JJavaError) as error:
        if not (error_match := _FILE_ERROR_PATTERN.search(str(error))):
            raise
    if midpoint := len(names) // 2:
        read_batch = partial(_read, spark, folder, crop, file_format)
        return read_batch(names[:midpoint]) + read_batch(names[midpoint:])
    problem = (
        f"needs the columns {', '.join(required_columns)}"
        if "COLUMN" in error_match[0]
        else "unreadable"
    )
    return [
        _RawPriceBatch(
            None, create_literal_df(spark, [(names[0], problem)], _FILE_ERRORS_SCHEMA)
        )
    ]


def _read_workbooks(files: DataFrame, crop: str) -> _RawPriceBatch:
    required_columns = ["data", "uf", PRICE_COLUMN_BY_CROP[crop]]
    crop_column = lit(crop).alias("cultura")
    schema = ", ".join(f"{name} string" for name in required_columns)
    unpacked = materialize(
        workbooks.unpack_workbooks(files, schema, ["data"], keep_spaces=True)
    )
    file_statuses = workbooks.get_file_statuses(unpacked)
    raw_prices = workbooks.get_sheet_rows(unpacked).select(
        "file_name", *required_columns, crop_column
    )
    no_readable_files = file_statuses.filter(col("problem").isNull()).isEmpty()
    return _RawPriceBatch(
        None if no_readable_files else raw_prices, file_statuses.dropna()
    )


def _cast_to_string(name: str, dtype: str) -> Column:
    """Cast a column to string, truncating timestamps to dates.

    Timezone-aware timestamps use UTC, regardless of the session time zone.
    """
    value = col(name)
    if dtype == "timestamp":
        value = date_from_unix_date(floor(unix_seconds(value) / 86400).cast("int"))
    elif dtype == "timestamp_ntz":
        value = value.cast("date")
    return non_empty(value.cast("string")).alias(name)


def _parse_price() -> Column:
    text = col("preco")
    is_standard_number = text.rlike(r"\A\s*-?\d+(\.\d+)?([eE][-+]?\d+)?\s*\z")
    decimal_comma_value = when(text.contains(","), parse_decimal_comma(text))
    return finite(
        when(is_standard_number, text.try_cast("double")).otherwise(decimal_comma_value)
    )


def _parse_quotes(raw_prices: DataFrame) -> DataFrame:
    quote_date = parse_date("data").alias("quote_date")
    price = _parse_price().alias("preco")
    problem = (
        when(col("quote_date").isNull(), "bad_date")
        .when(col("uf").isNull(), "no_state")
        .when(col("preco").isNull(), "no_price")
    )
    return raw_prices.select("cultura", quote_date, "uf", price).withColumn(
        "problem", problem
    )


def _find_invalid_cells(raw_prices: DataFrame) -> DataFrame:
    parsed_columns = {"data": parse_date("data"), "preco": _parse_price()}
    invalid_values = [
        when(parsed.isNull(), null_if_blank(name)).alias(name)
        for name, parsed in parsed_columns.items()
    ]
    id_columns = ["cultura", "file_name"]
    unpivoted = raw_prices.select(*id_columns, *invalid_values).unpivot(
        id_columns, [*parsed_columns], "column_name", "cell_text"
    )
    return unpivoted.dropna()


def _write_quotes(
    quotes: DataFrame, refreshed_crops: Sequence[str], outputs: OutputStore
) -> None:
    spark = outputs.spark
    table_path = get_table_path(outputs.folder, "crop_prices")
    quote_date = col("quote_date").cast("string").alias("data_cotacao")
    prices = quotes.select("cultura", quote_date, "uf", "preco")
    if exists(spark, table_path):
        existing_prices = read_table(spark, outputs.folder, "crop_prices")
        prices = prices.union(
            existing_prices.filter(~col("cultura").isin(list(refreshed_crops)))
        )
    write_table(prices, table_path)
