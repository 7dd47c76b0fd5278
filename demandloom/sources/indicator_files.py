"""Parse semicolon-delimited monthly indicator files using each file's own header.

The files vary in date format and column count, and contain footers and placeholders, so they are
read as numbered lines and parsed with Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    max_by,
    posexplode,
    regexp_replace,
    replace,
    split,
    struct,
    substring_index,
    trim,
    url_decode,
)

from demandloom.functions.dates import month_floor, parse_date
from demandloom.functions.numbers import parse_decimal_comma
from demandloom.functions.text import fold_name
from demandloom.operators.joins import lookup_join

_POSITION_COLUMNS = ("source_file", "row_no", "column_no")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every text file in a folder as numbered lines, using the ``indicator_lines`` schema."""
    files = spark.read.text(str(folder), wholetext=True)
    files = files.filter(~col("_metadata.file_name").endswith(".xlsx"))
    lines = split(regexp_replace("value", r"\r?\n\z", ""), r"\r?\n")
    return files.select(col("_metadata.file_name"), posexplode(lines)).select(
        url_decode(replace("file_name", lit("+"), lit("%2B"))).alias("source_file"),
        (col("pos") + 1).alias("line_no"),
        col("col").alias("line_text"),
    )


def get_latest_indicator_values(lines: DataFrame) -> DataFrame:
    """Return the latest value and the observation count (``n_given``) per ``indicator`` and month.

    Revisions follow the values they replace, so the latest is the last by file, line and column.
    """
    latest_value = max_by("indicator_value", struct(*_POSITION_COLUMNS)).alias(
        "indicator_value"
    )
    observations = _extract_indicator_cells(lines).filter(
        col("indicator_value").isNotNull()
    )
    return observations.groupBy("indicator", "periodo").agg(
        latest_value, count("*").alias("n_given")
    )


def parse_indicator_observations(lines: DataFrame) -> DataFrame:
    """Return every numeric observation with its source position and date.

    ``is_current`` flags the observations selected by ``get_latest_indicator_values``.
    """
    observations = (
        _extract_indicator_cells(lines)
        .filter(col("indicator_value").isNotNull())
        .drop("cell_text")
    )
    latest_positions = observations.groupBy("indicator", "periodo").agg(
        F.max(struct(*_POSITION_COLUMNS)).alias("_latest")
    )
    is_current = (struct(*_POSITION_COLUMNS) == col("_latest")).alias("is_current")
    joined = lookup_join(observations, latest_positions, ["indicator", "periodo"])
    return joined.select(*observations.columns, is_current)


def find_invalid_values(lines: DataFrame) -> DataFrame:
    """Return non-blank, non-numeric indicator cells from lines with a valid date."""
    is_invalid = col("indicator_value").isNull() & (trim("cell_text") != "")
    return (
        _extract_indicator_cells(lines)
        .filter(is_invalid)
        .select(*_POSITION_COLUMNS, "indicator", "cell_text")
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return non-header lines that do not start with a valid date."""
    return lines.filter((col("line_no") > 1) & _parse_line_date().isNull())


def _extract_indicator_cells(lines: DataFrame) -> DataFrame:
    """Explode lines that start with a valid date into one row per named indicator column."""
    headers = lines.filter(col("line_no") == 1).select(
        "source_file", _cells().alias("_names")
    )
    cells = (
        lookup_join(lines.filter(col("line_no") > 1), headers, ["source_file"], "inner")
        .withColumn("observed_on", _parse_line_date())
        .select("*", posexplode(_cells()).alias("_column", "cell_text"))
        .withColumn("indicator", fold_name(get("_names", "_column")))
    )
    is_indicator_column = (col("_column") > 0) & (col("indicator") != "")
    return cells.filter(is_indicator_column & col("observed_on").isNotNull()).select(
        "source_file",
        col("line_no").alias("row_no"),
        (col("_column") + 1).alias("column_no"),
        "indicator",
        "observed_on",
        month_floor("observed_on").alias("periodo"),
        parse_decimal_comma("cell_text").alias("indicator_value"),
        "cell_text",
    )


def _cells() -> Column:
    # A byte order mark can only appear in the first header cell, which is unused.
    return split("line_text", ";")


def _parse_line_date() -> Column:
    return parse_date(substring_index("line_text", ";", 1))
