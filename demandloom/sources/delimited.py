"""Read and write CSV files with headers, preserving arbitrary text across a round trip."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from demandloom.functions.numbers import finite
from demandloom.functions.text import non_empty
from demandloom.sources.storage import publishing

# RFC 4180: quotes are escaped by doubling; backslashes and leading or trailing spaces are literal.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Cap the file size: multiline CSV is not splittable, so a single task must read each file.
ROWS_PER_FILE = 100_000


def write_csv(df: DataFrame, folder: str, separator: str = ",") -> None:
    """Overwrite ``folder`` with CSV files of at most ``ROWS_PER_FILE`` rows each."""
    with publishing(df.sparkSession, folder) as staging:
        df.write.options(
            sep=separator, maxRecordsPerFile=ROWS_PER_FILE, **_CSV_OPTIONS
        ).csv(staging)


def read_csv_as_strings(
    spark: SparkSession, paths: Sequence[str], separator: str = ","
) -> DataFrame:
    """Read CSV files with all columns as strings. The read fails if their headers differ."""
    reader = spark.read.options(sep=separator, enforceSchema=False, **_CSV_OPTIONS)
    return reader.csv(list(paths), reader.csv(list(paths)).schema, multiLine=True)


def read_csv(
    spark: SparkSession,
    folder: str,
    schema: str,
    separator: str = ",",
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files, with or without a byte order mark, using an explicit schema.

    The read fails if a header does not match the schema. Empty strings, non-finite numbers and
    values that cannot be parsed as their column type become null. If no field contains a line
    break, ``multi_line=False`` lets Spark split a large file across tasks.
    """
    reader = spark.read.schema(schema).options(
        sep=separator, multiLine=multi_line, enforceSchema=False, **_CSV_OPTIONS
    )
    df = reader.csv(str(folder))
    cleaners = {"string": non_empty, "double": finite}
    return df.select(
        [cleaners.get(dtype, col)(name).alias(name) for name, dtype in df.dtypes]
    )
