"""Ingest raw files into the Parquet input tables, so that they are parsed only once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace
from pyspark.sql.types import StructType

from demandloom.sources.delimited import read_csv
from demandloom.sources.indicator_files import read_lines
from demandloom.sources.outputs import OutputStore, write_table
from demandloom.sources.storage import materialize
from demandloom.sources.tables import SCHEMAS, get_table_path
from demandloom.sources.workbooks import (
    get_file_statuses,
    read_workbook_files,
    get_sheet_rows,
    unpack_as_lines,
    unpack_workbooks,
    find_invalid_cells,
)

FORMATS = ("csv", "xlsx")

# Columns derived from a row's source file and position rather than from the sheet's cells.
_LINEAGE_COLUMNS = ("sheet_file", "row_no")
_STRING_DATE_COLUMNS = ("data_cotacao",)


def land(
    spark: SparkSession,
    table: str,
    folder: str,
    input_dir: str,
    file_format: str = "csv",
    multi_line: bool = True,
    workbook_files: DataFrame | None = None,
) -> DataFrame:
    """Load a folder of semicolon-delimited CSV files or workbooks into the named input table.

    Unreadable workbooks and invalid cells are reported. If no field contains a line break,
    ``multi_line=False`` lets Spark split a large CSV file across tasks.

    ``indicator_lines`` and ``sales_workbooks`` are stored unparsed, because downstream jobs report
    on every line and file. Indicator folders may mix both formats. Whenever workbooks are read,
    the rows of ``workbook_files`` (``file_name``, ``file_bytes``) are included as additional input.
    """

    def load_workbooks() -> DataFrame:
        files = read_workbook_files(spark, folder)
        return files if workbook_files is None else files.unionByName(workbook_files)

    outputs = OutputStore(spark, input_dir)
    if table == "indicator_lines":
        df = read_lines(spark, folder).union(
            _read_workbook_lines(load_workbooks(), outputs)
        )
    elif table == "sales_workbooks":
        df = load_workbooks()
    elif file_format == "xlsx":
        df = _read_workbook_table(table, load_workbooks(), outputs)
    else:
        df = read_csv(
            spark, folder, SCHEMAS[table], separator=";", multi_line=multi_line
        )
    return write_table(df, get_table_path(input_dir, table))


def _read_workbook_table(
    table: str, files: DataFrame, outputs: OutputStore
) -> DataFrame:
    schema = StructType.fromDDL(SCHEMAS[table])
    sheet_schema = StructType(
        [field for field in schema if field.name not in _LINEAGE_COLUMNS]
    ).toDDL()
    unpacked = materialize(unpack_workbooks(files, sheet_schema, _STRING_DATE_COLUMNS))
    outputs.report(f"rejected_{table}", get_file_statuses(unpacked).dropna())
    outputs.report(f"unusable_{table}_cells", find_invalid_cells(unpacked))
    return (
        get_sheet_rows(unpacked)
        .withColumnRenamed("file_name", "sheet_file")
        .select(schema.names)
    )


def _read_workbook_lines(files: DataFrame, outputs: OutputStore) -> DataFrame:
    """Read workbooks as numbered lines, using the file name without its extension as the source."""
    unpacked = materialize(unpack_as_lines(files))
    outputs.report("rejected_indicator_workbooks", get_file_statuses(unpacked).dropna())
    source_file = regexp_replace("file_name", r"\.xlsx\z", "")
    return get_sheet_rows(unpacked).select(source_file, "row_no", "line_text")
