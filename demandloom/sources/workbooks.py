"""Read xlsx workbooks. Files are parsed on executors, and cells are cast with Spark expressions."""

from __future__ import annotations

import datetime
import io
import math
import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Collection, Iterator, Sequence
from decimal import Decimal
from typing import NamedTuple
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    explode,
    get,
    lit,
    map_filter,
    map_from_arrays,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from demandloom.functions.dates import parse_date
from demandloom.functions.numbers import parse_decimal_point, parse_integer
from demandloom.functions.text import null_if_blank
from demandloom.operators.frames import ensure_parallelism

_UNPACKED_SCHEMA = "file_name string, row_no int, cells array<string>, problem string"
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
# IDs of the built-in date formats, and a pattern for the non-placeholder parts of a custom format:
# quoted text, escaped characters and bracketed colours or locales.
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), *range(34, 37), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')


class _Cell(NamedTuple):
    """A cell's text. Numeric cells also carry the ``epoch`` year of the workbook's date system."""

    text: str
    epoch: int | None = None
    shows_date: bool = False


_Sheet = Iterator[tuple[int, dict[int, _Cell]]]


def read_workbook_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Load xlsx files from file or directory paths as ``file_name`` and ``file_bytes``."""
    files = spark.read.format("binaryFile").load(
        [*map(str, paths)], pathGlobFilter="*.xlsx"
    )
    return files.select(
        substring_index("path", "/", -1).alias("file_name"),
        col("content").alias("file_bytes"),
    )


def unpack_workbooks(
    files: DataFrame,
    schema: str,
    date_cols: Collection[str] = (),
    keep_spaces: bool = False,
) -> DataFrame:
    """Read the columns of ``schema`` from the first sheet of each workbook, by header name.

    Each file also yields a status row with a null ``row_no``, whose ``problem`` holds the rejection
    reason or null on success. Materialize the result, then split it with ``get_sheet_rows``,
    ``get_file_statuses`` and ``find_invalid_cells``. Cells that cannot be cast become null, as do
    whitespace-only cells unless ``keep_spaces`` is set.

    A number is treated as a serial date in the workbook's date system if its column is a date, a
    timestamp or a string column listed in ``date_cols``, or if it is a date-formatted cell in any
    string column. In string columns, dates are formatted as ``yyyy-MM-dd``.
    """
    column_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }

    def format_cell(cell: _Cell | None, name: str) -> str | None:
        if cell is None or not (keep_spaces or cell.text.strip()):
            return None
        data_type = "date" if name in date_cols else column_types[name]
        is_date = (
            data_type in ("date", "timestamp")
            or data_type == "string"
            and cell.shows_date
        )
        return (
            _format_serial_date(cell, data_type == "timestamp")
            if is_date and cell.epoch
            else cell.text
        )

    def parse_sheet(sheet: _Sheet) -> tuple[dict[int, list], str | None]:
        header_row_no, header = next(sheet, (1, {}))
        positions = {}
        for position, header_cell in sorted(
            header.items() if header_row_no == 1 else []
        ):
            positions.setdefault(header_cell.text.strip().lower(), position)
        if missing := [name for name in column_types if name not in positions]:
            return {}, f"missing columns: {', '.join(missing)}"
        rows = (
            (
                row_no,
                [format_cell(row.get(positions[name]), name) for name in column_types],
            )
            for row_no, row in sheet
        )
        return {
            row_no: cells for row_no, cells in rows if any(cells) and row_no > 1
        }, None

    typed_cols = {
        name: _cast_cell(get("cells", i), column_types[name])
        for i, name in enumerate(column_types)
    }
    invalid_values = [
        when(value.isNull(), get("cells", i))
        for i, value in enumerate(typed_cols.values())
    ]
    invalid_cells = map_from_arrays(lit(list(column_types)), array(*invalid_values))
    return _unpack_files(files, parse_sheet).select(
        "file_name",
        "row_no",
        *[value.alias(name) for name, value in typed_cols.items()],
        "problem",
        map_filter(
            invalid_cells, lambda _, cell: null_if_blank(cell).isNotNull()
        ).alias("unusable"),
    )


def unpack_as_lines(files: DataFrame) -> DataFrame:
    """Like ``unpack_workbooks``, but return each row as a semicolon-delimited ``line_text``.

    The first column holds dates. In other columns, numbers use a decimal comma, while text and
    dates below the header are quoted so they cannot be parsed as numbers.
    """

    def format_cell(cell: _Cell | None, row_no: int, column_no: int) -> str:
        if cell is None or not cell.text.strip():
            return ""
        is_date = cell.epoch and (cell.shows_date or column_no == 1)
        text = _format_serial_date(cell) if is_date else cell.text.replace(";", ",")
        if row_no == 1 or column_no == 1:
            return text
        return text.replace(".", ",") if cell.epoch and not is_date else f'"{text}"'

    def parse_sheet(sheet: _Sheet) -> tuple[dict[int, list], None]:
        return {
            row_no: [
                format_cell(row.get(column_no), row_no, column_no)
                for column_no in range(1, max(row) + 1)
            ]
            for row_no, row in sheet
            if row
        }, None

    line = array_join("cells", ";").alias("line_text")
    return _unpack_files(files, parse_sheet).select(
        "file_name", "row_no", line, "problem"
    )


def get_sheet_rows(unpacked: DataFrame) -> DataFrame:
    """Return the typed rows of all readable workbooks."""
    return unpacked.where(col("row_no").isNotNull()).drop("problem", "unusable")


def get_file_statuses(unpacked: DataFrame) -> DataFrame:
    """Return one row per workbook, with its read error, if any, in ``problem``."""
    return unpacked.where(col("row_no").isNull()).select("file_name", "problem")


def find_invalid_cells(unpacked: DataFrame) -> DataFrame:
    """Return the non-blank cells that could not be cast to their column's type."""
    cells = explode("unusable").alias("column_name", "cell_text")
    return unpacked.select("file_name", "row_no", cells)


def _cast_cell(cell: Column, data_type: str) -> Column:
    if data_type in ("int", "bigint"):
        return parse_integer(cell, data_type)
    if data_type == "timestamp":
        return when(cell.rlike(r"\A\s*\d{4}-\d\d-\d\d"), cell).try_cast(data_type)
    parsers = {"double": parse_decimal_point, "date": parse_date}
    return (
        parsers[data_type](cell) if data_type in parsers else cell.try_cast(data_type)
    )


def _unpack_files(
    files: DataFrame,
    parse_sheet: Callable[[_Sheet], tuple[dict[int, list], str | None]],
) -> DataFrame:
    """Apply ``parse_sheet`` to each file's first sheet. The xlsx format limits the sheet size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(_UNPACKED_SCHEMA))

    def unpack_partition(batches):
        for batch in batches:
            for file_name, content in zip(
                batch["file_name"].to_pylist(), batch["file_bytes"]
            ):
                try:
                    with zipfile.ZipFile(io.BytesIO(content.as_py())) as archive:
                        rows, problem = parse_sheet(_iter_first_sheet(archive))
                except _CORRUPT_FILE_ERRORS as error:
                    rows, problem = {}, f"unreadable: {type(error).__name__}: {error}"
                file_names = [file_name] * (len(rows) + 1)
                problems = [problem] + [None] * len(rows)
                columns = [file_names, [None, *rows], [None, *rows.values()], problems]
                yield pa.record_batch(columns, schema=arrow_schema)

    return ensure_parallelism(files.select("file_name", "file_bytes")).mapInArrow(
        unpack_partition, _UNPACKED_SCHEMA
    )


def _format_serial_date(cell: _Cell, with_time: bool = False) -> str:
    """Convert an Excel serial date to ISO format, or return the original text if it is invalid.

    The 1900 date system starts at 1, and serial 60 is the nonexistent 29 February 1900.
    """
    try:
        days = float(cell.text)
        if days < 0 or cell.epoch == 1900 and int(days) in (0, 60):
            return cell.text
        days -= 0 if cell.epoch == 1904 else 1 + (days > 60)
        timestamp = datetime.datetime(cell.epoch, 1, 1) + datetime.timedelta(
            0, round(days * 86400)
        )
    except (ValueError, OverflowError):
        return cell.text
    return timestamp.isoformat(" ") if with_time else timestamp.date().isoformat()


def _iter_first_sheet(archive: zipfile.ZipFile) -> _Sheet:
    """Stream the first worksheet as (row number, non-empty cells by column number)."""
    workbook_path = _find_part_by_type(
        _read_relationships(archive, ""), "officeDocument", "xl/workbook.xml"
    )
    relationships = _read_relationships(archive, workbook_path)
    workbook = ElementTree.fromstring(archive.read(workbook_path))
    date1904_flags = [
        properties.get("date1904") for properties in workbook.findall("{*}workbookPr")
    ]
    epoch = 1904 if {"1", "true"} & set(date1904_flags) else 1900
    date_styles = _read_date_styles(
        archive, _find_part_by_type(relationships, "styles", "xl/styles.xml")
    )
    first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
    sheet_path = relationships[
        [value for key, value in first_sheet.items() if key.endswith("}id")][0]
    ][1]
    strings_path = _find_part_by_type(
        relationships, "sharedStrings", "xl/sharedStrings.xml"
    )
    shared_strings = []
    if strings_path in archive.namelist():
        shared_strings = [
            _read_rich_text(item)
            for item in ElementTree.fromstring(archive.read(strings_path))
        ]

    row_no = 0
    for _, row in ElementTree.iterparse(archive.open(sheet_path)):
        if row.tag.rpartition("}")[2] != "row":
            continue
        row_no = int(row.get("r", row_no + 1))
        column_no = 0
        cells = {}
        for cell in row:
            column_no = _parse_column_number(cell.get("r", "")) or column_no + 1
            if text := _read_cell_text(cell, shared_strings):
                cell_epoch = epoch if cell.get("t", "n") == "n" else None
                cells[column_no] = _Cell(
                    text, cell_epoch, cell.get("s", "0") in date_styles
                )
        row.clear()
        yield row_no, cells


def _read_date_styles(archive: zipfile.ZipFile, styles_path: str) -> set[str]:
    """Return the indices of the cell styles that use a date format."""
    if styles_path not in archive.namelist():
        return set()
    styles = ElementTree.fromstring(archive.read(styles_path))
    is_date_format = dict.fromkeys(map(str, _DATE_FORMAT_IDS), True)
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        placeholders = _FORMAT_LITERALS.sub(
            "", custom_format.get("formatCode", "")
        ).lower()
        is_date_format[custom_format.get("numFmtId")] = (
            "d" in placeholders or "y" in placeholders
        )
    format_ids = [style.get("numFmtId") for style in styles.findall("{*}cellXfs/{*}xf")]
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }


def _read_relationships(
    archive: zipfile.ZipFile, part_path: str
) -> dict[str, tuple[str, str]]:
    """Return a package part's relationships as (type, archive path), keyed by relationship ID."""
    directory, name = posixpath.split(part_path)
    rels_path = posixpath.join(directory, "_rels", f"{name}.rels")
    relationships = (
        ElementTree.fromstring(archive.read(rels_path))
        if rels_path in archive.namelist()
        else []
    )
    return {
        rel.get("Id"): (
            posixpath.basename(rel.get("Type", "")),
            posixpath.normpath(posixpath.join(directory, rel.get("Target", ""))).lstrip(
                "/"
            ),
        )
        for rel in relationships
    }


def _find_part_by_type(
    relationships: dict[str, tuple[str, str]], part_type: str, default_path: str
) -> str:
    return dict(relationships.values()).get(part_type, default_path)


def _read_cell_text(cell: ElementTree.Element, shared_strings: Sequence[str]) -> str:
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext(f"{cell.tag[:-1]}v", "")
    if cell_type == "inlineStr":
        return "".join(_read_rich_text(item) for item in cell.findall("{*}is"))
    if not raw_value.strip():
        return ""
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    if cell_type == "b":
        return "TRUE" if raw_value == "1" else "FALSE"
    if cell_type == "d":
        return re.sub(r"T00:00:00(\.0+)?Z?\Z", "", raw_value)
    return _expand_scientific_notation(raw_value) if cell_type == "n" else raw_value


def _expand_scientific_notation(number: str) -> str:
    try:
        value = float(number)
    except ValueError:
        return number
    return f"{Decimal(number):f}" if value and math.isfinite(value) else str(value)


def _read_rich_text(item: ElementTree.Element) -> str:
    return "".join(
        run.text or "" for run in [*item.findall("{*}t"), *item.findall("{*}r/{*}t")]
    )


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789").upper():
        number = 26 * number + ord(letter) - ord("A") + 1
    return number
