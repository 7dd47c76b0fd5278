"""Test helpers for building small tables and comparing results regardless of row order."""

from __future__ import annotations

import datetime
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from itertools import product
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from demandloom.operators.frames import create_literal_df
from demandloom.plans.definitions import build_sql_definition
from demandloom.sources.tables import SCHEMAS, get_table_path

INPUT_DIR_FIXTURES = ("small_dir", "awkward_dir")

# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs, and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython"
    r"|windowspecdefinition\((?:specified|\S+ (?:ASC|DESC))"
)


class QueryResult(NamedTuple):
    """The rows of a query and the physical plan that produced them."""

    rows: pa.Table
    plan: str


def parametrize_entry_points(names: str | Sequence[str], *dir_fixtures: str):
    """Parametrize a test by entry point, exposing its output via ``result`` and ``found``.

    ``found`` holds the result as a pandas DataFrame. ``dir_fixtures`` names the fixtures to use
    as ``input_dir`` and defaults to ``small_dir`` and ``awkward_dir``.
    """
    names = [names] if isinstance(names, str) else names
    cases = product(names, dir_fixtures or INPUT_DIR_FIXTURES)
    return pytest.mark.parametrize(("entry_point", "folder"), list(cases))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def capture_executed_plans(spark: SparkSession, job: Callable[[], object]) -> list[str]:
    """Run ``job`` and return the detailed physical plan of every action it triggers."""
    spark.sparkContext.setJobDescription(label := uuid.uuid4().hex)
    try:
        job()
    finally:
        spark.sparkContext.setJobDescription(None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().iterator()
    )
    plans = []
    while executions.hasNext():
        if (execution := executions.next()).description() == label:
            plans.append(execution.physicalPlanDescription())
    return plans


def month(offset: int) -> datetime.date:
    """Return the first day of the month ``offset`` months after January 2020."""
    return datetime.date(2020 + offset // 12, offset % 12 + 1, 1)


def day(offset: int) -> datetime.date:
    """Return the date ``offset`` days after Monday, 1 January 2024."""
    return datetime.date(2024, 1, 1) + datetime.timedelta(offset)


def make_monthly_series(
    spark: SparkSession, series: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Build monthly ``key``, ``periodo``, ``qty`` rows from January 2020 on, in reverse order."""
    rows = [
        (key, month(i), float(y))
        for key, ys in series.items()
        for i, y in enumerate(ys)
    ]
    return create_literal_df(spark, rows[::-1], "key string, periodo date, qty double")


def write_inputs(input_dir: Path, **tables: Sequence[Sequence]) -> str:
    """Write all input tables and return their directory. Unspecified tables are empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        write_rows(get_table_path(input_dir, name), name, tables.get(name, []))
    return str(input_dir)


def write_rows(path: str | Path, table_name: str, rows: Sequence[Sequence]) -> None:
    """Write rows to a single Parquet file using the schema of the named input table."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def to_sorted_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    """Convert to a pandas DataFrame sorted by the given columns."""
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def run_sql(input_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the input tables registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(get_table_path(input_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(input_dir: str, name: str, *sort_cols: str) -> pd.DataFrame:
    """Run the named SQL definition and return its result sorted by the given columns."""
    pdf = run_sql(input_dir, build_sql_definition(name)).to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same column names, types and rows."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_frame(actual.to_pandas(), expected.to_pandas())


def assert_same_frame(
    actual: pd.DataFrame,
    expected: pd.DataFrame,
    rtol: float = 1e-8,
    atol: float = 1e-10,
) -> None:
    """Assert that rows match on the expected columns, in any order and within float tolerance."""
    assert len(actual) == len(expected)
    actual = actual[list(expected.columns)]
    float_cols = [
        c for c in expected if "f" in (expected[c].dtype.kind, actual[c].dtype.kind)
    ]
    exact_cols = [name for name in expected if name not in float_cols]

    def normalize_and_sort(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.astype(dict.fromkeys(float_cols, float)).reset_index(drop=True)
        for name in pdf.select_dtypes(object):
            pdf[name] = [
                tuple(x) if isinstance(x, np.ndarray) else x for x in pdf[name]
            ]
        return pdf.loc[
            pdf.round(4).sort_values(exact_cols + float_cols).index
        ].reset_index(drop=True)

    actual, expected = normalize_and_sort(actual), normalize_and_sort(expected)
    pd.testing.assert_frame_equal(
        actual[exact_cols], expected[exact_cols], check_dtype=False
    )
    for name in float_cols:
        np.testing.assert_allclose(
            actual[name], expected[name], rtol, atol, err_msg=name
        )
