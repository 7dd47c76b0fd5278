"""Write a job's tables, CSV exports and reports to its output directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from demandloom.sources.delimited import write_csv
from demandloom.sources.storage import (
    join_path,
    publishing,
    new_scratch_path,
    archive_output,
)

log = logging.getLogger(__name__)


def write_table(df: DataFrame, location: str) -> DataFrame:
    """Write a Parquet table, replacing any existing one, and return a DataFrame that reads it."""
    with publishing(df.sparkSession, location) as staging_dir:
        df.write.parquet(staging_dir)
    return df.sparkSession.read.schema(df.schema).parquet(str(location))


class OutputStore:
    """Named outputs under one directory. Defaults to a scratch directory deleted on exit."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder) if folder else new_scratch_path(spark, "output")

    def location(self, *parts: str) -> str:
        """Return the path of the named output."""
        return join_path(self.folder, *parts)

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it."""
        written_df = write_table(df, self.location(name))
        log.info("Wrote %s", self.location(name))
        return written_df

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a run report, such as rejected rows or metrics, under ``reports``."""
        return self.table(join_path("reports", name), df)

    def csv(
        self, name: str, df: DataFrame, separator: str = ",", skip_empty: bool = False
    ) -> None:
        """Write a CSV export. The previous export is archived even if this one is skipped."""
        if skip_empty and df.isEmpty():
            archive_output(self.spark, self.location(name))
            log.info("Skipped %s: no rows", self.location(name))
            return
        write_csv(df, self.location(name), separator)
        log.info("Wrote %s", self.location(name))
