"""Read a directory of incoming Parquet files as a stream and run queries on it."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from demandloom.sources.outputs import OutputStore
from demandloom.sources.storage import short_lived_scratch
from demandloom.sources.tables import SCHEMAS

# State is never evicted, so keep it on disk in RocksDB. Existing session settings take precedence.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming Parquet file source with its batch size and trigger settings.

    Without ``every``, the query processes the available files and then stops. With a trigger
    interval such as ``"10 minutes"``, it keeps running.
    """

    folder: str
    files_per_batch: int | None = None
    every: str | None = None

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Return a streaming DataFrame using the declared schema of the named input table."""
        reader = spark.readStream.schema(SCHEMAS[table_name])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(str(self.folder))

    def run(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        outputs: OutputStore,
        name: str,
    ) -> None:
        """Pass each batch's new or updated rows to ``write_batch``, resuming from the checkpoint.

        The checkpoint is stored alongside the output tables because they share batch IDs. Scratch
        tables are deleted after each batch.
        """
        spark = stream.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_scratch(spark):
                write_batch(batch_df, batch_id)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", outputs.location("_progress", name))
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        # The query copies the session config on start, so these defaults can be unset afterwards.
        missing_keys = _STATE_STORE_SETTINGS.keys() - spark.conf.getAll.keys()
        try:
            for key in missing_keys:
                spark.conf.set(key, _STATE_STORE_SETTINGS[key])
            query = writer.start()
        finally:
            for key in missing_keys:
                spark.conf.unset(key)
        query.awaitTermination()
