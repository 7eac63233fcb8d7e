"""Run Structured Streaming queries over an input folder in micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import InputError
from shelfcast.session import clone_session
from shelfcast.sources import files, schemas
from shelfcast.sources.scratch import new_temp_table_path, temporary_tables
from shelfcast.sources.tables import ResultFolder

BatchHandler = Callable[[DataFrame, int], None]
PairHandler = Callable[[DataFrame, DataFrame, int], None]
Transformation = Callable[[DataFrame], DataFrame]

# Keep state on disk rather than on the heap, and checkpoint only each batch's changes. Session settings take precedence.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Split a large backlog into several batches so that an interruption does not lose all progress.
BATCH_LIMIT = ("maxBytesPerTrigger", 2**40)

# By default Spark ignores files over a week older than the newest, such as backfills with preserved modification times.
UNLIMITED_FILE_AGE = "1000000d"


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source that reads an input table from the file or directory ``table.parquet``.

    Attributes:
        files_per_batch: Maximum number of new files per micro-batch. By default, a batch reads up to a terabyte.
        interval: Trigger interval for running continuously. By default, the query stops after the available files.
    """

    spark: SparkSession
    input_dir: str
    table: str
    files_per_batch: int | None = None
    interval: str | None = None

    def open(self) -> DataFrame:
        """Return a streaming DataFrame with the table's declared schema."""
        name = f"{self.table}.parquet"
        path = files.join_path(self.input_dir, name)
        if not files.exists(self.spark, path):
            raise InputError(f"{self.input_dir} holds no {name} to stream from.")
        if files.is_file(self.spark, path):
            # The file source requires a directory or glob, so use a glob that matches only this file.
            path = files.join_path(self.input_dir, "{" + name + "}")
        limit = (
            ("maxFilesPerTrigger", self.files_per_batch)
            if self.files_per_batch
            else BATCH_LIMIT
        )
        reader = self.spark.readStream.schema(schemas.INPUTS[self.table]).option(
            "maxFileAge", UNLIMITED_FILE_AGE
        )
        return reader.option(*limit).parquet(path)

    def follow(self, handler: BatchHandler, folder: ResultFolder) -> None:
        """Call ``handler`` with each micro-batch and its batch ID, checkpointing to ``folder``.

        After a restart, an uncommitted batch is replayed with the same rows and ID. Temporary tables are deleted
        after each batch, so they do not accumulate in a long-running stream.
        """
        self._run(self.open(), handler, folder)

    def follow_state(
        self, transform: Transformation, handler: BatchHandler, folder: ResultFolder
    ) -> None:
        """Like :meth:`follow`, but pass ``handler`` the rows that the stateful ``transform`` updates in each batch.

        State is stored in the checkpoint, so the number of shuffle partitions is fixed by the first run.
        """

        def materialize_and_process(updates: DataFrame, batch_id: int) -> None:
            # Evaluating the updates advances the state, so materialize them exactly once, whatever the handler does.
            path = new_temp_table_path(self.spark)
            updates.write.parquet(path)
            handler(self.spark.read.schema(updates.schema).parquet(path), batch_id)

        configured_source = replace(
            self,
            spark=clone_session(
                self.spark, STATE_STORE_CONFIG | self.spark.conf.getAll
            ),
        )
        self._run(transform(configured_source.open()), materialize_and_process, folder)

    def follow_with_state(
        self, transform: Transformation, handler: PairHandler, folder: ResultFolder
    ) -> None:
        """Like :meth:`follow_state`, but pass ``handler`` the batch's input rows followed by the state updates."""

        def union_with_updates(input_df: DataFrame) -> DataFrame:
            updates = transform(input_df).select(F.struct("*").alias("update"))
            return updates.unionByName(
                input_df.select(F.struct("*").alias("row")), allowMissingColumns=True
            )

        def split_and_process(batch_df: DataFrame, batch_id: int) -> None:
            handler(
                *(
                    batch_df.filter(F.col(name).isNotNull()).select(f"{name}.*")
                    for name in ("row", "update")
                ),
                batch_id,
            )

        self.follow_state(union_with_updates, split_and_process, folder)

    def _run(
        self, stream: DataFrame, handler: BatchHandler, folder: ResultFolder
    ) -> None:
        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_tables(self.spark):
                handler(batch_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(process_with_cleanup)
            .trigger(**trigger)
        )
        query = writer.option("checkpointLocation", folder.path("progress")).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
