"""Base class for streaming jobs that read input directories and write tables exactly once.

Counts and log lines can arrive years late and must not be dropped, so no watermark can bound the
state. Jobs with unbounded state therefore keep it in partitioned tables instead of Spark's state
store, and each micro-batch touches only the affected days. Spark retries an interrupted micro-batch
from the checkpoint with the same batch ID, and each table commits a given batch ID only once.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadgauge.schemas import INPUT_SCHEMAS
from roadgauge.session import run_concurrently
from roadgauge.sources import files, scratch
from roadgauge.sources.batch_table import BatchTable
from roadgauge.sources.deliveries import hold_delivery, split_deliveries


class StreamJob(ABC):
    """A job that stores its checkpoint and tables in ``base_dir``, grouping days by ``period``."""

    # Input tables that the job consumes, each as Parquet files in its own input directory.
    inputs: tuple[str, ...]
    output_mode = "append"

    def __init__(self, spark: SparkSession, base_dir: str, period: str = "month"):
        self.spark = spark
        self.folder = base_dir
        self.period = period
        self.tables: list[BatchTable] = []

    def stream_session(self) -> SparkSession:
        """Return the Spark session whose configuration the streaming query uses."""
        return self.spark

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the stream whose micro-batches ``apply`` receives."""
        return streams[0]

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the stored tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(
        self,
        *input_dirs: str,
        every: str | None = None,
        max_files: int | None = None,
        keep_versions: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint if there is one.

        ``every`` is the trigger interval; without it, the query stops after all available files.
        With ``keep_versions``, each micro-batch expires all but that many earlier table versions.
        """
        checkpoint = f"{self.folder}/_checkpoint"
        start_marker = f"{self.folder}/_started"
        if files.exists(self.spark, start_marker) and not files.exists(
            self.spark, checkpoint
        ):
            # Batch IDs would restart at 0, and the tables would skip them as already committed.
            raise RuntimeError(
                f"{checkpoint} is gone; restore it or start over in a new folder"
            )
        session = self.stream_session()
        streams = [
            session.readStream.schema(INPUT_SCHEMAS[table])
            .options(recursiveFileLookup=True)
            .options(**({"maxFilesPerTrigger": max_files} if max_files else {}))
            .parquet(input_dir)
            for table, input_dir in zip(self.inputs, input_dirs, strict=True)
        ]
        query = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(partial(self._apply_and_tidy, keep_versions))
            .start()
        )
        files.make_folder(self.spark, start_marker)
        return query

    def replay(self, *archives: DataFrame) -> DataFrame:
        """Backfill from archived inputs one delivery at a time, restarting the query for each."""
        input_dirs = [f"{self.folder}/inbox/{table}" for table in self.inputs]
        deliveries = [split_deliveries(archive) for archive in archives]
        staging_tasks = [
            partial(
                hold_delivery, table_deliveries[delivery_id], input_dir, delivery_id
            )
            for delivery_id in deliveries[0]
            for input_dir, table_deliveries in zip(input_dirs, deliveries, strict=True)
        ]
        publish_callbacks = iter(run_concurrently(self.spark, *staging_tasks))
        for _ in deliveries[0]:
            for publish in islice(publish_callbacks, len(input_dirs)):
                publish()
            self.start(*input_dirs).awaitTermination()
        return self.result()

    def table(
        self,
        name: str,
        schema: str,
        date_col: str | None = None,
        partition_by: str = "0",
    ) -> BatchTable:
        """Register and return a job table, partitioned by the day of ``date_col`` if given."""
        table_dir = f"{self.folder}/{name}"
        if date_col:
            table = BatchTable.by_day(
                self.spark, table_dir, schema, date_col, self.period
            )
        else:
            table = BatchTable(self.spark, table_dir, schema, partition_by)
        self.tables.append(table)
        return table

    def _apply_and_tidy(
        self, keep_versions: int | None, batch_df: DataFrame, batch_id: int
    ) -> None:
        with scratch.short_lived_steps(self.spark):
            self.apply(batch_df, batch_id)
        if keep_versions is not None:
            for table in self.tables:
                table.expire(keep_versions)
