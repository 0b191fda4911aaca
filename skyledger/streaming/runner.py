"""Utilities for reading input tables as streams and writing streams to sinks."""

import math
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.sources import files
from skyledger.sources.tables import InputTables
from skyledger.sources.warehouse import Warehouse

BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
SINGLE_FILE_SPLITS = 9
# By default, Spark skips newly arrived files whose modification time is more than a week old.
MAX_FILE_AGE = "36500d"


class Sink(Protocol):
    """A persistent table updated from micro-batches."""

    name: str

    def apply(self, batch_df: DataFrame) -> None:
        """Apply a micro-batch. Must be idempotent, as rows may be replayed after a restart or checkpoint loss."""

    def read(self) -> DataFrame:
        """Return the table as of the last completed batch."""


class StreamRun:
    """The input tables, output directory and trigger for one run of a streaming job.

    If `every` is a trigger interval such as "1 minute", the run keeps polling for new input.
    Otherwise, it processes the backlog in a few batches and terminates.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, out_dir: str | None, every: str | None
    ):
        self.tables = InputTables(spark, data_dir)
        self.warehouse = Warehouse(spark, out_dir)
        self._spark = spark
        self._every = every

    def read(self, name: str, columns: Sequence[str] = ()) -> DataFrame:
        """Read an input table as a stream, optionally selecting only `columns`.

        A table stored as a directory is streamed in place, so files added later are picked up too.
        """
        df = self.tables.read(name).select(list(columns) or "*")
        source_path = self.tables.path(name)
        if files.is_file(self._spark, source_path):
            source_path = self._cut_up(
                df,
                source_path,
                self.warehouse.path("inbox/" + "-".join([name, *columns])),
            )
        files_per_batch = MAX_FILES_PER_BATCH
        if not self._every:
            num_files = max(files.count_files(self._spark, source_path), 1)
            files_per_batch = min(
                files_per_batch, math.ceil(num_files / BACKLOG_BATCHES)
            )
        reader = self._spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
        )
        return reader.schema(df.schema).parquet(source_path)

    def start(self, stream_df: DataFrame, sink: Sink) -> StreamingQuery:
        """Start a streaming query that writes to the sink, resuming from its checkpoint."""
        trigger = (
            {"processingTime": self._every} if self._every else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(lambda batch_df, _: sink.apply(batch_df))
            .option("checkpointLocation", self.warehouse.path(f"progress/{sink.name}"))
            .trigger(**trigger)
            .start()
        )

    def feed(self, stream_df: DataFrame, sink: Sink) -> DataFrame:
        """Write the stream to the sink until the query terminates, then return the sink's table."""
        self.start(stream_df, sink).awaitTermination()
        return sink.read()

    def _cut_up(self, df: DataFrame, source_path: str, staging_dir: str) -> str:
        """Split each version of a file into smaller staged files, since Spark cannot split one across batches.

        An interrupted run may leave duplicate files, which is harmless because sinks are idempotent.
        """
        marker_path = f"{staging_dir}/_cut_{files.get_modification_time(self._spark, source_path)}"
        if not files.exists(self._spark, marker_path):
            rows_per_file = math.ceil(df.count() / SINGLE_FILE_SPLITS)
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                staging_dir, mode="append"
            )
            files.create_atomically(self._spark, marker_path, source_path.encode())
        return staging_dir
