"""The output directory and the tables shared between jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.functions.clock import date_of
from skyledger.runtime import scale_partitions_for_scan, new_run_folder
from skyledger.schemas import (
    DATE,
    HISTORY_SCHEMA,
    LONG,
    RESPONSES_SCHEMA,
    REVISION_KEY,
    STRING,
    build_struct,
)
from skyledger.sources import csv_files, files
from skyledger.sources.archive import RawArchive, open_id_ledger
from skyledger.sources.stores import AppendTable, DeltaTable, Reducer, SnapshotTable
from skyledger.sources.tables import InputTables

QUARANTINED_RESPONSES_SCHEMA = build_struct(
    RESPONSES_SCHEMA, verdict=STRING, retrieval_date=DATE
)
MESSAGES_SCHEMA = build_struct(
    message_id=STRING,
    user_id=LONG,
    location_id=LONG,
    recipient=STRING,
    subject=STRING,
    html=STRING,
    report_date=DATE,
)
RECEIPTS_SCHEMA = build_struct(message_id=STRING, error=STRING, report_date=DATE)

_HISTORY_FOLDER = "forecast_history.parquet"


class Warehouse:
    """Storage for job output.

    Jobs configured with the same directory share their tables, and a rerun resumes where the last
    run stopped. If `folder` is omitted, the run uses a new directory under `spark.checkpoint.dir`.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_run_folder(spark)

    def path(self, name: str) -> str:
        """Return the path of a table or working directory."""
        return f"{self.folder}/{name}"

    def export_path(self, name: str) -> str:
        """Return the directory of a file export, which each run overwrites."""
        return self.path(f"exports/{name}")

    def export(self, name: str, report_df: DataFrame) -> DataFrame:
        """Overwrite the named export with a report in result CSV format, then read it back."""
        csv_files.export_result_csv(report_df, self.export_path(name))
        return csv_files.read_result_csv(
            self.spark, self.export_path(name), report_df.schema
        )

    def append_table(
        self, name: str, schema: StructType, key: tuple[str, ...], **options
    ) -> AppendTable:
        """Return an append-only table partitioned by the last column of `schema`, a date."""
        return AppendTable(
            self.spark, self.path(name), schema, key, schema.names[-1:], **options
        )

    def snapshot_table(self, name: str, schema: StructType, **options) -> SnapshotTable:
        """Return an updatable table partitioned by the last column of `schema`, a date."""
        return SnapshotTable(
            self.spark, self.path(name), schema, schema.names[-1], **options
        )

    def delta_table(
        self, name: str, schema: StructType, reducer: Reducer, **options
    ) -> DeltaTable:
        """Return a table of incremental changes partitioned by the last column of `schema`, a date."""
        return DeltaTable(self.snapshot_table(name, schema, **options), reducer)

    def history(
        self, inputs: InputTables | None = None, origin: StructType | None = None
    ) -> AppendTable:
        """Return the forecast history from `inputs` combined with the rows loaded into this warehouse.

        If the warehouse is also the input directory, they share one table and loads are visible to all jobs.

        Loaders that must preserve duplicate forecasts pass lineage columns, such as file and line, in
        `origin`. These are stored with each forecast and replace slot and revision as the row key.
        Otherwise, `loaded_from` holds the ID of the row's source response, if any.
        """
        spark = self.spark
        path = self.path(_HISTORY_FOLDER)
        if files.is_file(spark, path) or files.glob_exists(spark, f"{path}/*.parquet"):
            raise ValueError(
                f"{path} must be laid out by forecast_date before it can be appended to"
            )
        base_df = None
        if inputs and not files.is_same_path(spark, inputs.folder, self.folder):
            base_df = inputs.history
            if "forecast_date" not in base_df.columns:
                base_df = base_df.withColumn("forecast_date", date_of("dates"))
        schema = build_struct(
            origin or build_struct(loaded_from=LONG), HISTORY_SCHEMA, forecast_date=DATE
        )
        key = origin.names if origin else REVISION_KEY
        return AppendTable(spark, path, schema, key, ["forecast_date"], base_df)

    def forecasts(self, inputs: InputTables) -> DataFrame:
        """Return the combined forecast history as a DataFrame, for jobs that only read it."""
        has_loaded_history = files.exists(self.spark, self.path(_HISTORY_FOLDER))
        if not has_loaded_history or files.is_same_path(
            self.spark, inputs.folder, self.folder
        ):
            return inputs.history
        return scale_partitions_for_scan(self.history(inputs).read()).drop(
            "loaded_from"
        )

    def quarantine(self, feed: str) -> AppendTable:
        """Return the table of a feed's rejected responses, stored in full with their validation verdict."""
        name = f"quarantine/{feed}_responses"
        return self.append_table(
            name, QUARANTINED_RESPONSES_SCHEMA, ("response_id",), rebalance=False
        )

    @property
    def raw(self) -> RawArchive:
        """The archive of raw responses."""
        return RawArchive(self.spark, self.path("raw"), self.path("ledger/landed"))

    @property
    def ingested(self) -> AppendTable:
        """The ledger of archived responses already loaded into the history or quarantined."""
        return open_id_ledger(self.spark, self.path("ledger/ingested"))

    @property
    def outbox(self) -> SnapshotTable:
        """Sent and unsent digest messages, with their recipients."""
        return self.snapshot_table("outbox", MESSAGES_SCHEMA, rebalance=False)

    @property
    def receipts(self) -> AppendTable:
        """One row per delivery attempt; `error` is null if the message was accepted."""
        return self.append_table(
            "receipts", RECEIPTS_SCHEMA, ("message_id",), rebalance=False
        )
