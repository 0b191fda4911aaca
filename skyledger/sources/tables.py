"""Readers for the input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from skyledger.runtime import scale_partitions_for_scan, repartition_large_scan, spread
from skyledger.schemas import FEEDS, SLOT_KEY, TABLE_SCHEMAS


@dataclass(frozen=True)
class InputTables:
    """Input tables stored under `folder` as `<name>.parquet`, each a single file or a directory.

    Tables are read with their declared schema to avoid schema inference at job startup.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the named table. Partition columns, if any, follow the declared columns."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def responses(self, feed: str) -> DataFrame:
        """Read the 'slot' or 'daily' responses, distributed across all cores for processing their bodies."""
        return spread(self.read(f"{feed}_responses"))

    @property
    def all_responses(self) -> DataFrame:
        """The union of both feeds' responses, with a `feed` column identifying the source."""
        slot_df, daily_df = (
            self.read(f"{feed}_responses").withColumn("feed", lit(feed))
            for feed in FEEDS
        )
        return slot_df.unionByName(daily_df)

    @property
    def history(self) -> DataFrame:
        """The full forecast history, with the partition count scaled to its size."""
        return scale_partitions_for_scan(self.read("forecast_history"))

    @property
    def history_by_slot(self) -> DataFrame:
        """The history in fixed-size partitions, for jobs that sort or group the revisions of most slots."""
        return repartition_large_scan(self.history, SLOT_KEY)

    @property
    def locations(self) -> DataFrame:
        """The locations table, with one row per location."""
        return self.read("locations")

    @property
    def users(self) -> DataFrame:
        """The users table, with one row per user."""
        return self.read("user_detail")

    @property
    def subscriptions(self) -> DataFrame:
        """User-to-location subscriptions, including duplicates and cancelled subscriptions."""
        return self.read("user_location")

    @property
    def probes(self) -> DataFrame:
        """The readiness checks made before fetching."""
        return self.read("feed_probes")
