"""File-backed tables whose writes are safe to retry after a failure. Each supports one writer at a time.

With `rebalance`, rows are shuffled before writing to produce evenly sized files. This is worthwhile
when a write covers many days, but not for wide rows or small aggregation results.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from skyledger.runtime import scale_partitions_for_scan
from skyledger.sources import files

Reducer = Callable[[DataFrame], DataFrame]

# A `DeltaTable` day partition is compacted once a read would have to merge more layers than this.
MOST_LAYERS = 64


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins against it."""
    columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(columns)} WHERE false")


def collect_distinct_dates(df: DataFrame, column: Column | str) -> list[date]:
    """Return the sorted distinct values of a date column. Low cardinality makes them safe to collect."""
    return sorted(day for (day,) in df.select(column).distinct().collect())


def build_range_filter(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a filter that restricts each of `columns` to its min/max range in `df`."""
    condition = lit(True)
    if columns:
        bounds_df = df.selectExpr(
            *(f"array(string(min({name})), string(max({name})))" for name in columns)
        )
        for name, bounds in zip(columns, bounds_df.first()):
            low, high = (lit(bound).cast(df.schema[name].dataType) for bound in bounds)
            condition &= col(name).between(low, high)
    return condition


def overwrite_parquet(
    df: DataFrame, folder: str, partition_by: Sequence[str], sort_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite `folder` with `df` as partitioned Parquet in evenly sized files, and read it back."""
    sorted_df = df.hint("rebalance", *partition_by).sortWithinPartitions(
        *partition_by, *sort_by
    )
    sorted_df.write.parquet(folder, "overwrite", list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@dataclass(frozen=True)
class AppendTable:
    """A partitioned, append-only table.

    `append_new` skips existing keys, so it is idempotent: a retry adds exactly the missing rows,
    even after a partial write.

    `base` holds existing rows that are treated as part of the table but read in place, so a large
    table can be extended without copying it.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    partition_by: Sequence[str] = ()
    base: DataFrame | None = None
    format: str = "parquet"
    rebalance: bool = True
    write_options: dict[str, object] = field(default_factory=dict)

    def appended(self) -> DataFrame:
        """Read the rows stored under `path`, excluding `base`."""
        if not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.load(self.path, self.format, self.schema).selectExpr(
            self.schema.names
        )

    def read(self) -> DataFrame:
        """Read all rows, including `base`."""
        if self.base is None:
            return self.appended()
        return self.appended().unionByName(self.base, allowMissingColumns=True)

    def append(self, df: DataFrame) -> None:
        """Append all rows of `df` without checking for existing keys."""
        df = df.selectExpr(self.schema.names)
        if self.rebalance:
            df = df.hint("rebalance", *self.partition_by)
        # Hadoop commits all completed task output under the write's attempt ID. With the default
        # ID, that would include output left behind by an earlier write that was killed.
        writer = df.write.option(
            "mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31
        )
        writer.save(
            self.path,
            self.format,
            "append",
            list(self.partition_by),
            **self.write_options,
        )

    def append_new(self, df: DataFrame, deduplicate: Reducer | None = None) -> None:
        """Append one row for each key in `df` that is not already in the table.

        `deduplicate` reduces `df` to one row per key; by default, rows with the same key are assumed
        to be identical. Only the partition and retrieval time ranges covered by `df` are searched.
        Computing those ranges evaluates `df` a second time, so cache it if it is expensive.
        """
        new_df = deduplicate(df) if deduplicate else df.dropDuplicates(list(self.key))
        if self.base is not None or files.exists(self.spark, self.path):
            time_columns = (
                ["retrieval_time"] if "retrieval_time" in self.schema.names else []
            )
            new_df = self.unseen(
                new_df, build_range_filter(df, [*self.partition_by, *time_columns])
            )
        self.append(new_df)

    def unseen(self, df: DataFrame, table_filter: Column | str = "true") -> DataFrame:
        """Return the rows of `df` whose key is not among the stored rows matching `table_filter`."""
        join_keys = list(self.key)
        existing_keys_df = (
            self.read()
            .filter(table_filter)
            .select(join_keys)
            .distinct()
            .withColumn("is_stored", lit(True))
        )
        # Avoid an anti join, which the optimizer would push down below the deduplication of `df`.
        return (
            df.join(existing_keys_df, join_keys, "left")
            .filter("is_stored IS NULL")
            .drop("is_stored")
        )


@dataclass(frozen=True)
class SnapshotTable:
    """A table partitioned by day, with atomic updates.

    An update writes its rows to a new folder and then commits a small version file that maps each
    day to its folders. Readers use the latest version file, so they never see a partial update.
    Partitions that an update does not affect are neither read nor rewritten.
    """

    spark: SparkSession
    path: str
    schema: StructType
    day_column: str
    rebalance: bool = True

    def updates(self) -> int:
        """Return the number of committed updates."""
        return self._version()["number"]

    def days(self, layer_threshold: int = 0) -> list[date]:
        """Return the days with more than `layer_threshold` layers (by default, all non-empty days)."""
        folders = self._version()["folders"]
        return sorted(
            date.fromisoformat(day)
            for day in folders
            if len(folders[day]) > layer_threshold
        )

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the given day partitions, or the whole table if `days` is None."""
        folders = self._version()["folders"]
        selected_days = folders if days is None else set(map(str, days)) & set(folders)
        if not selected_days:
            return create_empty_df(self.spark, self.schema)
        paths = [
            f"{self.path}/data/{folder}/day={day}"
            for day in sorted(selected_days)
            for folder in folders[day]
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def add(self, df: DataFrame) -> None:
        """Append `df` as a new layer in each day partition it covers."""
        version = self._version()
        updated_folders = {
            day: version["folders"].get(day, []) + new_folders
            for day, new_folders in self._write(df).items()
        }
        self._publish(version["number"] + 1, version["folders"] | updated_folders)

    def replace(self, df: DataFrame, days: Iterable[date] = ()) -> None:
        """Overwrite the day partitions present in `df`. Any of `days` with no rows in `df` is cleared."""
        version = self._version()
        cleared_days = set(map(str, days))
        retained_folders = {
            day: folders
            for day, folders in version["folders"].items()
            if day not in cleared_days
        }
        self._publish(version["number"] + 1, retained_folders | self._write(df))

    def superseded(self) -> list[str]:
        """List folders not referenced by the latest version, for a retention job to delete between updates."""
        folders = self._version()["folders"]
        return [
            f"{self.path}/data/{folder}/day={day}"
            for folder in files.list_names(self.spark, f"{self.path}/data")
            for day in self._days_in(folder)
            if folder not in folders.get(day, [])
        ]

    def _write(self, df: DataFrame) -> dict[str, list[str]]:
        folder = uuid.uuid4().hex
        output_df = df.selectExpr(*self.schema.names, f"{self.day_column} AS day")
        if self.rebalance:
            output_df = output_df.hint("rebalance", "day")
        output_df.write.partitionBy("day").parquet(f"{self.path}/data/{folder}")
        return {day: [folder] for day in self._days_in(folder)}

    def _publish(self, version_number: int, folders: dict[str, list[str]]) -> None:
        content = json.dumps({"number": version_number, "folders": folders})
        files.create_atomically(
            self.spark, self._version_file(version_number), content.encode()
        )

    def _days_in(self, folder: str) -> list[str]:
        names = files.list_names(self.spark, f"{self.path}/data/{folder}")
        return [name.removeprefix("day=") for name in names if name.startswith("day=")]

    def _version_file(self, version_number: int) -> str:
        return f"{self.path}/versions/{version_number}.json"

    def _version(self) -> dict:
        """Load the latest version. Numbers are contiguous, so exponential search avoids a full listing."""

        def is_missing(version_number: int) -> bool:
            return not files.exists(self.spark, self._version_file(version_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_version = bisect_left(range(1, upper_bound), True, key=is_missing)
        if latest_version == 0:
            return {"number": 0, "folders": {}}
        return json.loads(
            files.read_text(self.spark, self._version_file(latest_version))
        )


@dataclass(frozen=True)
class DeltaTable:
    """A merge-on-read table whose updates write only the changes, regardless of table size.

    Changes are stored in `layers`, and `resolve` merges any set of them into the resulting rows.
    It must return the same result whether or not some of the changes were already merged.
    """

    layers: SnapshotTable
    resolve: Reducer

    def read(self) -> DataFrame:
        """Read the current state of the table by merging all layers."""
        return self.resolve(scale_partitions_for_scan(self.layers.read()))

    def add(self, changes_df: DataFrame) -> None:
        """Commit the changes, then compact any day partition with more than `MOST_LAYERS` layers."""
        self.layers.add(changes_df)
        self.compact(MOST_LAYERS)

    def compact(self, max_layers: int = 1) -> None:
        """Compact each day with more than `max_layers` layers into one layer. Read results are unchanged."""
        if days := self.layers.days(max_layers):
            self.layers.replace(
                self.resolve(scale_partitions_for_scan(self.layers.read(days))), days
            )
