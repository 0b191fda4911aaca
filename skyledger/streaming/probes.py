"""Streaming sinks for readiness probes."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, lit

from skyledger import intake
from skyledger.functions.clock import date_of, add_seconds, seconds_between
from skyledger.functions.status import is_success
from skyledger.operators import probes
from skyledger.operators.revisions import first_per_group
from skyledger.runtime import broadcast_if_small, checkpoint
from skyledger.schemas import DATE, INT, LONG, PROBES_SCHEMA, STRING, TIME, build_struct
from skyledger.sources.stores import AppendTable, DeltaTable, collect_distinct_dates
from skyledger.sources.warehouse import Warehouse


class ProbeLog:
    """Write-ahead log of probes for a target table. `turn` is the number of the update that applies each probe."""

    def __init__(self, warehouse: Warehouse, name: str, target_table: DeltaTable):
        schema = build_struct(PROBES_SCHEMA, probe_date=DATE, turn=LONG)
        path = warehouse.path(f"state/{name}")
        self.table = AppendTable(
            warehouse.spark,
            path,
            schema,
            ["probe_id"],
            schema.names[-2:],
            rebalance=False,
        )
        self._fed = target_table

    def add(self, batch_df: DataFrame) -> DataFrame:
        """Log the batch's new probes and return all probes pending for the target table's next update.

        The update number advances only on commit. Each probe is therefore counted exactly once,
        regardless of where a run stopped or how the next run numbers or splits its batches.
        """
        update_number = self._fed.layers.updates()
        probes_df = batch_df.select(
            *PROBES_SCHEMA.names, date_of("probed_at").alias("probe_date")
        )
        date_filter = col("probe_date").isin(
            collect_distinct_dates(probes_df, "probe_date")
        )
        self.table.append(
            self.table.unseen(probes_df.distinct(), date_filter).withColumn(
                "turn", lit(update_number)
            )
        )
        return self.table.read().filter(col("turn") == update_number)


class HealthWindowsSink:
    """Maintains probe and failure counts per feed over one-hour sliding windows."""

    name = "health_windows"
    _COUNTS = ("probes", "failures", "timeouts")
    _SCHEMA = build_struct(
        feed=STRING, window_start=TIME, **dict.fromkeys(_COUNTS, LONG), window_date=DATE
    )

    def __init__(self, warehouse: Warehouse):
        self._table = warehouse.delta_table(
            self.name, self._SCHEMA, self._add_up, rebalance=False
        )
        self._log = ProbeLog(warehouse, self.name, self._table)

    def apply(self, batch_df: DataFrame) -> None:
        """Add the new probes to the window counts."""
        counts_df = probes.count_probes_by_window(self._log.add(batch_df))
        self._table.add(counts_df.withColumn("window_date", date_of("window_start")))

    def read(self) -> DataFrame:
        """Return one row per feed and window, including `failure_share`."""
        failure_share_expr = "failures / probes AS failure_share"
        return self._table.read().selectExpr(
            "feed", "window_start", *self._COUNTS, failure_share_expr
        )

    def _add_up(self, counts_df: DataFrame) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in self._COUNTS)
        return counts_df.groupBy("feed", "window_start", "window_date").agg(*totals)


class ProbeSessionsSink:
    """Maintains probe sessions per location and feed, partitioned by session end date."""

    name = "probe_sessions"
    _SCHEMA = build_struct(
        location_id=LONG,
        feed=STRING,
        first_probe=TIME,
        last_probe=TIME,
        probes=LONG,
        first_success=TIME,
        end_date=DATE,
    )

    def __init__(self, warehouse: Warehouse):
        self._table = warehouse.delta_table(
            self.name, self._SCHEMA, self._merge, rebalance=False
        )
        self._log = ProbeLog(warehouse, self.name, self._table)

    def apply(self, batch_df: DataFrame) -> None:
        """Sessionize and store the new probes. Their sessions merge with stored ones within the session gap."""
        self._table.add(
            self._merge(probes.to_single_probe_sessions(self._log.add(batch_df)))
        )

    def read(self) -> DataFrame:
        """Return one row per session, with the seconds from its first probe to its first success."""
        wait_seconds = seconds_between("first_probe", "first_success")
        return (
            self._table.read()
            .withColumn("wait_seconds", wait_seconds)
            .drop("first_success", "end_date")
        )

    @staticmethod
    def _merge(sessions_df: DataFrame) -> DataFrame:
        return probes.merge_sessions(sessions_df).withColumn(
            "end_date", date_of("last_probe")
        )


class ProbeMatchesSink:
    """Matches each three-hour response to its preceding successful probe. Consumes the output of `events`."""

    name = "probe_matches"
    RESPONSE = build_struct(
        response_id=LONG, location_id=LONG, status=INT, retrieval_time=TIME
    )
    _SCHEMA = build_struct(
        RESPONSE, probe_id=LONG, lag_seconds=INT, retrieval_date=DATE
    )

    def __init__(self, warehouse: Warehouse):
        order = ["lag_seconds NULLS LAST", "probe_id DESC"]
        keep_best_match = partial(first_per_group, keys=["response_id"], order=order)
        self._table = warehouse.delta_table(
            self.name, self._SCHEMA, keep_best_match, rebalance=False
        )
        self._log = ProbeLog(warehouse, self.name, self._table)

    @classmethod
    def events(cls, responses_df: DataFrame, probes_df: DataFrame) -> DataFrame:
        """Union the responses and the successful slot-feed probes into one stream."""
        successful_df = probes_df.filter((col("feed") == "slot") & is_success())
        return responses_df.select(cls.RESPONSE.names).unionByName(
            successful_df, allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Match new responses to probes, and rematch stored responses that a new probe may affect."""
        probes_df = batch_df.filter("probe_id IS NOT NULL")
        self._log.add(probes_df)
        window_end = add_seconds("probed_at", probes.CLEARANCE_SECONDS)
        times = array_compact(array("retrieval_time", "probed_at", window_end))
        dates = collect_distinct_dates(batch_df, explode(times.cast("array<date>")))
        columns = self.RESPONSE.names

        stored_df = probes.filter_near_clearances(
            self._table.layers.read(dates), probes_df
        ).select(columns)
        responses_df = checkpoint(
            batch_df.filter("response_id IS NOT NULL")
            .select(columns)
            .union(stored_df)
            .distinct()
        )
        locations_df = broadcast_if_small(responses_df.select("location_id").distinct())
        logged_df = self._log.table.read().filter(
            col("probe_date").isin(*dates, *(d - timedelta(1) for d in dates))
        )
        matches_df = probes.match_clearances(
            responses_df, logged_df.join(locations_df, "location_id", "left_semi")
        )
        self._table.add(intake.with_retrieval_date(matches_df))

    def read(self) -> DataFrame:
        """Return one row per response; `probe_id` is null for unmatched responses."""
        return self._table.read().drop("retrieval_date")
