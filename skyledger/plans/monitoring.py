"""Jobs that monitor feed health, data quality and delivery to subscribers."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from skyledger import defaults, intake
from skyledger.operators import audits, delivery, payloads, probes
from skyledger.operators.slot_times import filter_day_slots
from skyledger.operators.subscriptions import Audience
from skyledger.runtime import checkpoint
from skyledger.schemas import FEEDS
from skyledger.sources.tables import InputTables

# Each entry is (child table, foreign key column, parent table).
FOREIGN_KEYS = (
    ("user_location", "user_id", "user_detail"),
    ("user_location", "location_id", "locations"),
    ("forecast_history", "location_id", "locations"),
    ("slot_responses", "location_id", "locations"),
    ("daily_responses", "location_id", "locations"),
    ("feed_probes", "location_id", "locations"),
)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit fetches for duplicate loads, missing slots, timestamps split across two seconds and conflicts."""
    return audits.audit_fetches(InputTables(spark, data_dir).history_by_slot)


def measure_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and out-of-range values for each numeric measure and retrieval date."""
    return audits.profile_data_quality(InputTables(spark, data_dir).history)


def reconcile_landed_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the slots of each complete response were loaded into the history unchanged."""
    tables = InputTables(spark, data_dir)
    landed = payloads.flatten_slots(intake.judge(tables.responses("slot"), "slot"))
    return audits.reconcile(checkpoint(landed.distinct()), tables.history)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned user and location IDs, whose rows are silently dropped by the report joins."""
    tables = InputTables(spark, data_dir)
    orphan_dfs = (
        audits.find_orphan_keys(
            tables.read(child_table), column, tables.read(parent_table)
        ).select(
            lit(child_table).alias("table_name"), lit(column).alias("column_name"), "*"
        )
        for child_table, column, parent_table in FOREIGN_KEYS
    )
    return reduce(DataFrame.unionByName, orphan_dfs)


def location_freshness(
    spark: SparkSession, data_dir: str, *, day: date | None = None
) -> DataFrame:
    """Report data freshness, gaps between fetches and subscriber count for each location."""
    day = day or defaults.get_run_date()
    tables = InputTables(spark, data_dir)
    return audits.compute_freshness(
        tables.history, tables.locations, Audience.of(tables).subscriber_counts(), day
    )


def feed_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report calls, failures, redeliveries and landing delay for each feed, day and country."""
    tables = InputTables(spark, data_dir)
    return probes.compute_daily_health(tables.all_responses, tables.locations)


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run of consecutive failed readiness probes and its time to recovery."""
    return probes.find_outages(InputTables(spark, data_dir).probes)


def payload_field_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected responses per missing or wrongly typed field, to detect schema drift in a feed."""
    tables = InputTables(spark, data_dir)
    error_dfs = (
        payloads.find_invalid_fields(intake.judge(tables.responses(feed), feed), feed)
        for feed in FEEDS
    )
    return (
        reduce(DataFrame.unionByName, error_dfs)
        .groupBy("feed", "field")
        .agg(
            count_distinct("response_id").alias("responses"),
            F.min("retrieval_time").alias("first_seen"),
            F.max("retrieval_time").alias("last_seen"),
        )
    )


def refetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the subscribed locations to refetch because their latest three-hour response was rejected."""
    tables = InputTables(spark, data_dir)
    validated = intake.judge(tables.responses("slot"), "slot")
    return delivery.build_refetch_queue(
        validated, Audience.of(tables).subscriber_counts()
    )


def unreached_subscriptions(
    spark: SparkSession, data_dir: str, *, day: date | None = None
) -> DataFrame:
    """List the active subscriptions excluded from the outbox, with the reason for each.

    The reason is 'no_address', 'no_forecast' for the day, or 'off_report_hours' when a location's
    slots all fall between the eight report times.
    """
    day = day or defaults.get_run_date()
    tables = InputTables(spark, data_dir)
    return delivery.find_unreached_subscriptions(
        tables.history, Audience.of(tables), day
    )


def single_user_rule_impact(
    spark: SparkSession, data_dir: str, *, day: date | None = None
) -> DataFrame:
    """Count each user's matching and differing slots between the single-user and per-location day reports."""
    day = day or defaults.get_run_date()
    tables = InputTables(spark, data_dir)
    return delivery.single_user_rule_impact(
        filter_day_slots(tables.history, day), Audience.of(tables)
    )
