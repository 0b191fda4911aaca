"""Data quality checks on loaded data: duplicates, gaps, out-of-range values and orphan keys."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    inline,
    lag,
    lead,
    lit,
    when,
)

from skyledger.functions.clock import DAY, date_of, seconds_between
from skyledger.functions.measures import VALID_RANGES
from skyledger.operators.copies import count_copies
from skyledger.operators.sequences import assign_overlapping_blocks
from skyledger.runtime import broadcast_if_small
from skyledger.schemas import FETCH_KEY, HISTORY_SCHEMA, REVISION_KEY, SLOTS_PER_FETCH


def audit_fetches(history: DataFrame) -> DataFrame:
    """Count duplicate rows and conflicting slots per fetch, and classify its completeness as `shape`."""
    fetches = (
        count_copies(history.select(HISTORY_SCHEMA.names))
        .groupBy(*REVISION_KEY)
        .agg(F.sum("copies").alias("copies"), count("*").alias("variants"))
        .groupBy(*FETCH_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("slots"),
            F.sum(col("copies") - col("variants")).alias("repeated_rows"),
            count_if(col("variants") > 1).alias("conflicting_slots"),
        )
    )
    block_window = Window.partitionBy("location_id", "block").orderBy("second")
    slots = col("slots")
    completed_by_previous, completed_by_next = (
        (F.abs(offset_fn("second").over(block_window) - col("second")) == 1)
        & (offset_fn("slots").over(block_window) + slots == SLOTS_PER_FETCH)
        for offset_fn in (lag, lead)
    )
    shape = (
        when(slots == SLOTS_PER_FETCH, "full")
        .when(slots > SLOTS_PER_FETCH, "long")
        .when(completed_by_previous | completed_by_next, "split")
        .otherwise("short")
    )
    return (
        assign_overlapping_blocks(fetches, "retrieval_time", DAY, back=1, ahead=1)
        .withColumn("shape", shape)
        .filter("is_own")
        .select(*fetches.columns, "shape")
    )


def profile_data_quality(history: DataFrame) -> DataFrame:
    """Compute null counts, out-of-range counts, min and max per numeric measure and retrieval date.

    All measures are aggregated in a single scan; only the daily aggregates are unpivoted.
    """
    profiles_sql = ", ".join(f"""struct(
            '{name}' AS measure,
            count(*) AS row_count,
            count(*) - count({name}) AS null_count,
            count_if({name} < {low} OR {name} > {high}) AS out_of_range,
            double(min({name})) AS min_value,
            double(max({name})) AS max_value
        )""" for name, (low, high) in VALID_RANGES.items())
    return (
        history.groupBy(date_of("retrieval_time").alias("retrieval_date"))
        .agg(expr(f"array({profiles_sql})").alias("profiles"))
        .select("retrieval_date", inline("profiles"))
    )


def reconcile(landed: DataFrame, history: DataFrame) -> DataFrame:
    """Count each flattened response's slots that match, differ from or are missing from the history.

    `landed` is evaluated more than once, so checkpoint any expensive upstream transformations.
    """
    fetch_keys = broadcast_if_small(landed.select(*FETCH_KEY).distinct())
    stored = history.join(fetch_keys, list(FETCH_KEY), "left_semi")
    stored_keys = (
        stored.select(*REVISION_KEY).distinct().withColumn("has_key", lit(True))
    )
    stored_rows = (
        stored.select(HISTORY_SCHEMA.names).distinct().withColumn("has_row", lit(True))
    )
    return (
        landed.join(stored_rows, HISTORY_SCHEMA.names, "left")
        .join(stored_keys, list(REVISION_KEY), "left")
        .groupBy("response_id", *FETCH_KEY)
        .agg(
            expr("int(count(has_row)) AS equal_slots"),
            expr("int(count(has_key) - count(has_row)) AS different_slots"),
            expr("int(count(*) - count(has_key)) AS missing_slots"),
        )
    )


def find_orphan_keys(df: DataFrame, column: str, reference: DataFrame) -> DataFrame:
    """Return the values of `column` absent from `reference`, as `missing_id` with their `row_count`."""
    counts = df.groupBy(column).agg(count("*").alias("row_count"))
    return counts.join(reference, column, "left_anti").withColumnRenamed(
        column, "missing_id"
    )


def compute_freshness(
    history: DataFrame, locations: DataFrame, subscribers: DataFrame, day: date
) -> DataFrame:
    """Compute freshness and fetch gap metrics for each location, relative to `day`.

    Gaps are measured within each day and then between days, so no window partition holds more than
    one day of a location's fetches.
    """
    intraday_window = Window.partitionBy("location_id", "retrieval_date").orderBy(
        "retrieval_time"
    )
    daily_stats = (
        history.groupBy(*FETCH_KEY)
        .agg(F.max("dates").alias("covered_until"))
        .withColumn("retrieval_date", date_of("retrieval_time"))
        .withColumn(
            "gap",
            seconds_between(
                lag("retrieval_time").over(intraday_window), "retrieval_time"
            ),
        )
        .groupBy("location_id", "retrieval_date")
        .agg(
            count("*").alias("retrievals"),
            F.min("retrieval_time").alias("first_retrieval"),
            F.max("retrieval_time").alias("last_retrieval"),
            F.max("covered_until").alias("covered_until"),
            F.max("gap").alias("gap"),
        )
    )
    location_window = Window.partitionBy("location_id").orderBy("retrieval_date")
    interday_gap = seconds_between(
        lag("last_retrieval").over(location_window), "first_retrieval"
    )
    expected_days = greatest(datediff(lit(day), F.min("retrieval_date")) + 1, lit(0))
    location_stats = (
        daily_stats.withColumn("gap", greatest("gap", interday_gap))
        .groupBy("location_id")
        .agg(
            F.sum("retrievals").alias("retrievals"),
            F.max("last_retrieval").alias("last_retrieval"),
            F.max("covered_until").alias("covered_until"),
            F.max("gap").alias("longest_gap_seconds"),
            (expected_days - count_if(col("retrieval_date") <= day))
            .cast("int")
            .alias("missed_days"),
        )
    )
    last_day = date_of("last_retrieval")
    return (
        locations.join(subscribers, "location_id", "left")
        .join(location_stats, "location_id", "left")
        .fillna(0, ["subscribers", "retrievals"])
        .select(
            "location_id",
            "subscribers",
            *location_stats.drop("location_id").columns,
            when(last_day >= day, "fresh")
            .when(last_day < day, "stale")
            .otherwise("never")
            .alias("state"),
        )
    )
