"""Feed readiness and health metrics derived from probes and responses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from skyledger.functions.clock import HOUR, date_of, seconds_between
from skyledger.functions.status import THROTTLED, is_success
from skyledger.operators.sequences import (
    assign_overlapping_blocks,
    merge_runs,
    time_block,
)
from skyledger.runtime import broadcast_if_small
from skyledger.schemas import FEEDS, FETCH_KEY

REQUEST_KEY = ("location_id", "feed")
LATE_ARRIVAL_SECONDS = HOUR
SESSION_GAP_SECONDS = 300
CLEARANCE_SECONDS = 300
# Time block size for clearance matching, which bounds each location's window partitions.
BLOCK_SECONDS = HOUR // 4
RESPONSE_SALTS = 256


def compute_readiness(locations: DataFrame, probes: DataFrame) -> DataFrame:
    """Return whether the latest probe succeeded for each location and feed."""
    latest = probes.groupBy(*REQUEST_KEY).agg(
        F.max("probed_at").alias("last_probed_at"),
        max_by("status", struct("probed_at", "probe_id")).alias("last_status"),
        F.max(when(is_success(), col("probed_at"))).alias("last_ok_at"),
    )
    requests = locations.select("location_id", explode(lit(list(FEEDS))).alias("feed"))
    return requests.join(latest, list(REQUEST_KEY), "left").select(
        *REQUEST_KEY,
        is_success("last_status").alias("ready"),
        "last_probed_at",
        "last_status",
        "last_ok_at",
    )


def find_outages(probes: DataFrame) -> DataFrame:
    """Return each run of consecutive failed probes per location and feed, with its recovery time if any."""
    succeeded = is_success()
    segments = probes.distinct().select(
        *REQUEST_KEY,
        col("probed_at").alias("started_at"),
        col("probe_id").alias("first_probe_id"),
        when(~succeeded, col("probed_at")).alias("last_failed_at"),
        (~succeeded).cast("bigint").alias("failures"),
        when(succeeded, col("probed_at")).alias("recovered_at"),
    )
    # Any number of probes can share a timestamp, so use range partitions as blocks instead of time intervals.
    sort_cols = ("started_at", "first_probe_id")
    runs = merge_runs(
        segments.repartitionByRange(*REQUEST_KEY, *sort_cols).withColumn(
            "block", spark_partition_id()
        ),
        REQUEST_KEY,
        sort_cols,
        continues=lambda get_previous: get_previous("recovered_at").isNull(),
        aggregates={
            "first_probe_id": min_by(
                "first_probe_id", struct("started_at", "first_probe_id")
            ),
            "started_at": F.min("started_at"),
            "last_failed_at": F.max("last_failed_at"),
            "failures": F.sum("failures"),
            "recovered_at": F.max("recovered_at"),
        },
    )
    duration = seconds_between("started_at", "recovered_at")
    return runs.filter("failures > 0").withColumn("outage_seconds", duration)


def compute_daily_health(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Aggregate calls, failures, redeliveries and landing delay by feed, day and country.

    The exact median is computed from a per-second histogram of delays, so no task has to hold
    every delay for a country.
    """
    keys = ("feed", "retrieval_date", "country")
    count_cols = ("calls", "redelivered", "ok", "throttled", "timed_out")
    delay_histogram = (
        responses.groupBy(
            "feed",
            "response_id",
            "location_id",
            "status",
            "retrieval_time",
            "landed_at",
        )
        .agg(count("*").alias("deliveries"))
        .join(locations.select("location_id", "country"), "location_id", "left")
        .withColumn("retrieval_date", date_of("retrieval_time"))
        .groupBy(*keys, seconds_between("retrieval_time", "landed_at").alias("delay"))
        .agg(
            count("*").alias("calls"),
            F.sum(col("deliveries") - 1).alias("redelivered"),
            count_if(is_success()).alias("ok"),
            count_if(col("status") == THROTTLED).alias("throttled"),
            count_if(col("status").isNull()).alias("timed_out"),
        )
    )
    window = Window.partitionBy(*keys)
    lower_median = "min(delay) FILTER (WHERE 2 * reached >= total)"
    upper_median = "min(delay) FILTER (WHERE 2 * reached > total)"
    return (
        delay_histogram.withColumn(
            "reached", F.sum("calls").over(window.orderBy("delay"))
        )
        .withColumn("total", F.sum("calls").over(window))
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            expr("sum(calls - ok - throttled - timed_out)").alias("other_errors"),
            expr(f"sum(IF(delay > {LATE_ARRIVAL_SECONDS}, calls, 0))").alias("late"),
            expr(f"({lower_median} + {upper_median}) / 2").alias(
                "median_delay_seconds"
            ),
        )
    )


def count_probes_by_window(probes: DataFrame) -> DataFrame:
    """Count probes, failures and timeouts per feed in one-hour windows that slide every 15 minutes."""
    return (
        probes.groupBy("feed", F.window("probed_at", "1 hour", "15 minutes"))
        .agg(
            count("*").alias("probes"),
            count_if(~is_success()).alias("failures"),
            count_if(col("status").isNull()).alias("timeouts"),
        )
        .selectExpr(
            "feed", "window.start AS window_start", "probes", "failures", "timeouts"
        )
    )


def to_single_probe_sessions(probes: DataFrame) -> DataFrame:
    """Convert each probe to a single-probe session, as input for `merge_sessions`."""
    return probes.select(
        *REQUEST_KEY,
        col("probed_at").alias("first_probe"),
        col("probed_at").alias("last_probe"),
        lit(1).cast("bigint").alias("probes"),
        when(is_success(), col("probed_at")).alias("first_success"),
    )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge the sessions of a location and feed that overlap or are at most five minutes apart.

    Sessions that start in the same five-minute block always merge, so they are pre-aggregated.
    This limits each window partition to 288 rows per day, regardless of probe volume.
    """
    agg_exprs = [
        F.min("first_probe").alias("first_probe"),
        F.max("last_probe").alias("last_probe"),
        F.sum("probes").alias("probes"),
        F.min("first_success").alias("first_success"),
    ]
    window = Window.partitionBy(*REQUEST_KEY).orderBy("first_probe")
    previous_end = F.max("last_probe").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start_flag = when(
        seconds_between(previous_end, "first_probe") <= SESSION_GAP_SECONDS, 0
    ).otherwise(1)
    return (
        sessions.groupBy(
            *REQUEST_KEY, time_block("first_probe", SESSION_GAP_SECONDS).alias("block")
        )
        .agg(*agg_exprs)
        .withColumn("starts", start_flag)
        .withColumn("session", F.sum("starts").over(window))
        .groupBy(*REQUEST_KEY, "session")
        .agg(*agg_exprs)
        .drop("session")
    )


def filter_near_clearances(responses: DataFrame, clearances: DataFrame) -> DataFrame:
    """Keep responses in the same five-minute block as a clearance for their location, or the next block."""
    block = time_block("probed_at", CLEARANCE_SECONDS)
    blocks = clearances.select(
        "location_id", explode(array(block, block + 1)).alias("block")
    ).distinct()
    responses_with_block = responses.withColumn(
        "block", time_block("retrieval_time", CLEARANCE_SECONDS)
    )
    return responses_with_block.join(
        broadcast_if_small(blocks), blocks.columns, "left_semi"
    ).drop("block")


def match_clearances(responses: DataFrame, clearances: DataFrame) -> DataFrame:
    """As-of join each response to its location's latest clearance within the preceding five minutes.

    Both inputs are unioned into one timeline to avoid pairing each response with every candidate.
    Each input is first aggregated to one row per location and second, and the matches are joined
    back on a salted key to handle skew.
    """
    per_second = clearances.groupBy(
        "location_id", col("probed_at").alias("retrieval_time")
    ).agg(F.max("probe_id").alias("probe_id"))
    salted = responses.withColumn(
        "salt", pmod(xxhash64("response_id"), lit(RESPONSE_SALTS))
    )
    salts_per_fetch = salted.groupBy(*FETCH_KEY).agg(collect_set("salt").alias("salts"))
    events = salts_per_fetch.unionByName(per_second, allowMissingColumns=True)
    window = Window.partitionBy("location_id", "block").orderBy("second")
    latest = F.max(
        when(col("probe_id").isNotNull(), struct("second", "probe_id"))
    ).over(window)
    lag = col("second") - col("latest.second")
    matches = (
        assign_overlapping_blocks(
            events, "retrieval_time", BLOCK_SECONDS, back=CLEARANCE_SECONDS
        )
        .withColumn("latest", latest)
        .filter(expr("is_own AND probe_id IS NULL") & (lag <= CLEARANCE_SECONDS))
        .select(
            *FETCH_KEY, "latest.probe_id", lag.cast("int").alias("lag_seconds"), "salts"
        )
        .withColumn("salt", explode("salts"))
    )
    matched = salted.join(matches, [*FETCH_KEY, "salt"], "left")
    return matched.select(*responses.columns, "probe_id", "lag_seconds")
