"""Delivery diagnostics: missed digests, locations to refetch and the report impact of the latest-forecast rule."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, max_by, struct, when

from skyledger.functions.clock import timestamp_ntz_literal
from skyledger.operators import revisions, slot_times
from skyledger.operators.payloads import OK
from skyledger.operators.subscriptions import Audience
from skyledger.runtime import checkpoint
from skyledger.schemas import SUBSCRIPTION_KEY, REVISION_KEY


def find_unreached_subscriptions(
    history: DataFrame, audience: Audience, day: date
) -> DataFrame:
    """Return the active subscriptions that get no message on `day`, with the first applicable `reason`."""
    at_report_time = col("dates").isin(
        [timestamp_ntz_literal(time) for time in slot_times.day_times(day)]
    )
    coverage = (
        slot_times.filter_within_days(history, day)
        .groupBy("location_id")
        .agg(bool_or(at_report_time).alias("shown"))
    )
    reason = (
        when(expr("email IS NULL OR trim(email) = ''"), "no_address")
        .when(col("shown").isNull(), "no_forecast")
        .when(~col("shown"), "off_report_hours")
    )
    return (
        audience.fan_out(coverage, audience.pairs("email"), how="left")
        .select(*SUBSCRIPTION_KEY, reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )


def build_refetch_queue(validated: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Return the subscribed locations with no accepted response since their latest rejected one."""
    is_rejected = col("verdict") != OK
    rejection = struct("retrieval_time", "response_id", "verdict")
    return (
        validated.groupBy("location_id")
        .agg(
            F.max(when(is_rejected, rejection)).alias("last"),
            F.max(when(~is_rejected, col("retrieval_time"))).alias("last_accepted_at"),
        )
        .filter(
            "last IS NOT NULL AND (last_accepted_at IS NULL OR last_accepted_at < last.retrieval_time)"
        )
        .join(subscribers, "location_id")
        .selectExpr(
            "location_id",
            "subscribers",
            "last.verdict",
            "last.retrieval_time AS rejected_at",
            "last_accepted_at",
        )
    )


def single_user_rule_impact(history: DataFrame, audience: Audience) -> DataFrame:
    """Count the slots kept, dropped and leaked per user if the latest retrieval is chosen across their locations.

    Leaked slots are derived from pre-aggregated counts of the locations fetched in each second, which
    avoids joining users to forecasts for locations they do not subscribe to.
    """
    revision_keys = checkpoint(history.select(*REVISION_KEY).distinct())
    # Checkpointing separates the aggregation from the join, so AQE can split a skewed retrieval time.
    location_counts = checkpoint(
        revision_keys.groupBy("dates", "retrieval_time").agg(
            count("*").alias("everyones")
        )
    )
    return (
        audience.fan_out(revisions.newest_retrieval(revision_keys))
        .groupBy("user_id", "dates", "retrieval_time")
        .agg(count("*").alias("own"))
        .groupBy("user_id", "dates")
        .agg(
            F.max("retrieval_time").alias("retrieval_time"),
            max_by("own", "retrieval_time").alias("kept"),
            F.sum("own").alias("own"),
        )
        .join(location_counts, ["dates", "retrieval_time"])
        .groupBy("user_id")
        .agg(
            expr("sum(kept) AS kept_slots"),
            expr("sum(own - kept) AS dropped_slots"),
            expr("sum(everyones - kept) AS leaked_slots"),
        )
    )
