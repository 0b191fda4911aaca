"""Approximate aggregations with fixed-size state, regardless of group size."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from skyledger.functions.clock import format_date, date_of
from skyledger.functions.text import normalise_condition_group
from skyledger.operators.revisions import current_forecasts
from skyledger.operators.slot_times import OUTLOOK_DAYS, filter_within_days

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
QUANTILE_MEASURES = ("temperature", "wind_speed", "gust_speed", "rain_3h")
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# 2^14 registers give a standard error of about 0.8%.
HLL_REGISTER_BITS = 14


def compute_measure_quantiles(history: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute approximate quantiles of the current temperature, wind and rain forecasts per country."""
    estimates = percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        current_forecasts(history, QUANTILE_MEASURES)
        .join(locations, "location_id")
        .unpivot("country", list(QUANTILE_MEASURES), "measure", "value")
        .filter(col("value").isNotNull())
        .groupBy("country", "measure")
        .agg(count("*").alias("value_count"), estimates.alias("estimates"))
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def estimate_subscribers_by_condition(
    history: DataFrame, subscriptions: DataFrame, day: date
) -> DataFrame:
    """Estimate distinct subscribers per weather condition, for each outlook day and the whole outlook.

    Building one HyperLogLog sketch per location and merging the sketches avoids materialising a
    row for every combination of subscriber and forecast.
    """
    subscriber_sketches = subscriptions.groupBy("location_id").agg(
        hll_sketch_agg("user_id", HLL_REGISTER_BITS).alias("sketch")
    )
    return (
        current_forecasts(
            filter_within_days(history, day, OUTLOOK_DAYS), ["weather_main"]
        )
        .select(
            "location_id",
            normalise_condition_group(col("weather_main")).alias("weather_group"),
            explode(array(format_date("dates"), lit("all"))).alias("period"),
        )
        .filter(col("weather_group").isNotNull())
        .distinct()
        .join(subscriber_sketches, "location_id")
        .groupBy("weather_group", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("users"))
    )


def find_heavy_hitter_locations(history: DataFrame, min_share: float) -> DataFrame:
    """Return the locations that account for at least `min_share` of a retrieval day's rows.

    Rows from one fetch are co-located, so partial aggregation already reduces the shuffle to two
    keys and a count per fetch. A frequency sketch would save little, so exact counts are used.
    """
    retrieval_date = date_of("retrieval_time").alias("retrieval_date")
    counts = history.groupBy(retrieval_date, "location_id").agg(
        count("*").alias("estimated_rows")
    )
    totals = counts.groupBy("retrieval_date").agg(
        F.sum("estimated_rows").alias("day_rows")
    )
    # `totals` has one row per calendar day, so the broadcast size does not grow with traffic.
    return (
        counts.join(broadcast(totals), "retrieval_date")
        .filter(col("estimated_rows") / col("day_rows") >= min_share)
        .select("retrieval_date", "location_id", "day_rows", "estimated_rows")
    )
