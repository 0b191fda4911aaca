"""Operators that build the day report, the outlook and their variants."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    desc,
    explode,
    expr,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from skyledger.functions.clock import (
    format_date,
    date_of,
    epoch_seconds,
    timestamp_ntz_literal,
)
from skyledger.functions.measures import to_hundredths, null_if_out_of_range
from skyledger.functions.text import format_description
from skyledger.functions.units import to_celsius, to_kilometres, to_percent
from skyledger.operators import revisions, slot_times
from skyledger.operators.copies import count_copies, repeat_copies, split_copies
from skyledger.operators.revisions import current_forecasts
from skyledger.operators.slot_times import DAY_HOURS, OUTLOOK_DAYS
from skyledger.operators.subscriptions import Audience
from skyledger.runtime import checkpoint, get_task_count
from skyledger.schemas import DAY_KEY, SUBSCRIPTION_KEY, SLOT_KEY

# The measures of the two reports, in the order of their exported columns.
DAY_MEASURES = ("temperature", "weather_description", "humidity")
OUTLOOK_MEASURES = (
    "temperature",
    "feels_like",
    "pop",
    "humidity",
    "wind_speed",
    "weather_description",
    "cloudiness",
    "visibility",
)

# Skew threshold: a location with more report rows, including ties and duplicates, is split across tasks.
FLOOD_ROWS = 500

# Minimum changes that trigger a notification, in kelvin and probability respectively.
CHANGE_THRESHOLDS = {"temperature": 2.0, "pop": 0.3}

# The measure and inclusive threshold for each hazard, in mm, m/s and kelvin respectively.
HAZARD_THRESHOLDS = {
    "heavy_rain": ("rain_3h", 10),
    "gale": ("gust_speed", 17),
    "heat": ("feels_like", 308.15),
}


def project_results(history: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Select the report columns."""
    return history.select("location_id", *measures, "dates", "retrieval_time")


def order_results(report: DataFrame) -> DataFrame:
    """Sort a report by forecast time, then by retrieval time descending, then by location."""
    return report.orderBy("dates", desc("retrieval_time"), "location_id")


def build_subscriber_reports(
    latest: DataFrame, measures: Sequence[str], audience: Audience
) -> DataFrame:
    """Fan out rows from `latest_forecasts` into a report for each active subscription.

    Each subscription's rows are contiguous and sorted by time. Duplicates are collapsed to a count
    until after the sort. A shard yields at most `FLOOD_ROWS` rows per subscriber. Locations above
    that threshold are range-partitioned instead, so their rows may span consecutive partitions.
    """
    sort_cols = (*SUBSCRIPTION_KEY, "dates")
    counted = checkpoint(count_copies(project_results(latest, measures)))
    hot_keys = (
        counted.groupBy("location_id")
        .agg(F.sum("copies").alias("rows"))
        .filter(f"rows > {FLOOD_ROWS}")
    )
    if hot_keys.isEmpty():
        return repeat_copies(audience.fan_out(counted).sortWithinPartitions(*sort_cols))
    regular = audience.fan_out(
        counted.join(hot_keys, "location_id", "left_anti")
    ).sortWithinPartitions(*sort_cols)
    skewed = (
        audience.fan_out_flood(
            split_copies(counted.join(hot_keys, "location_id", "left_semi"), FLOOD_ROWS)
        )
        .repartitionByRange(
            get_task_count(latest.sparkSession, small=False),
            *sort_cols,
            *measures,
            "done",
        )
        .sortWithinPartitions(*sort_cols)
        .drop("done")
    )
    return repeat_copies(regular.unionByName(skewed))


def get_latest_across_locations(history: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the rows that match the latest retrieval across `locations` for each forecast time.

    This is the single-user rule: the latest retrieval is chosen per forecast time, not per location.
    A selected location that was fetched earlier is excluded, and any other location fetched in the
    same second is included. `history` must be filtered to a report's few forecast times to keep
    the broadcast small.
    """
    retrievals = revisions.newest_retrieval(history).join(
        locations, "location_id", "left_semi"
    )
    latest_times = revisions.newest_retrieval(retrievals, ["dates"])
    return revisions.join_back_latest(history, broadcast(latest_times))


def to_day_display_units(report: DataFrame) -> DataFrame:
    """Format a day report with whole degrees Celsius and title-cased descriptions."""
    return report.select(
        *SUBSCRIPTION_KEY,
        "dates",
        to_celsius(col("temperature")).alias("temperature_c"),
        format_description(col("weather_description")).alias("description"),
        "humidity",
    )


def to_outlook_display_units(report: DataFrame) -> DataFrame:
    """Format an outlook with date labels, Celsius, percent, kilometres and title-cased descriptions."""
    return report.select(
        *SUBSCRIPTION_KEY,
        format_date("dates").alias("date_label"),
        to_celsius(col("temperature")).alias("temperature_c"),
        to_celsius(col("feels_like")).alias("feels_like_c"),
        to_percent(col("pop")).alias("pop_percent"),
        "humidity",
        "wind_speed",
        format_description(col("weather_description")).alias("description"),
        "cloudiness",
        to_kilometres(col("visibility")).alias("visibility_km"),
    )


def bucket_day_forecasts(history: DataFrame, day: date) -> DataFrame:
    """Select one forecast per location and three-hour `bucket` of `day`, regardless of slot alignment."""
    bucketed = slot_times.filter_within_days(history, day).withColumn(
        "bucket", expr("int(hour(dates) div 3)")
    )
    tie_break = revisions.descending_order(
        *revisions.get_tiebreak_measures(DAY_MEASURES)
    )
    order = ["retrieval_time DESC", "dates", *tie_break]
    deduplicated = revisions.first_per_group(bucketed, ["location_id", "bucket"], order)
    return deduplicated.select(
        "location_id", "bucket", *DAY_MEASURES, "dates", "retrieval_time"
    )


def _pivot_aggregates(
    condition: str, measures: Sequence[str], suffix: str
) -> list[Column]:
    """Build aggregates that pivot `measures` from the single row per group that matches `condition`."""
    return [
        expr(
            f"max({name}) FILTER (WHERE {condition}) AS {name.removeprefix('weather_')}{suffix}"
        )
        for name in measures
    ]


def pivot_day_slots(history: DataFrame) -> DataFrame:
    """Pivot to one row per location and day, with three columns for each of the eight report times."""
    report_slots = history.filter(
        f"hour(dates) IN {DAY_HOURS} AND minute(dates) = 0 AND second(dates) = 0"
    )
    agg_exprs = [
        agg
        for hour in DAY_HOURS
        for agg in _pivot_aggregates(f"hour = {hour}", DAY_MEASURES, f"_{hour:02d}")
    ]
    return (
        current_forecasts(report_slots, DAY_MEASURES)
        .withColumns({"forecast_date": date_of("dates"), "hour": F.hour("dates")})
        .groupBy(*DAY_KEY)
        .agg(*agg_exprs)
    )


def nest_outlook(history: DataFrame, day: date) -> DataFrame:
    """Pivot to one row per location, with headline measures for `day` and three for each following day."""
    headline_measures = (
        "weather_description",
        "pop",
        "humidity",
        "wind_speed",
        "cloudiness",
        "visibility",
    )
    following_day_measures = ("weather_description", "humidity", "cloudiness")
    agg_exprs = _pivot_aggregates("days_ahead = 0", headline_measures, "")
    for days_ahead in range(1, OUTLOOK_DAYS):
        agg_exprs += _pivot_aggregates(
            f"days_ahead = {days_ahead}", following_day_measures, f"_{days_ahead}"
        )
    return (
        current_forecasts(
            slot_times.filter_outlook_slots(history, day), headline_measures
        )
        .withColumn("days_ahead", datediff(date_of("dates"), lit(day)))
        .groupBy("location_id")
        .agg(*agg_exprs)
    )


def find_calendar_gaps(history: DataFrame, audience: Audience, day: date) -> DataFrame:
    """Return the digest times for which a subscribed location has no forecast."""
    existing_slots = (
        slot_times.filter_at_times(history, slot_times.digest_times(day))
        .select(*SLOT_KEY)
        .distinct()
    )
    return (
        slot_times.explode_digest_times(audience.subscriber_counts(), day)
        .join(existing_slots, list(SLOT_KEY), "left_anti")
        .select(*SLOT_KEY, "in_today", "in_outlook", "subscribers")
    )


def extended_outlook(
    history: DataFrame, daily: DataFrame, day: date, days: int
) -> DataFrame:
    """Return one forecast per location and day from the morning slot, falling back to the daily feed."""
    measures = ("temperature", "humidity", "wind_speed", "pop", "weather_description")
    columns = (*DAY_KEY, "source", *measures, "retrieval_time")
    slot_forecasts = (
        current_forecasts(slot_times.filter_outlook_slots(history, day, days), measures)
        .withColumns({"forecast_date": date_of("dates"), "source": lit("slot")})
        .select(*columns)
    )
    daily_forecasts = (
        revisions.current_daily_forecasts(
            slot_times.filter_within_days(daily, day, days)
        )
        .withColumnsRenamed({"temperature_day": "temperature", "wind": "wind_speed"})
        .withColumn("source", lit("daily"))
        .select(*columns)
    )
    return revisions.first_per_group(
        slot_forecasts.unionByName(daily_forecasts), DAY_KEY, ["source = 'slot' DESC"]
    )


def user_day_overview(history: DataFrame, audience: Audience, day: date) -> DataFrame:
    """Return each user's warmest location on `day` and the one with the highest chance of rain."""

    def argmax_location(name: str) -> Column:
        sort_key = struct(-col(name), "location_id")
        return min_by("location_id", when(col(name).isNotNull(), sort_key))

    per_location = (
        current_forecasts(
            slot_times.filter_within_days(history, day), ("temp_max", "pop")
        )
        .groupBy("location_id")
        .agg(
            count("*").alias("slots"),
            F.max("temp_max").alias("high"),
            F.max(null_if_out_of_range("pop")).alias("pop"),
        )
    )
    return (
        audience.fan_out(per_location, how="left")
        .groupBy("user_id")
        .agg(
            count("*").alias("subscribed"),
            count("slots").alias("covered"),
            F.max("high").alias("high_k"),
            argmax_location("high").alias("warmest_location_id"),
            F.max("pop").alias("max_pop"),
            argmax_location("pop").alias("wettest_location_id"),
        )
    )


def find_outlook_changes(history: DataFrame, day: date) -> DataFrame:
    """Return outlook slots where a measure changed by at least its threshold since the start of `day`."""

    def has_changed(name: str) -> Column:
        delta = F.abs(
            to_hundredths(col(f"new.{name}")) - to_hundredths(col(f"old.{name}"))
        )
        return coalesce(delta >= round(CHANGE_THRESHOLDS[name] * 100), lit(False))

    revision = revisions.precedence_key(tuple(CHANGE_THRESHOLDS))
    retrieved_before_day = col("retrieval_time") < timestamp_ntz_literal(
        slot_times.start_of_day(day)
    )
    return (
        slot_times.filter_outlook_slots(history, day)
        .groupBy(*SLOT_KEY)
        .agg(
            F.max(revision).alias("new"),
            F.max(when(retrieved_before_day, revision)).alias("old"),
        )
        .select(
            *SLOT_KEY,
            col("old.temperature").alias("old_temperature"),
            col("new.temperature").alias("new_temperature"),
            col("old.pop").alias("old_pop"),
            col("new.pop").alias("new_pop"),
            has_changed("temperature").alias("temperature_changed"),
            has_changed("pop").alias("rain_changed"),
        )
        .filter("temperature_changed OR rain_changed")
    )


def detect_hazards(history: DataFrame, day: date) -> DataFrame:
    """Return one row for each hazard threshold met by a forecast for `day` or later."""
    hazards = array(
        [
            when(col(name) >= minimum, hazard)
            for hazard, (name, minimum) in HAZARD_THRESHOLDS.items()
        ]
    )
    return slot_times.filter_from_day(history, day).select(
        "location_id",
        date_of("dates").alias("forecast_date"),
        explode(array_compact(hazards)).alias("hazard"),
    )


# One element of a slot payload's list. `dt` comes first, so the elements sort by time.
_PAYLOAD_ITEM = """struct(
    dt,
    struct(temperature AS temp, feels_like, temp_min, temp_max,
           pressure, sea_level, grnd_level, humidity) AS main,
    array(struct(weather_main AS main, weather_description AS description)) AS weather,
    struct(cloudiness AS `all`) AS clouds,
    struct(wind_speed AS speed, wind_direction AS deg, gust_speed AS gust) AS wind,
    visibility,
    pop,
    IF(rain_3h != 0, struct(rain_3h AS `3h`), NULL) AS rain
)"""


def build_forecast_documents(
    history: DataFrame, locations: DataFrame, day: date
) -> DataFrame:
    """Serialise each location's current forecast from `day` onwards as one JSON document in the feed's schema.

    A document collects one row per slot up to the feed's horizon, regardless of the number of revisions.
    """
    utc_offsets = locations.filter(col("utc_offset").isNotNull()).select(
        "location_id", "utc_offset"
    )
    document = "struct(struct(location_id AS id, utc_offset AS timezone) AS city, slots AS cnt, list)"
    return (
        current_forecasts(slot_times.filter_from_day(history, day))
        .join(utc_offsets, "location_id")
        .withColumn("dt", epoch_seconds("dates") - col("utc_offset"))
        .groupBy("location_id", "utc_offset")
        .agg(
            count("*").cast("int").alias("slots"),
            F.min("dates").alias("first_dates"),
            F.max("dates").alias("last_dates"),
            sort_array(collect_list(expr(_PAYLOAD_ITEM))).alias("list"),
        )
        .selectExpr(
            "location_id",
            "slots",
            "first_dates",
            "last_dates",
            f"to_json({document}) AS document",
        )
    )
