"""Time series operations on each location's current forecast: rain spells, rolling totals and resampling."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lag, lit, min_by, struct

from skyledger.functions.clock import (
    DAY,
    HOUR,
    SLOT_SECONDS,
    epoch_to_local_time,
    seconds_between,
)
from skyledger.functions.measures import (
    exact_difference,
    to_hundredths,
    is_in_valid_range,
    is_wet,
    measured_rain,
)
from skyledger.operators.revisions import current_forecasts
from skyledger.operators.sequences import (
    PreviousValueGetter,
    assign_overlapping_blocks,
    merge_runs,
    time_block,
)
from skyledger.schemas import SLOT_KEY

BLOCK_SECONDS = 7 * DAY
MAX_INTERPOLATION_GAP_SECONDS = 6 * HOUR


def _block_window() -> WindowSpec:
    return Window.partitionBy("location_id", "block").orderBy("second")


def rain_spells(history: DataFrame) -> DataFrame:
    """Return one row per run of consecutive wet slots spaced at most three hours apart."""

    def continues_run(get_previous: PreviousValueGetter) -> Column:
        is_next_slot = (
            seconds_between(get_previous("last_slot"), "first_slot") <= SLOT_SECONDS
        )
        return is_next_slot & (get_previous("wet") == col("wet"))

    slots = current_forecasts(history, ["rain_3h"]).select(
        "location_id",
        time_block("dates", BLOCK_SECONDS).alias("block"),
        coalesce(is_wet(), lit(False)).alias("wet"),
        col("dates").alias("first_slot"),
        col("dates").alias("last_slot"),
        lit(1).alias("slots"),
        to_hundredths(col("rain_3h")).alias("total"),
        col("rain_3h").alias("peak_mm"),
        col("dates").alias("peak_slot"),
    )
    aggregates = {
        "wet": F.max("wet"),
        "first_slot": F.min("first_slot"),
        "last_slot": F.max("last_slot"),
        "slots": F.sum("slots").cast("int"),
        "total": F.sum("total"),
        "peak_mm": F.max("peak_mm"),
        "peak_slot": min_by("peak_slot", struct(-col("peak_mm"), "peak_slot")),
    }
    runs = merge_runs(slots, ["location_id"], ["first_slot"], continues_run, aggregates)
    return runs.filter("wet").selectExpr(
        "location_id",
        "first_slot",
        "last_slot",
        "slots",
        "total / 100 AS rain_mm",
        "peak_mm",
        "peak_slot",
    )


def compute_rolling_24h_metrics(history: DataFrame) -> DataFrame:
    """Compute the trailing 24-hour rain total and temperature change for each slot."""
    forecasts = current_forecasts(history, ("temperature", "rain_3h"))
    rolling_window = _block_window().rangeBetween(1 - DAY, 0)
    temperature_24h_ago = F.max("temperature").over(
        _block_window().rangeBetween(-DAY, -DAY)
    )
    return (
        assign_overlapping_blocks(forecasts, "dates", BLOCK_SECONDS, back=DAY)
        .select(
            *SLOT_KEY,
            "is_own",
            count(measured_rain()).over(rolling_window).cast("int").alias("rain_slots"),
            (F.sum(to_hundredths(measured_rain())).over(rolling_window) / 100).alias(
                "rain_24h"
            ),
            exact_difference(col("temperature"), temperature_24h_ago).alias(
                "temperature_change_24h"
            ),
        )
        .filter("is_own")
        .drop("is_own")
    )


def hourly_temperatures(history: DataFrame) -> DataFrame:
    """Resample temperatures to whole hours, interpolating linearly between slots at most six hours apart.

    Each slot generates the hours after the previous slot, up to and including its own time.
    """
    valid_slots = current_forecasts(history, ["temperature"]).filter(
        is_in_valid_range("temperature")
    )
    first_second_sql = (
        f"IF(second - start <= {MAX_INTERPOLATION_GAP_SECONDS}, start + 1, second)"
    )
    interpolation_sql = "start_value + (temperature - start_value) * (moment - start) / (second - start)"
    return (
        assign_overlapping_blocks(
            valid_slots, "dates", BLOCK_SECONDS, back=MAX_INTERPOLATION_GAP_SECONDS
        )
        .withColumn("start", lag("second").over(_block_window()))
        .withColumn("start_value", lag("temperature").over(_block_window()))
        .withColumn("first_hour", expr(f"ceil({first_second_sql} / {HOUR}) * {HOUR}"))
        .filter("is_own AND first_hour <= second")
        .withColumn("moment", expr(f"explode(sequence(first_hour, second, {HOUR}))"))
        .select(
            "location_id",
            epoch_to_local_time(col("moment")).alias("hour_start"),
            expr(
                f"IF(moment = second, temperature, {interpolation_sql}) AS temperature"
            ),
            expr("moment != second AS interpolated"),
        )
    )
