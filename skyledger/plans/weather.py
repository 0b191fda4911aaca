"""Jobs that summarize the current forecast by day, country and geographic area."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger import defaults
from skyledger.functions.units import to_celsius
from skyledger.operators import places, sketches, summaries, timelines
from skyledger.operators.revisions import current_forecasts
from skyledger.operators.subscriptions import Audience
from skyledger.sources.tables import InputTables


def daily_low_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's daily low and high in kelvin and whole degrees Celsius."""
    daily_extremes = summaries.aggregate_daily_extremes(
        current_forecasts(
            InputTables(spark, data_dir).history_by_slot, ("temp_min", "temp_max")
        )
    )
    return daily_extremes.withColumns(
        {"low_c": to_celsius(col("low_k")), "high_c": to_celsius(col("high_k"))}
    )


def daily_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean temperature, rainfall, maximum gust, most frequent condition and prevailing wind."""
    return summaries.summarize_daily_weather(
        InputTables(spark, data_dir).history_by_slot
    )


def country_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up forecasts by country and day, with country subtotals and a grand total."""
    tables = InputTables(spark, data_dir)
    return summaries.roll_up_by_country(tables.history_by_slot, tables.locations)


def utc_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate forecasts by UTC slot and one-degree grid cell for map rendering."""
    tables = InputTables(spark, data_dir)
    return summaries.aggregate_by_grid_cell(tables.history_by_slot, tables.locations)


def rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run of consecutive rainy slots, with its length and total and peak rainfall."""
    return timelines.rain_spells(InputTables(spark, data_dir).history_by_slot)


def rolling_rain_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 24-hour rainfall and the 24-hour temperature change for each slot."""
    return timelines.compute_rolling_24h_metrics(
        InputTables(spark, data_dir).history_by_slot
    )


def hourly_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample temperatures to whole hours so that local timestamps align across time zones."""
    return timelines.hourly_temperatures(InputTables(spark, data_dir).history_by_slot)


def nearest_covered_location(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date | None = None,
    radius_m: int = 50_000,
) -> DataFrame:
    """Find the nearest fallback location for each location without a fresh forecast."""
    day = day or defaults.get_run_date()
    tables = InputTables(spark, data_dir)
    return places.find_fallback_locations(
        tables.history, tables.locations, day, radius_m
    )


def nearby_location_groups(
    spark: SparkSession, data_dir: str, *, radius_m: int = 10_000
) -> DataFrame:
    """Find connected components of locations linked within `radius_m`, as candidates for shared fetches."""
    return places.group_nearby_locations(
        InputTables(spark, data_dir).locations, radius_m
    )


def rain_systems(
    spark: SparkSession, data_dir: str, *, radius_m: int = 10_000
) -> DataFrame:
    """Find connected components of forecast rain across neighbouring locations and consecutive slots."""
    tables = InputTables(spark, data_dir)
    return places.rain_systems(tables.history_by_slot, tables.locations, radius_m)


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature, wind and rain quantiles per country, for setting alert thresholds."""
    tables = InputTables(spark, data_dir)
    return sketches.compute_measure_quantiles(tables.history_by_slot, tables.locations)


def approx_condition_reach(
    spark: SparkSession, data_dir: str, *, day: date | None = None
) -> DataFrame:
    """Estimate distinct subscribers per weather condition, for each outlook day and across all five."""
    day = day or defaults.get_run_date()
    tables = InputTables(spark, data_dir)
    return sketches.estimate_subscribers_by_condition(
        tables.history, Audience.of(tables).pairs(), day
    )


def approx_heavy_locations(
    spark: SparkSession, data_dir: str, *, least_share: float = 0.02
) -> DataFrame:
    """Find heavy-hitter locations by their share of each day's rows, a proxy for request quota usage."""
    return sketches.find_heavy_hitter_locations(
        InputTables(spark, data_dir).history, least_share
    )
