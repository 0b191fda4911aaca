"""Aggregations of the current forecast by day, country and grid cell."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    mode,
)

from skyledger.functions.clock import (
    SLOT_SECONDS,
    date_of,
    epoch_seconds,
    epoch_to_local_time,
)
from skyledger.functions.geo import has_valid_coordinates
from skyledger.functions.measures import (
    exact_mean,
    exact_sum,
    to_hundredths,
    is_wet,
    measured_rain,
    null_if_out_of_range,
)
from skyledger.functions.text import normalise_condition_group
from skyledger.operators.revisions import current_forecasts


def aggregate_by_day(forecasts: DataFrame, *aggregates: Column) -> DataFrame:
    """Group by location and `forecast_date`, returning the `slots` count followed by `aggregates`."""
    grouped = forecasts.groupBy("location_id", date_of("dates").alias("forecast_date"))
    return grouped.agg(count("*").cast("int").alias("slots"), *aggregates)


def aggregate_daily_extremes(forecasts: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute the daily minimum and maximum temperature in kelvin, followed by `aggregates`."""
    return aggregate_by_day(
        forecasts,
        F.min("temp_min").alias("low_k"),
        F.max("temp_max").alias("high_k"),
        *aggregates
    )


def summarize_daily_weather(history: DataFrame) -> DataFrame:
    """Compute daily mean temperature, total rain, maximum gust, most frequent condition and prevailing wind sector."""
    measures = (
        "temperature",
        "weather_main",
        "wind_direction",
        "gust_speed",
        "rain_3h",
    )
    # Eight sectors of 45 degrees, with sector 0 centred on north.
    wind_sector = (floor((null_if_out_of_range("wind_direction") + 22) / 45) % 8).cast(
        "int"
    )
    return aggregate_by_day(
        current_forecasts(history, measures),
        exact_mean(null_if_out_of_range("temperature")).alias("mean_temperature"),
        exact_sum(measured_rain()).alias("rain_mm"),
        F.max("gust_speed").alias("max_gust"),
        mode(normalise_condition_group(col("weather_main")), deterministic=True).alias(
            "main_condition"
        ),
        mode(wind_sector, deterministic=True).alias("wind_sector"),
    )


def roll_up_by_country(history: DataFrame, locations: DataFrame) -> DataFrame:
    """Roll up statistics by country and day (level 0), by country (level 1) and overall (level 2)."""
    temperature = null_if_out_of_range("temperature")
    daily_stats = aggregate_by_day(
        current_forecasts(history, ("temperature", "rain_3h")),
        F.sum(to_hundredths(temperature)).alias("temperature_sum"),
        count(temperature).alias("temperature_count"),
        F.min(temperature).alias("lowest"),
        F.max(temperature).alias("highest"),
        count_if(is_wet()).alias("wet_count"),
        count(measured_rain()).alias("rain_count"),
    )
    rollup = (
        daily_stats.join(locations, "location_id")
        .rollup("country", "forecast_date")
        .agg(
            expr("int(grouping(country) + grouping(forecast_date)) AS level"),
            expr("count(DISTINCT location_id) AS places"),
            expr("sum(slots) AS slots"),
            expr(
                "try_divide(sum(temperature_sum), sum(temperature_count)) / 100 AS mean_temperature"
            ),
            expr("min(lowest) AS min_temperature"),
            expr("max(highest) AS max_temperature"),
            expr("try_divide(sum(wet_count), sum(rain_count)) AS wet_share"),
        )
    )
    return rollup.select("level", *rollup.drop("level").columns)


def add_coordinates_and_utc_time(
    forecasts: DataFrame, locations: DataFrame
) -> DataFrame:
    """Add `lat`, `lon` and `utc_second`, dropping forecasts whose location lacks valid coordinates or a UTC offset."""
    valid_locations = locations.filter(
        has_valid_coordinates() & col("utc_offset").isNotNull()
    )
    return forecasts.join(valid_locations, "location_id").select(
        *forecasts.columns,
        "lat",
        "lon",
        (epoch_seconds("dates") - col("utc_offset")).alias("utc_second")
    )


def aggregate_by_grid_cell(history: DataFrame, locations: DataFrame) -> DataFrame:
    """Aggregate the current forecasts by one-degree grid cell and three-hour UTC slot."""
    return (
        add_coordinates_and_utc_time(
            current_forecasts(history, ("temperature", "gust_speed", "rain_3h")),
            locations,
        )
        .groupBy(
            epoch_to_local_time(
                floor(col("utc_second") / SLOT_SECONDS) * SLOT_SECONDS
            ).alias("utc_slot"),
            floor("lat").cast("int").alias("cell_lat"),
            floor("lon").cast("int").alias("cell_lon"),
        )
        .agg(
            count_distinct("location_id").alias("places"),
            exact_mean(null_if_out_of_range("temperature")).alias("mean_temperature"),
            F.max(measured_rain()).alias("max_rain"),
            F.max("gust_speed").alias("max_gust"),
        )
    )
