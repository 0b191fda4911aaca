"""Range validation and exact two-decimal arithmetic for weather measures."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, least, lit, rint, when

# Physically possible range of each numeric measure (inclusive).
VALID_RANGES = {
    "temperature": (180, 340),
    "feels_like": (180, 340),
    "temp_min": (180, 340),
    "temp_max": (180, 340),
    "pressure": (300, 1100),
    "sea_level": (300, 1100),
    "grnd_level": (300, 1100),
    "humidity": (0, 100),
    "cloudiness": (0, 100),
    "wind_speed": (0, 120),
    "wind_direction": (0, 360),
    "gust_speed": (0, 120),
    "visibility": (0, 10000),
    "pop": (0, 1),
    "rain_3h": (0, 500),
}


def is_in_valid_range(measure: str) -> Column:
    """Check whether the measure is within its valid range. Returns null for null input."""
    return col(measure).between(*VALID_RANGES[measure])


def null_if_out_of_range(measure: str) -> Column:
    """Replace out-of-range values of the measure with null."""
    return when(is_in_valid_range(measure), col(measure))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to [low, high]. Null input returns `high`, so handle nulls first."""
    return greatest(least(value, lit(high)), lit(low))


def measured_rain() -> Column:
    """Return `rain_3h`, replacing negative values (sentinels for missing readings) with null."""
    rain = col("rain_3h")
    return when(rain >= 0, rain)


def is_wet() -> Column:
    """Check whether any rain is forecast. Returns null if the reading is missing."""
    return measured_rain() > 0


def to_hundredths(value: Column) -> Column:
    """Scale a two-decimal value to a whole number so addition and subtraction are exact."""
    return rint(value * 100)


def exact_sum(value: Column) -> Column:
    """Sum two-decimal values deterministically, regardless of row order."""
    return F.sum(to_hundredths(value)) / 100


def exact_mean(value: Column) -> Column:
    """Average two-decimal values deterministically, regardless of row order."""
    return avg(to_hundredths(value)) / 100


def exact_difference(left: Column, right: Column) -> Column:
    """Subtract `right` from `left` with two-decimal precision."""
    return (to_hundredths(left) - to_hundredths(right)) / 100
