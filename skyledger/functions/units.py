"""Unit conversions for display.

Rounding is half-to-even on the binary double, so 295.65 K becomes 22 degrees Celsius.
"""

from pyspark.sql import Column
from pyspark.sql.functions import rint

ZERO_CELSIUS = 273.15


def _round_to_int(value: Column) -> Column:
    return rint(value).try_cast("int")


def to_celsius(kelvin: Column) -> Column:
    """Convert Kelvin to Celsius, rounded to the nearest degree."""
    return _round_to_int(kelvin - ZERO_CELSIUS)


def to_percent(probability: Column) -> Column:
    """Convert a probability to a percentage, rounded to the nearest integer."""
    return _round_to_int(probability * 100)


def to_kilometres(metres: Column) -> Column:
    """Convert metres to kilometres, rounded to the nearest integer."""
    return _round_to_int(metres / 1000)
