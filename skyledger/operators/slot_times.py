"""Forecast slot times shown in the reports, and filters for selecting them."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from skyledger.functions.clock import timestamp_ntz_literal

# The wall-clock hours of the day report, and the hour and length of the outlook.
DAY_HOURS = (1, 4, 7, 10, 13, 16, 19, 22)
OUTLOOK_HOUR = 7
OUTLOOK_DAYS = 5


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of `day`."""
    return datetime.combine(day, time())


def day_times(day: date) -> list[datetime]:
    """Return the eight slot times of the day report."""
    return [datetime.combine(day, time(hour)) for hour in DAY_HOURS]


def outlook_times(
    day: date, num_days: int = OUTLOOK_DAYS, hour: int = OUTLOOK_HOUR
) -> list[datetime]:
    """Return the representative slot time for each day of the outlook."""
    return [
        datetime.combine(day + timedelta(offset), time(hour))
        for offset in range(num_days)
    ]


def digest_times(day: date) -> list[datetime]:
    """Return the twelve distinct slot times of the day report and the outlook, sorted."""
    return sorted({*day_times(day), *outlook_times(day)})


def filter_from_day(history: DataFrame, day: date) -> DataFrame:
    """Keep forecasts for `day` or later. Uses partition pruning if the history is partitioned by date."""
    if "forecast_date" in history.columns:
        return history.filter(col("forecast_date") >= day)
    return history.filter(col("dates") >= timestamp_ntz_literal(start_of_day(day)))


def filter_before_day(history: DataFrame, day: date) -> DataFrame:
    """Keep forecasts for times before `day`. Uses partition pruning if the history is partitioned by date."""
    if "forecast_date" in history.columns:
        return history.filter(col("forecast_date") < day)
    return history.filter(col("dates") < timestamp_ntz_literal(start_of_day(day)))


def filter_within_days(
    history: DataFrame, first_day: date, num_days: int = 1
) -> DataFrame:
    """Keep forecasts for the `num_days` days starting on `first_day`."""
    return filter_before_day(
        filter_from_day(history, first_day), first_day + timedelta(num_days)
    )


def filter_at_times(history: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Keep rows whose forecast time exactly matches one of `timestamps`."""
    first_day = min(timestamps).date()
    last_day = max(timestamps).date()
    in_range = filter_within_days(history, first_day, (last_day - first_day).days + 1)
    return in_range.filter(
        col("dates").isin([timestamp_ntz_literal(ts) for ts in timestamps])
    )


def filter_day_slots(history: DataFrame, day: date) -> DataFrame:
    """Keep rows at the eight slot times of the day report."""
    return filter_at_times(history, day_times(day))


def filter_outlook_slots(
    history: DataFrame,
    day: date,
    num_days: int = OUTLOOK_DAYS,
    hour: int = OUTLOOK_HOUR,
) -> DataFrame:
    """Keep rows at the outlook hour for the `num_days` days starting on `day`."""
    return filter_at_times(history, outlook_times(day, num_days, hour))


def explode_digest_times(df: DataFrame, day: date) -> DataFrame:
    """Explode each row into one row per digest slot time, flagging which reports include that time."""
    today = day_times(day)
    outlook = outlook_times(day)
    slot_structs = [
        struct(
            timestamp_ntz_literal(ts).alias("dates"),
            lit(ts in today).alias("in_today"),
            lit(ts in outlook).alias("in_outlook"),
        )
        for ts in digest_times(day)
    ]
    return df.select("*", inline(array(slot_structs)))
