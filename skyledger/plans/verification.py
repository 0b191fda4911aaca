"""Forecast revision analysis jobs. For slots before `day`, the latest revision is treated as final."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger import defaults, intake
from skyledger.functions.clock import date_of
from skyledger.operators import payloads, verification
from skyledger.operators.revisions import current_forecasts
from skyledger.operators.slot_times import filter_before_day
from skyledger.sources.tables import InputTables


def forecast_as_of(
    spark: SparkSession, data_dir: str, *, day: date | None = None
) -> DataFrame:
    """Return each slot's latest revision as of the start of `day`, to reproduce what users saw."""
    day = day or defaults.get_run_date()
    history = InputTables(spark, data_dir).history_by_slot
    return current_forecasts(history.filter(date_of("retrieval_time") < day))


def forecast_at_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each slot's forecast as of 24, 48, 72 and 96 hours before the slot time."""
    return verification.get_forecasts_at_horizons(
        InputTables(spark, data_dir).history_by_slot
    )


def revision_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each revision's validity interval for point-in-time lookups."""
    return verification.build_validity_intervals(
        InputTables(spark, data_dir).history_by_slot
    )


def lead_time_drift(
    spark: SparkSession, data_dir: str, *, day: date | None = None
) -> DataFrame:
    """Compute the temperature error of earlier revisions against the final one, by country and lead day."""
    day = day or defaults.get_run_date()
    tables = InputTables(spark, data_dir)
    return verification.compute_temperature_drift(
        filter_before_day(tables.history_by_slot, day), tables.locations
    )


def rain_probability_reliability(
    spark: SparkSession, data_dir: str, *, day: date | None = None
) -> DataFrame:
    """Compare forecast rain probabilities with the frequency of rain in the final forecasts."""
    day = day or defaults.get_run_date()
    return verification.compute_rain_reliability(
        filter_before_day(InputTables(spark, data_dir).history_by_slot, day)
    )


def condition_revision_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix that counts slots by first and final forecast condition."""
    return verification.build_condition_confusion_matrix(
        InputTables(spark, data_dir).history_by_slot
    )


def most_revised_slots(
    spark: SparkSession, data_dir: str, *, top: int = 20
) -> DataFrame:
    """Rank each country's slots by total absolute temperature change across revisions."""
    tables = InputTables(spark, data_dir)
    return verification.get_most_revised_slots(
        tables.history_by_slot, tables.locations, top
    )


def blended_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each slot's forecast with a recency-weighted average of its revisions."""
    return verification.blend_revisions(InputTables(spark, data_dir).history_by_slot)


def feed_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare temperature and rain probability between the daily and three-hour feeds."""
    tables = InputTables(spark, data_dir)
    daily_forecasts = payloads.flatten_daily(
        intake.judge(tables.responses("daily"), "daily")
    )
    return verification.compare_feeds(tables.history_by_slot, daily_forecasts)
