"""Streaming jobs that incrementally update an output table from the input tables.

Each job resumes from the checkpoint in `out_dir`, processes all available input and returns its table.
If `every` is set to a trigger interval, such as "1 minute", the job keeps running instead.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger import defaults
from skyledger.operators import reports
from skyledger.operators.subscriptions import Audience
from skyledger.schemas import SLOT_KEY
from skyledger.streaming import forecasts, probes
from skyledger.streaming.runner import StreamRun


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Validate and flatten incoming three-hour responses, appending each to the history exactly once."""
    run = StreamRun(spark, data_dir, out_dir, every)
    return run.feed(run.read("slot_responses"), forecasts.HistorySink(run.warehouse))


def stream_latest(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest revision of each slot, handling out-of-order history rows."""
    run = StreamRun(spark, data_dir, out_dir, every)
    return run.feed(
        run.read("forecast_history"), forecasts.CurrentSlotsSink(run.warehouse)
    )


def stream_daily_latest(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest daily forecast per location and date from incoming daily responses."""
    run = StreamRun(spark, data_dir, out_dir, every)
    return run.feed(
        run.read("daily_responses"), forecasts.CurrentDailyForecastsSink(run.warehouse)
    )


def stream_daily_low_high(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each day's low, high and total rainfall as its slots are revised."""
    run = StreamRun(spark, data_dir, out_dir, every)
    return run.feed(
        run.read("forecast_history"), forecasts.DailyExtremesSink(run.warehouse)
    )


def stream_subscriber_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date | None = None,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit one alert per subscriber, location, date and hazard for forecast dates on or after `day`."""
    day = day or defaults.get_run_date()
    run = StreamRun(spark, data_dir, out_dir, every)
    columns = [
        *SLOT_KEY,
        *(measure for measure, _ in reports.HAZARD_THRESHOLDS.values()),
    ]
    hazards = reports.detect_hazards(run.read("forecast_history", columns), day)
    return run.feed(
        hazards, forecasts.AlertsSink(run.warehouse, Audience.of(run.tables))
    )


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compute each feed's probe failure rate over one-hour windows that slide every 15 minutes."""
    run = StreamRun(spark, data_dir, out_dir, every)
    return run.feed(run.read("feed_probes"), probes.HealthWindowsSink(run.warehouse))


def stream_probe_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize probes with a maximum gap of five minutes to measure each fetch's wait time."""
    run = StreamRun(spark, data_dir, out_dir, every)
    return run.feed(run.read("feed_probes"), probes.ProbeSessionsSink(run.warehouse))


def stream_probe_match(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Match each three-hour response to its preceding successful probe to detect fetches without one."""
    run = StreamRun(spark, data_dir, out_dir, every)
    responses = run.read("slot_responses", probes.ProbeMatchesSink.RESPONSE.names)
    events = probes.ProbeMatchesSink.events(responses, run.read("feed_probes"))
    return run.feed(events, probes.ProbeMatchesSink(run.warehouse))
