"""Jobs that build forecast reports for subscribers and analysts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from skyledger import defaults, intake
from skyledger.operators import ordering, payloads, reports, revisions
from skyledger.operators.reports import DAY_MEASURES, OUTLOOK_MEASURES, project_results
from skyledger.operators.slot_times import filter_day_slots, filter_outlook_slots
from skyledger.operators.subscriptions import Audience
from skyledger.runtime import broadcast_if_small, checkpoint
from skyledger.sources.tables import InputTables
from skyledger.sources.warehouse import Warehouse


def active_subscriptions(
    spark: SparkSession,
    data_dir: str,
    *,
    user_name: str | None = None,
    country: str | None = None,
) -> DataFrame:
    """List active subscriptions by user and location, flagging those with conflicting rows."""
    return (
        Audience.of(InputTables(spark, data_dir)).matching(user_name, country).listing()
    )


def today_detail(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date | None = None,
    user_name: str | None = None,
    country: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Export each subscriber's latest forecasts for the eight report times of `day`, including ties."""
    day = day or defaults.get_run_date()
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    history = filter_day_slots(warehouse.forecasts(tables), day)
    report = _build_subscriber_report(
        history, DAY_MEASURES, Audience.of(tables), user_name, country
    )
    return warehouse.export("today_detail", report)


def five_day_outlook(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date | None = None,
    user_name: str | None = None,
    country: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Export each subscriber's latest 07:00 forecasts for `day` and the next four days, including ties."""
    day = day or defaults.get_run_date()
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    history = filter_outlook_slots(warehouse.forecasts(tables), day)
    report = _build_subscriber_report(
        history, OUTLOOK_MEASURES, Audience.of(tables), user_name, country
    )
    return warehouse.export("five_day_outlook", report)


def named_user_today_detail(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date | None = None,
    user_name: str | None = None,
    country: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Export one user's day report, using the latest retrieval per slot time across all their locations."""
    day = day or defaults.get_run_date()
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    audience = _get_single_user_audience(tables, user_name, country)
    history = filter_day_slots(warehouse.forecasts(tables), day)
    report = _build_single_user_report(history, DAY_MEASURES, audience)
    return warehouse.export("named_user_today_detail", report)


def named_user_outlook(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date | None = None,
    user_name: str | None = None,
    country: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Export one user's outlook, using the latest retrieval per slot time across all their locations."""
    day = day or defaults.get_run_date()
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    audience = _get_single_user_audience(tables, user_name, country)
    history = filter_outlook_slots(warehouse.forecasts(tables), day)
    report = _build_single_user_report(history, OUTLOOK_MEASURES, audience)
    return warehouse.export("named_user_outlook", report)


def today_display_units(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the deduplicated day report, read it back, and convert it to Celsius and title case."""
    day = day or defaults.get_run_date()
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    history = filter_day_slots(warehouse.forecasts(tables), day)
    report = _build_current_report(history, DAY_MEASURES, Audience.of(tables))
    return reports.to_day_display_units(warehouse.export("today_current", report))


def outlook_display_units(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the deduplicated outlook, read it back, and convert it to display units."""
    day = day or defaults.get_run_date()
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    history = filter_outlook_slots(warehouse.forecasts(tables), day)
    report = _build_current_report(history, OUTLOOK_MEASURES, Audience.of(tables))
    return reports.to_outlook_display_units(warehouse.export("outlook_current", report))


def today_detail_any_zone(
    spark: SparkSession, data_dir: str, *, day: date | None = None
) -> DataFrame:
    """Build the day report in three-hour buckets, to cover time zones not aligned with the report hours."""
    day = day or defaults.get_run_date()
    tables = InputTables(spark, data_dir)
    return Audience.of(tables).fan_out(
        reports.bucket_day_forecasts(tables.history, day)
    )


def pivot_day_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot slots into one row per location and day, with columns for the eight report times."""
    return reports.pivot_day_slots(InputTables(spark, data_dir).history_by_slot)


def nest_outlook(
    spark: SparkSession, data_dir: str, *, day: date | None = None
) -> DataFrame:
    """Nest each subscriber's outlook in one row, with a headline for `day` plus the next four days."""
    day = day or defaults.get_run_date()
    tables = InputTables(spark, data_dir)
    return Audience.of(tables).fan_out(reports.nest_outlook(tables.history, day))


def slot_calendar_gaps(
    spark: SparkSession, data_dir: str, *, day: date | None = None
) -> DataFrame:
    """List the digest times that subscribed locations have no forecast for, to check before sending."""
    day = day or defaults.get_run_date()
    tables = InputTables(spark, data_dir)
    return reports.find_calendar_gaps(tables.history, Audience.of(tables), day)


def extended_outlook(
    spark: SparkSession, data_dir: str, *, day: date | None = None, days: int = 8
) -> DataFrame:
    """Extend each known location's outlook, falling back to the daily feed where three-hour data is missing."""
    day = day or defaults.get_run_date()
    tables = InputTables(spark, data_dir)
    daily_forecasts = payloads.flatten_daily(
        intake.judge(tables.responses("daily"), "daily")
    )
    outlook = reports.extended_outlook(tables.history, daily_forecasts, day, days)
    return outlook.join(tables.locations.select("location_id"), "location_id")


def user_day_overview(
    spark: SparkSession, data_dir: str, *, day: date | None = None
) -> DataFrame:
    """Summarize `day` across each user's locations, including the warmest and the most likely to get rain."""
    day = day or defaults.get_run_date()
    tables = InputTables(spark, data_dir)
    return reports.user_day_overview(tables.history, Audience.of(tables), day)


def forecast_change_notices(
    spark: SparkSession, data_dir: str, *, day: date | None = None
) -> DataFrame:
    """List each subscriber's outlook days that changed significantly since the previous day's digest."""
    day = day or defaults.get_run_date()
    tables = InputTables(spark, data_dir)
    return Audience.of(tables).fan_out(
        reports.find_outlook_changes(tables.history, day)
    )


def ordered_result_export(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Export the report columns of the full history, numbered by slot time, then retrieval time descending.

    Reading the files in filename order yields rows sorted by `position`.
    """
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    results = project_results(warehouse.forecasts(tables), DAY_MEASURES)
    numbered = ordering.with_position(
        results, ["dates", desc("retrieval_time"), "location_id", *DAY_MEASURES]
    )
    warehouse.export("ordered_history", numbered)
    return numbered


def publish_current_json(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Export each location's current forecast from `day` onward as one JSON line in the feed's schema."""
    day = day or defaults.get_run_date()
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    documents = checkpoint(
        reports.build_forecast_documents(
            warehouse.forecasts(tables), tables.locations, day
        )
    )
    output_path = warehouse.export_path("current_json")
    documents.select("document").write.mode("overwrite").text(output_path)
    return documents


def _build_subscriber_report(
    history: DataFrame,
    measures: Sequence[str],
    audience: Audience,
    user_name: str | None,
    country: str | None,
) -> DataFrame:
    if user_name is not None or country is not None:
        audience = audience.matching(user_name, country)
        history = history.join(
            broadcast_if_small(audience.followed_locations()),
            "location_id",
            "left_semi",
        )
    return reports.build_subscriber_reports(
        revisions.latest_forecasts(history), measures, audience
    )


def _get_single_user_audience(
    tables: InputTables, user_name: str | None, country: str | None
) -> Audience:
    return Audience.of(tables).matching(
        defaults.get_required_option(user_name, defaults.USER_ENV_VAR),
        defaults.get_required_option(country, defaults.COUNTRY_ENV_VAR),
    )


def _build_single_user_report(
    history: DataFrame, measures: Sequence[str], audience: Audience
) -> DataFrame:
    latest_forecasts = reports.get_latest_across_locations(
        history, audience.followed_locations()
    )
    return reports.order_results(project_results(latest_forecasts, measures))


def _build_current_report(
    history: DataFrame, measures: Sequence[str], audience: Audience
) -> DataFrame:
    return audience.fan_out(
        project_results(revisions.current_forecasts(history, measures), measures)
    )
