"""Daily digest rendering: one HTML page per location and report date, plus the message envelopes.

Cells are looked up by time rather than position, so a missing forecast renders as n/a without
shifting the other cells.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    format_string,
    get,
    lit,
    map_from_entries,
    sha2,
    struct,
    transform,
    try_element_at,
    when,
)

from skyledger.functions.clock import date_of
from skyledger.functions.text import format_description, html_escape
from skyledger.functions.units import to_celsius, to_kilometres, to_percent
from skyledger.operators.revisions import current_forecasts, get_tiebreak_measures
from skyledger.operators.slot_times import (
    DAY_HOURS,
    OUTLOOK_DAYS,
    OUTLOOK_HOUR,
    filter_within_days,
)
from skyledger.schemas import MEASURES, SUBSCRIPTION_KEY, SLOT_KEY

# Subject line for every message, and the placeholder rendered for missing values.
SUBJECT = "Weather forecast for today"
MISSING_PLACEHOLDER = "n/a"

_MEASURES = (
    "temperature",
    "temp_min",
    "temp_max",
    "humidity",
    "weather_description",
    "cloudiness",
    "wind_speed",
    "visibility",
    "pop",
)
# Outlook times, in hours from the start of the report date.
_MORNING_HOUR_OFFSETS = tuple(
    24 * day_offset + OUTLOOK_HOUR for day_offset in range(OUTLOOK_DAYS)
)

_PAGE_TEMPLATE = """<!DOCTYPE html>
<html lang="en">
<head><meta charset="utf-8"><title>Weather digest</title>
<style>body{font-family:sans-serif}th,td{padding:.2em .8em;text-align:left}dt{font-weight:bold}</style>
</head>
<body>
<h1>Forecast for %s</h1>
<p>Low / high: %s</p>
<p>%s</p>
<dl>
<dt>Chance of rain</dt><dd>%s</dd>
<dt>Humidity</dt><dd>%s</dd>
<dt>Wind</dt><dd>%s</dd>
<dt>Cloudiness</dt><dd>%s</dd>
<dt>Visibility</dt><dd>%s</dd>
</dl>
<h2>Through the day</h2>
<table>
<tr><th>Time</th><th>Temperature</th><th>Sky</th><th>Humidity</th></tr>
%s
</table>
<h2>Coming days</h2>
<table>
<tr><th>Date</th><th>Low / high</th><th>Morning sky</th><th>Humidity</th><th>Cloudiness</th></tr>
%s
</table>
</body>
</html>"""
_TIME_ROW_TEMPLATE = "<tr><th>%02d:00</th><td>%s</td><td>%s</td><td>%s</td></tr>"
_DATE_ROW_TEMPLATE = "<tr><th>%s</th><td>%s</td><td>%s</td><td>%s</td><td>%s</td></tr>"


def select_current_digest_rows(history: DataFrame, day: date) -> DataFrame:
    """Select the history rows used by the digest for `day`, adding that day as `report_date`."""
    return filter_within_days(history, day, OUTLOOK_DAYS).withColumn(
        "report_date", lit(day)
    )


def select_point_in_time_digest_rows(
    history: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Return each history row once per `report_date` whose digest covers it, if retrieved by that date."""
    report_date = col("report_date")
    return (
        filter_within_days(
            history, min(days), (max(days) - min(days)).days + OUTLOOK_DAYS
        )
        .withColumn("days_ahead", explode(lit(list(range(OUTLOOK_DAYS)))))
        .withColumn("report_date", date_sub(date_of("dates"), "days_ahead"))
        .filter(
            report_date.isin(list(days)) & (date_of("retrieval_time") <= report_date)
        )
    )


def mask_unused_measures(history: DataFrame, day: date) -> DataFrame:
    """Null out the measures that cannot affect the pages or reports for `day`, keeping every row.

    Slots outside the displayed hours only contribute to the daily low and high.
    """
    hour = F.hour("dates")
    is_shown = (hour == OUTLOOK_HOUR) | (
        hour.isin(*DAY_HOURS) & (date_of("dates") == day)
    )
    required = get_tiebreak_measures(("temp_min", "temp_max"))
    return history.withColumns(
        {name: when(is_shown, col(name)) for name in MEASURES if name not in required}
    )


def render_digests(digest_rows: DataFrame) -> DataFrame:
    """Return the HTML page and summary metrics for each location and `report_date` with a day report."""
    return (
        _aggregate_page_data(digest_rows)
        .filter("slots_shown > 0")
        .select(
            "location_id",
            "report_date",
            col("extremes")[0]["low"].alias("low_c"),
            col("extremes")[0]["high"].alias("high_c"),
            "morning_c",
            "headline",
            "slots_shown",
            "days_shown",
            "newest_of_day",
            "newest_shown",
            _render_page().alias("html"),
        )
    )


def build_envelopes(recipients: DataFrame, day: date) -> DataFrame:
    """Build the messages for `day` without their HTML bodies. `message_id` is deterministic across reruns."""
    message_key = concat_ws("/", *SUBSCRIPTION_KEY, lit(day.isoformat()))
    return recipients.select(
        sha2(message_key, 256).alias("message_id"),
        *SUBSCRIPTION_KEY,
        lit(day).alias("report_date"),
        "recipient",
        lit(SUBJECT).alias("subject"),
    )


def _aggregate_page_data(digest_rows: DataFrame) -> DataFrame:
    """Aggregate to one row per page, with five days of `extremes` and twelve `cells` keyed by hour."""
    forecasts = (
        current_forecasts(digest_rows, _MEASURES, keys=(*SLOT_KEY, "report_date"))
        .withColumn("days_ahead", datediff(date_of("dates"), "report_date"))
        .selectExpr(
            "*",
            "IF(minute(dates) + second(dates) = 0, 24 * days_ahead + hour(dates), NULL) AS hour",
        )
    )
    hour = col("hour")
    in_day = hour.isin(*DAY_HOURS)
    in_outlook = hour.isin(*_MORNING_HOUR_OFFSETS)
    is_headline = hour == OUTLOOK_HOUR
    extremes = [
        struct(
            to_celsius(
                expr(f"min(temp_min) FILTER (WHERE days_ahead = {day_offset})")
            ).alias("low"),
            to_celsius(
                expr(f"max(temp_max) FILTER (WHERE days_ahead = {day_offset})")
            ).alias("high"),
        )
        for day_offset in range(OUTLOOK_DAYS)
    ]
    cells = collect_list(when(in_day | in_outlook, struct(hour, _format_cell())))
    return forecasts.groupBy("location_id", "report_date").agg(
        array(extremes).alias("extremes"),
        map_from_entries(cells).alias("cells"),
        to_celsius(F.max(when(is_headline, col("temperature")))).alias("morning_c"),
        F.max(when(is_headline, col("weather_description"))).alias("headline"),
        count_if(in_day).cast("int").alias("slots_shown"),
        count_if(in_outlook).cast("int").alias("days_shown"),
        expr("max(retrieval_time) FILTER (WHERE days_ahead = 0)").alias(
            "newest_of_day"
        ),
        F.max(when(in_day, col("retrieval_time"))).alias("newest_shown"),
    )


def _with_unit(value: Column | str, unit: str) -> Column:
    return concat(value, lit(unit))


def _format_cell() -> Column:
    """Format a forecast's measures as a struct of HTML-safe display strings."""
    return struct(
        _with_unit(to_celsius(col("temperature")), "°C").alias("temperature"),
        html_escape(format_description(col("weather_description"))).alias(
            "description"
        ),
        _with_unit(to_percent(col("pop")), "%").alias("pop"),
        _with_unit("humidity", "%").alias("humidity"),
        _with_unit("wind_speed", " m/s").alias("wind"),
        _with_unit("cloudiness", "%").alias("cloudiness"),
        _with_unit(to_kilometres(col("visibility")), " km").alias("visibility"),
    )


def _render_page() -> Column:
    placeholder = lit(MISSING_PLACEHOLDER)

    def get_cell_values(hour: Column, *names: str) -> list[Column]:
        cell = try_element_at("cells", hour)
        return [coalesce(cell[name], placeholder) for name in names]

    def format_date_and_range(days_ahead: Column) -> list[Column]:
        extremes = get("extremes", days_ahead)
        bounds = (
            coalesce(_with_unit(extremes[bound], "°C"), placeholder)
            for bound in ("low", "high")
        )
        return [
            date_add("report_date", days_ahead).cast("string"),
            concat_ws(" / ", *bounds),
        ]

    def render_time_row(hour: Column) -> Column:
        return format_string(
            _TIME_ROW_TEMPLATE,
            hour,
            *get_cell_values(hour, "temperature", "description", "humidity"),
        )

    def render_date_row(days_ahead: Column) -> Column:
        morning_values = get_cell_values(
            days_ahead * 24 + OUTLOOK_HOUR, "description", "humidity", "cloudiness"
        )
        return format_string(
            _DATE_ROW_TEMPLATE, *format_date_and_range(days_ahead), *morning_values
        )

    def render_rows(
        values: Iterable[int], render_row: Callable[[Column], Column]
    ) -> Column:
        return array_join(transform(lit(list(values)), render_row), "\n")

    return format_string(
        _PAGE_TEMPLATE,
        *format_date_and_range(lit(0)),
        *get_cell_values(
            lit(OUTLOOK_HOUR),
            "description",
            "pop",
            "humidity",
            "wind",
            "cloudiness",
            "visibility",
        ),
        render_rows(DAY_HOURS, render_time_row),
        render_rows(range(1, OUTLOOK_DAYS), render_date_row),
    )
