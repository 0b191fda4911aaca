"""DuckDB reference queries for the reporting jobs."""

from skyledger.plans.shared_sql import (
    AT_REPORT_HOUR,
    AT_OUTLOOK_HOUR,
    CURRENT_FORECASTS_CTE,
    CURRENT_DAILY_FORECASTS_CTE,
    MEASURES_DESC_SQL,
    IN_DAY_REPORT,
    IN_OUTLOOK,
    SUBSCRIPTION_PAIRS_CTE,
    SUBSCRIBER_COUNTS_CTE,
    to_celsius_sql,
    to_decimal_sql,
    current_forecasts_sql,
)

_DAY_COLUMNS = "temperature, weather_description, humidity, dates, retrieval_time"
_OUTLOOK_COLUMNS = """temperature, feels_like, pop, humidity, wind_speed, weather_description,
    cloudiness, visibility, dates, retrieval_time"""
_TITLE = r"""nullif(array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN
    regexp_extract_all(weather_description, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+')], ''), '')"""


def _subscriber_report_sql(history_table: str, time_filter: str, columns: str) -> str:
    return f"""
WITH {SUBSCRIPTION_PAIRS_CTE},
newest AS (
    SELECT * FROM {history_table} WHERE {time_filter}
    QUALIFY rank() OVER (PARTITION BY location_id, dates ORDER BY retrieval_time DESC) = 1)
SELECT user_id, location_id, {columns} FROM pairs JOIN newest USING (location_id)"""


def subscriber_today_sql(history_table: str) -> str:
    """Build the day report query over `history_table` for each active (user, location) pair."""
    return _subscriber_report_sql(history_table, IN_DAY_REPORT, _DAY_COLUMNS)


def subscriber_outlook_sql(history_table: str) -> str:
    """Build the outlook query over `history_table` for each active (user, location) pair."""
    return _subscriber_report_sql(history_table, IN_OUTLOOK, _OUTLOOK_COLUMNS)


def _single_user_report_sql(time_filter: str, columns: str) -> str:
    return f"""
WITH {SUBSCRIPTION_PAIRS_CTE},
flagged AS (
    SELECT *, location_id IN (
        SELECT location_id FROM pairs JOIN user_detail USING (user_id) JOIN locations USING (location_id)
        WHERE user_name = 'Orlivane' AND country = 'Varn Oshel') AS chosen
    FROM forecast_history WHERE {time_filter})
SELECT location_id, {columns} FROM flagged
QUALIFY retrieval_time = max(retrieval_time) FILTER (chosen) OVER (PARTITION BY dates)"""


def _pivot_columns_sql(condition: str, suffix: str, *measures: str) -> str:
    return ", ".join(
        f"any_value({name}) FILTER ({condition}) AS {name.removeprefix('weather_')}{suffix}"
        for name in measures
    )


ACTIVE_SUBSCRIPTIONS = """
SELECT user_id, location_id, user_name, email, country,
    count(*) FILTER (is_activated = 1) AS active_rows,
    bool_or(is_activated IS DISTINCT FROM 1) AS contradicted
FROM user_location JOIN user_detail USING (user_id) JOIN locations USING (location_id)
GROUP BY ALL HAVING active_rows > 0"""

TODAY_DETAIL = subscriber_today_sql("forecast_history")

FIVE_DAY_OUTLOOK = subscriber_outlook_sql("forecast_history")

NAMED_USER_TODAY_DETAIL = _single_user_report_sql(IN_DAY_REPORT, _DAY_COLUMNS)

NAMED_USER_OUTLOOK = _single_user_report_sql(IN_OUTLOOK, _OUTLOOK_COLUMNS)

TODAY_DISPLAY_UNITS = f"""
WITH {SUBSCRIPTION_PAIRS_CTE}, {CURRENT_FORECASTS_CTE}
SELECT user_id, location_id, dates, {to_celsius_sql("temperature")} AS temperature_c, {_TITLE} AS description,
    humidity
FROM pairs JOIN current USING (location_id) WHERE {IN_DAY_REPORT}"""

OUTLOOK_DISPLAY_UNITS = f"""
WITH {SUBSCRIPTION_PAIRS_CTE}, {CURRENT_FORECASTS_CTE}
SELECT user_id, location_id, strftime(dates, '%Y-%m-%d') AS date_label,
    {to_celsius_sql("temperature")} AS temperature_c, {to_celsius_sql("feels_like")} AS feels_like_c,
    round_even(pop * 100, 0)::INT AS pop_percent, humidity, wind_speed, {_TITLE} AS description,
    cloudiness, round_even(visibility / 1000, 0)::INT AS visibility_km
FROM pairs JOIN current USING (location_id) WHERE {IN_OUTLOOK}"""

TODAY_DETAIL_ANY_ZONE = f"""
WITH {SUBSCRIPTION_PAIRS_CTE},
chosen AS (
    SELECT *, (hour(dates) // 3)::INT AS bucket FROM forecast_history WHERE dates::DATE = DATE '2024-01-20'
    QUALIFY row_number() OVER (
        PARTITION BY location_id, bucket ORDER BY retrieval_time DESC, dates, {MEASURES_DESC_SQL}) = 1)
SELECT user_id, location_id, bucket, {_DAY_COLUMNS} FROM pairs JOIN chosen USING (location_id)"""

_TIME_CELLS = ", ".join(
    _pivot_columns_sql(
        f"hour(dates) = {hour}",
        f"_{hour:02d}",
        "temperature",
        "weather_description",
        "humidity",
    )
    for hour in range(1, 24, 3)
)

PIVOT_DAY_SLOTS = f"""
WITH {CURRENT_FORECASTS_CTE}
SELECT location_id, dates::DATE AS forecast_date, {_TIME_CELLS}
FROM current WHERE {AT_REPORT_HOUR} GROUP BY ALL"""

_HEADLINE_CELLS = _pivot_columns_sql(
    "day(dates) = 20",
    "",
    "weather_description",
    "pop",
    "humidity",
    "wind_speed",
    "cloudiness",
    "visibility",
)
_DAY_CELLS = ", ".join(
    _pivot_columns_sql(
        f"day(dates) = 20 + {day_offset}",
        f"_{day_offset}",
        "weather_description",
        "humidity",
        "cloudiness",
    )
    for day_offset in range(1, 5)
)

NEST_OUTLOOK = f"""
WITH {SUBSCRIPTION_PAIRS_CTE}, {CURRENT_FORECASTS_CTE}
SELECT user_id, location_id, {_HEADLINE_CELLS}, {_DAY_CELLS}
FROM pairs JOIN current USING (location_id) WHERE {IN_OUTLOOK} GROUP BY ALL"""

SLOT_CALENDAR_GAPS = f"""
WITH {SUBSCRIBER_COUNTS_CTE},
hours AS (
    SELECT *, unnest(range(TIMESTAMP '2024-01-20', TIMESTAMP '2024-01-25', INTERVAL 1 HOUR)) AS dates
    FROM subscribed)
SELECT location_id, dates, {IN_DAY_REPORT} AS in_today, {IN_OUTLOOK} AS in_outlook, subscribers
FROM hours ANTI JOIN forecast_history USING (location_id, dates) WHERE in_today OR in_outlook"""

EXTENDED_OUTLOOK = f"""
WITH {CURRENT_FORECASTS_CTE}, {CURRENT_DAILY_FORECASTS_CTE},
mornings AS (SELECT *, dates::DATE AS forecast_date FROM current WHERE {AT_OUTLOOK_HOUR}),
combined AS (
    SELECT location_id, forecast_date, 'slot' AS source, temperature, humidity, wind_speed, pop,
        weather_description, retrieval_time
    FROM mornings
    UNION ALL
    SELECT location_id, forecast_date, 'daily', temperature_day, humidity, wind, pop,
        weather_description, retrieval_time
    FROM current_days ANTI JOIN mornings USING (location_id, forecast_date))
SELECT * FROM combined SEMI JOIN locations USING (location_id)
WHERE forecast_date BETWEEN DATE '2024-01-20' AND DATE '2024-01-27'"""

USER_DAY_OVERVIEW = f"""
WITH {SUBSCRIPTION_PAIRS_CTE}, {CURRENT_FORECASTS_CTE},
today AS (SELECT * FROM current WHERE dates::DATE = DATE '2024-01-20')
SELECT user_id, count(DISTINCT location_id) AS subscribed,
    count(DISTINCT location_id) FILTER (dates IS NOT NULL) AS covered,
    max(temp_max) AS high_k,
    first(location_id ORDER BY temp_max DESC, location_id) FILTER (temp_max IS NOT NULL)
        AS warmest_location_id,
    max(pop) FILTER (pop BETWEEN 0 AND 1) AS max_pop,
    first(location_id ORDER BY pop DESC, location_id) FILTER (pop BETWEEN 0 AND 1) AS wettest_location_id
FROM pairs LEFT JOIN today USING (location_id) GROUP BY ALL"""

FORECAST_CHANGE_NOTICES = f"""
WITH {SUBSCRIPTION_PAIRS_CTE}, {CURRENT_FORECASTS_CTE},
earlier AS (SELECT * FROM forecast_history WHERE retrieval_time < TIMESTAMP '2024-01-20'),
former AS ({current_forecasts_sql("earlier")})
SELECT user_id, location_id, dates, o.temperature AS old_temperature, n.temperature AS new_temperature,
    o.pop AS old_pop, n.pop AS new_pop,
    coalesce(abs({to_decimal_sql("n.temperature")} - {to_decimal_sql("o.temperature")}) >= 2, false) AS temperature_changed,
    coalesce(abs({to_decimal_sql("n.pop")} - {to_decimal_sql("o.pop")}) >= 0.3, false) AS rain_changed
FROM current n JOIN former o USING (location_id, dates) JOIN pairs USING (location_id)
WHERE {IN_OUTLOOK} AND (temperature_changed OR rain_changed)"""

ORDERED_RESULT_EXPORT = f"""
SELECT row_number() OVER (
        ORDER BY dates, retrieval_time DESC, location_id,
            temperature NULLS FIRST, weather_description NULLS FIRST, humidity NULLS FIRST) AS position,
    location_id, {_DAY_COLUMNS}
FROM forecast_history"""

# Expected rows in the published documents; the serialization format is left unspecified.
PUBLISHED_FORECASTS = f"""
WITH {CURRENT_FORECASTS_CTE}
SELECT current.* EXCLUDE (retrieval_time) REPLACE (nullif(rain_3h, 0) AS rain_3h), utc_offset
FROM current JOIN locations USING (location_id)
WHERE dates >= TIMESTAMP '2024-01-20' AND utc_offset IS NOT NULL"""
