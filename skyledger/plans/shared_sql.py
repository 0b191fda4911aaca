"""Shared SQL fragments for the DuckDB reference queries in the `*_sql` modules.

The reference queries define each job's expected output with default options, favouring readability
over scalability. The tests compare job output against them. Each `*_CTE` constant holds one or more
common table expressions over the input tables.
"""

from skyledger.schemas import MEASURES

MEASURE_COLUMNS_SQL = ", ".join(MEASURES)
HISTORY_COLUMNS_SQL = f"location_id, dates, {MEASURE_COLUMNS_SQL}, retrieval_time"
MEASURES_DESC_SQL = ", ".join(f"{name} DESC NULLS LAST" for name in MEASURES)

IS_SUCCESS_STATUS = "coalesce(status BETWEEN 200 AND 299, false)"
HAS_COORDINATES = "coalesce(abs(lat) <= 90 AND abs(lon) <= 180, false)"
AT_REPORT_HOUR = "(dates = date_trunc('hour', dates) AND hour(dates) % 3 = 1)"
IN_DAY_REPORT = f"(dates::DATE = DATE '2024-01-20' AND {AT_REPORT_HOUR})"
AT_OUTLOOK_HOUR = "dates::TIME = TIME '07:00:00'"
IN_OUTLOOK = f"(dates::DATE BETWEEN DATE '2024-01-20' AND DATE '2024-01-24' AND {AT_OUTLOOK_HOUR})"

SUBSCRIPTION_PAIRS_CTE = """pairs AS (
    SELECT DISTINCT user_id, location_id
    FROM user_location JOIN user_detail USING (user_id) JOIN locations USING (location_id)
    WHERE is_activated = 1)"""

SUBSCRIBER_COUNTS_CTE = f"""{SUBSCRIPTION_PAIRS_CTE},
subscribed AS (SELECT location_id, count(*) AS subscribers FROM pairs GROUP BY ALL)"""

REVISIONS_CTE = f"""revisions AS (
    SELECT *, floor(date_diff('second', retrieval_time, dates) / 86400)::INT AS lead_day
    FROM forecast_history
    QUALIFY row_number() OVER (
        PARTITION BY location_id, dates, retrieval_time ORDER BY {MEASURES_DESC_SQL}) = 1)"""

EARLY_REVISIONS_CTE = f"""{REVISIONS_CTE},
early AS (
    SELECT *, first(temperature) OVER newest AS final_temperature, first(rain_3h) OVER newest AS final_rain,
        dates < TIMESTAMP '2024-01-18' AS trains
    FROM revisions WHERE dates < TIMESTAMP '2024-01-20'
    WINDOW newest AS (PARTITION BY location_id, dates ORDER BY retrieval_time DESC)
    QUALIFY row_number() OVER newest > 1)"""


def current_forecasts_sql(table: str) -> str:
    """Build a query that selects the latest revision of each slot in `table`."""
    return f"""SELECT * FROM {table} QUALIFY row_number() OVER (
        PARTITION BY location_id, dates ORDER BY retrieval_time DESC, {MEASURES_DESC_SQL}) = 1"""


CURRENT_FORECASTS_CTE = f"current AS ({current_forecasts_sql('forecast_history')})"


def to_celsius_sql(kelvin: str) -> str:
    """Return SQL that converts kelvin to whole degrees Celsius, rounding half to even."""
    return f"round_even({kelvin} - 273.15::DOUBLE, 0)::INT"


def to_decimal_sql(value: str) -> str:
    """Return SQL that casts a double with two decimal places to an exact decimal."""
    return f"({value})::DECIMAL(18, 2)"


def haversine_distance_sql(left: str, right: str) -> str:
    """Return SQL for the haversine distance in metres between two rows with `lat` and `lon` columns."""
    return f"""round(2 * 6371000 * asin(least(1, sqrt(
        sin(radians({left}.lat - {right}.lat) / 2) ** 2
        + cos(radians({left}.lat)) * cos(radians({right}.lat))
        * sin(radians({left}.lon - {right}.lon) / 2) ** 2))))"""


_JSON_TYPES = {
    "INT": "'BIGINT', 'UBIGINT'",
    "BIGINT": "'BIGINT', 'UBIGINT'",
    "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    "VARCHAR": "'VARCHAR'",
}


def json_field_sql(document: str, path: str, sql_type: str) -> str:
    """Return SQL that extracts the value at a JSON path as `sql_type`, or null on a type mismatch."""
    value = f"TRY_CAST(json_extract_string({document}, '$.{path}') AS {sql_type})"
    return f"CASE WHEN json_type({document}, '$.{path}') IN ({_JSON_TYPES[sql_type]}) THEN {value} END"


def _parse_documents_sql(feed: str, body_expr: str) -> str:
    return f"""{feed}_texts AS (
    SELECT *, row_number() OVER () AS delivery, CASE WHEN {IS_SUCCESS_STATUS} AND json_valid(body) THEN {body_expr} END AS text
    FROM {feed}_responses),
{feed}_objects AS MATERIALIZED (
    SELECT * EXCLUDE (text),
        CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS doc
    FROM {feed}_texts),
{feed}_documents AS MATERIALIZED (
    SELECT *, {json_field_sql("doc", "city.id", "BIGINT")} AS city_id, {json_field_sql("doc", "city.timezone", "INT")} AS zone,
        CASE WHEN json_type(doc, '$.list') = 'ARRAY' THEN json_extract(doc, '$.list[*]') END AS items
    FROM {feed}_objects),
{feed}_items AS MATERIALIZED (
    SELECT delivery, response_id, retrieval_time, city_id, zone,
        unnest(items) AS item, generate_subscripts(items, 1)::INT - 1 AS item_no
    FROM {feed}_documents)"""


def _validate_responses_sql(
    feed: str, min_items: int, too_few_items_reason: str, required_columns: str
) -> str:
    return f"""{feed}_checks AS (
    SELECT delivery,
        bool_or(json_extract(item, '$.weather')::VARCHAR = '[]') AS has_empty_weather,
        bool_and({" AND ".join(f"{name} IS NOT NULL" for name in required_columns.split(", "))}) AS is_complete
    FROM {feed}_fields GROUP BY ALL),
{feed}_verdicts AS (
    SELECT *, CASE
        WHEN NOT {IS_SUCCESS_STATUS} THEN 'http_error'
        WHEN doc IS NULL THEN 'bad_json'
        WHEN items IS NULL OR len(items) < {min_items} THEN '{too_few_items_reason}'
        WHEN has_empty_weather THEN 'empty_weather'
        WHEN NOT is_complete THEN 'bad_field'
        ELSE 'ok' END AS verdict
    FROM {feed}_documents LEFT JOIN {feed}_checks USING (delivery)),
{feed}_rows AS (
    SELECT * FROM {feed}_fields
    WHERE delivery IN (SELECT delivery FROM {feed}_verdicts WHERE verdict = 'ok'))"""


_LOCAL_TIMESTAMP_SQL = f"make_timestamp(({json_field_sql('item', 'dt', 'BIGINT')} + zone) * 1000000) AS dates"

SLOT_ROWS_CTE = f"""{_parse_documents_sql("slot", "body")},
slot_fields AS MATERIALIZED (
    SELECT delivery, response_id, item_no, item, city_id AS location_id, {_LOCAL_TIMESTAMP_SQL},
        {json_field_sql("item", "main.temp", "DOUBLE")} AS temperature,
        {json_field_sql("item", "main.feels_like", "DOUBLE")} AS feels_like,
        {json_field_sql("item", "main.temp_min", "DOUBLE")} AS temp_min,
        {json_field_sql("item", "main.temp_max", "DOUBLE")} AS temp_max,
        {json_field_sql("item", "main.pressure", "INT")} AS pressure,
        {json_field_sql("item", "main.sea_level", "INT")} AS sea_level,
        {json_field_sql("item", "main.grnd_level", "INT")} AS grnd_level,
        {json_field_sql("item", "main.humidity", "INT")} AS humidity,
        {json_field_sql("item", "weather[0].main", "VARCHAR")} AS weather_main,
        {json_field_sql("item", "weather[0].description", "VARCHAR")} AS weather_description,
        {json_field_sql("item", "clouds.all", "INT")} AS cloudiness,
        {json_field_sql("item", "wind.speed", "DOUBLE")} AS wind_speed,
        {json_field_sql("item", "wind.deg", "INT")} AS wind_direction,
        {json_field_sql("item", "wind.gust", "DOUBLE")} AS gust_speed,
        {json_field_sql("item", "visibility", "INT")} AS visibility,
        {json_field_sql("item", "pop", "DOUBLE")} AS pop,
        coalesce({json_field_sql("item", "rain.3h", "DOUBLE")}, 0) AS rain_3h,
        retrieval_time
    FROM slot_items WHERE item_no < 40),
{_validate_responses_sql("slot", 40, "too_few_slots", HISTORY_COLUMNS_SQL)}"""

DAILY_COLUMNS_SQL = (
    "location_id, dates, temperature_day, temperature_night, humidity, wind, weather_description, pop, "
    "retrieval_time"
)

_UNWRAPPED_BODY_SQL = "CASE WHEN json_type(body) = 'VARCHAR' THEN json_extract_string(body, '$') ELSE body END"

DAILY_ROWS_CTE = f"""{_parse_documents_sql("daily", _UNWRAPPED_BODY_SQL)},
daily_fields AS MATERIALIZED (
    SELECT delivery, response_id, item_no, item, city_id AS location_id, {_LOCAL_TIMESTAMP_SQL},
        {json_field_sql("item", "temp.day", "DOUBLE")} AS temperature_day,
        {json_field_sql("item", "temp.night", "DOUBLE")} AS temperature_night,
        {json_field_sql("item", "humidity", "INT")} AS humidity,
        {json_field_sql("item", "speed", "DOUBLE")} AS wind,
        {json_field_sql("item", "weather[0].description", "VARCHAR")} AS weather_description,
        {json_field_sql("item", "pop", "DOUBLE")} AS pop,
        retrieval_time
    FROM daily_items),
{_validate_responses_sql("daily", 1, "no_days", DAILY_COLUMNS_SQL)}"""

CURRENT_DAILY_FORECASTS_CTE = f"""{DAILY_ROWS_CTE},
current_days AS (
    SELECT *, dates::DATE AS forecast_date FROM daily_rows
    QUALIFY row_number() OVER (
        PARTITION BY location_id, dates::DATE
        ORDER BY retrieval_time DESC, response_id DESC, item_no DESC) = 1)"""

ALL_RESPONSES_CTE = """responses AS (
    SELECT 'slot' AS feed, * FROM slot_responses UNION ALL SELECT 'daily', * FROM daily_responses)"""
