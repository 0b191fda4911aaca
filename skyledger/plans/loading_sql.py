"""DuckDB reference queries for the loading jobs."""

from skyledger.plans.reporting_sql import subscriber_outlook_sql, subscriber_today_sql
from skyledger.plans.shared_sql import (
    DAILY_COLUMNS_SQL,
    DAILY_ROWS_CTE,
    MEASURES_DESC_SQL,
    HISTORY_COLUMNS_SQL,
    SLOT_ROWS_CTE,
    SUBSCRIBER_COUNTS_CTE,
    json_field_sql,
)
from skyledger.schemas import DOUBLE, HISTORY_SCHEMA, INT, LONG, STRING, TIME

VALIDATE_SLOT_PAYLOADS = f"""
WITH {SLOT_ROWS_CTE}
SELECT DISTINCT response_id, location_id, verdict, len(items)::INT AS slot_count FROM slot_verdicts"""

VALIDATE_DAILY_PAYLOADS = f"""
WITH {DAILY_ROWS_CTE}
SELECT DISTINCT response_id, location_id, verdict,
    CASE WHEN doc = body THEN 1 WHEN doc != body THEN 2 END AS encodings, len(items)::INT AS day_count
FROM daily_verdicts"""

SLOT_JSON_TO_CLEAN_CSV = (
    f"WITH {SLOT_ROWS_CTE} SELECT {HISTORY_COLUMNS_SQL} FROM slot_rows"
)

DAILY_JSON_TO_CLEAN_CSV = (
    f"WITH {DAILY_ROWS_CTE} SELECT {DAILY_COLUMNS_SQL} FROM daily_rows"
)

INGEST_SLOT_FEED = f"""
WITH {SLOT_ROWS_CTE}
SELECT {HISTORY_COLUMNS_SQL}
FROM slot_rows ANTI JOIN forecast_history USING (location_id, dates, retrieval_time)
QUALIFY row_number() OVER (
    PARTITION BY location_id, dates, retrieval_time ORDER BY {MEASURES_DESC_SQL}) = 1"""

_CSV_FIELD = '("(?:[^"]|"")*"|[^",][^,]*|),'
_CSV_TYPES = {
    LONG: ("BIGINT", r"[+-]?\d+"),
    INT: ("INT", r"[+-]?\d+"),
    DOUBLE: ("DOUBLE", r"[+-]?[\d.]+([eE][+-]?\d\d?)?"),
    STRING: ("VARCHAR", ".*"),
    TIME: ("TIMESTAMP", r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d"),
}


def _parse_csv_value_sql(number: int, name: str) -> str:
    sql_type, pattern = _CSV_TYPES[HISTORY_SCHEMA[name].dataType]
    text = f"texts[{number}]"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS {sql_type}) END AS {name}"


LOAD_CLEAN_CSV = f"""
WITH split AS (
    SELECT file_id, regexp_full_match(line_text || ',', '(?:{_CSV_FIELD}){{20}}') AS well_formed,
        [nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
         FOR f IN regexp_extract_all(line_text || ',', '{_CSV_FIELD}', 1)] AS texts
    FROM clean_csv_lines WHERE line_no != 1),
records AS (
    SELECT *, {", ".join(_parse_csv_value_sql(number, name) for number, name in enumerate(HISTORY_SCHEMA.names, 1))}
    FROM split),
rejected AS (
    SELECT file_id FROM records
    WHERE NOT well_formed OR location_id IS NULL OR dates IS NULL OR retrieval_time IS NULL
        OR list_count(texts) != {" + ".join(f"({name} IS NOT NULL)::INT" for name in HISTORY_SCHEMA.names)})
SELECT * FROM forecast_history
UNION ALL
SELECT {HISTORY_COLUMNS_SQL} FROM records ANTI JOIN rejected USING (file_id)"""

EXPLODE_SLOT_CONDITIONS = f"""
WITH {SLOT_ROWS_CTE},
conditions AS (
    SELECT *, unnest(weather) AS element, generate_subscripts(weather, 1)::INT - 1 AS condition_no
    FROM (SELECT *, json_extract(item, '$.weather[*]') AS weather FROM slot_rows))
SELECT DISTINCT response_id, item_no AS slot_no, condition_no, location_id, dates,
    {json_field_sql("element", "id", "INT")} AS condition_id,
    {json_field_sql("element", "main", "VARCHAR")} AS weather_main,
    {json_field_sql("element", "description", "VARCHAR")} AS weather_description,
    {json_field_sql("element", "icon", "VARCHAR")} AS icon
FROM conditions"""

PAYLOAD_CITY_CATALOG = f"""
WITH {SLOT_ROWS_CTE}, {DAILY_ROWS_CTE},
mentions AS (
    SELECT 'slot' AS feed, response_id, location_id, retrieval_time, city_id, zone, doc FROM slot_documents
    UNION
    SELECT 'daily', response_id, location_id, retrieval_time, city_id, zone, doc FROM daily_documents)
SELECT city_id,
    {json_field_sql("doc", "city.name", "VARCHAR")} AS city_name,
    {json_field_sql("doc", "city.country", "VARCHAR")} AS country_code,
    {json_field_sql("doc", "city.coord.lat", "DOUBLE")} AS lat,
    {json_field_sql("doc", "city.coord.lon", "DOUBLE")} AS lon,
    {json_field_sql("doc", "city.population", "BIGINT")} AS population,
    zone AS utc_offset,
    retrieval_time AS last_seen,
    count(*) OVER (PARTITION BY city_id) AS responses,
    count(*) FILTER (location_id != city_id) OVER (PARTITION BY city_id) AS redirected,
    city_id IN (SELECT location_id FROM locations) AS listed
FROM mentions WHERE city_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY city_id ORDER BY retrieval_time DESC, feed DESC, response_id DESC) = 1"""

DATABASE_LOAD_AND_EXTRACT = f"""
WITH {SUBSCRIBER_COUNTS_CTE}
SELECT {HISTORY_COLUMNS_SQL}, country, coalesce(subscribers, 0) AS subscribers
FROM forecast_history LEFT JOIN locations USING (location_id) LEFT JOIN subscribed USING (location_id)"""

DATABASE_APPEND_AND_REPORT = f"""
WITH loaded AS MATERIALIZED ({LOAD_CLEAN_CSV}),
reports AS (
    SELECT 'outlook' AS report, * FROM ({subscriber_outlook_sql("loaded")})
    UNION ALL BY NAME
    SELECT 'today' AS report, * FROM ({subscriber_today_sql("loaded")}))
SELECT reports.*, stored_rows
FROM reports JOIN (SELECT location_id, count(*) AS stored_rows FROM loaded GROUP BY ALL) USING (location_id)"""
