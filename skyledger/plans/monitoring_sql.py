"""DuckDB reference queries for the monitoring jobs."""

from skyledger.plans.shared_sql import (
    ALL_RESPONSES_CTE,
    DAILY_COLUMNS_SQL,
    DAILY_ROWS_CTE,
    HISTORY_COLUMNS_SQL,
    IN_DAY_REPORT,
    IS_SUCCESS_STATUS,
    SUBSCRIPTION_PAIRS_CTE,
    SLOT_ROWS_CTE,
    SUBSCRIBER_COUNTS_CTE,
)

LOAD_AUDIT = """
WITH per_slot AS (
    SELECT location_id, retrieval_time, dates, count(*) AS copies, count(DISTINCT h) AS variants
    FROM forecast_history h GROUP BY ALL),
fetches AS (
    SELECT location_id, retrieval_time, sum(copies)::BIGINT AS row_count, count(*) AS slots,
        sum(copies - variants)::BIGINT AS repeated_rows, count(*) FILTER (variants > 1) AS conflicting_slots
    FROM per_slot GROUP BY ALL)
SELECT *, CASE WHEN slots = 40 THEN 'full' WHEN slots > 40 THEN 'long'
    WHEN EXISTS (
        SELECT 1 FROM fetches o
        WHERE o.location_id = f.location_id AND o.slots + f.slots = 40
            AND abs(date_diff('second', o.retrieval_time, f.retrieval_time)) = 1) THEN 'split'
    ELSE 'short' END AS shape
FROM fetches f"""

MEASURE_QUALITY_PROFILE = """
WITH ranges(measures, low, high) AS (VALUES
    (['temperature', 'feels_like', 'temp_min', 'temp_max'], 180, 340),
    (['pressure', 'sea_level', 'grnd_level'], 300, 1100),
    (['humidity', 'cloudiness'], 0, 100),
    (['wind_speed', 'gust_speed'], 0, 120),
    (['wind_direction'], 0, 360), (['visibility'], 0, 10000), (['pop'], 0, 1), (['rain_3h'], 0, 500)),
numbers AS (
    SELECT retrieval_time::DATE AS retrieval_date,
        COLUMNS(* EXCLUDE (location_id, dates, retrieval_time, weather_main, weather_description))::DOUBLE
    FROM forecast_history)
SELECT retrieval_date, measure, count(*) AS row_count, count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (value NOT BETWEEN low AND high) AS out_of_range,
    min(value) AS min_value, max(value) AS max_value
FROM numbers UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (retrieval_date))))
JOIN (SELECT unnest(measures) AS measure, low, high FROM ranges) USING (measure)
GROUP BY ALL"""

RECONCILE_LANDED_WITH_HISTORY = f"""
WITH {SLOT_ROWS_CTE},
landed AS (SELECT DISTINCT response_id, item_no, {HISTORY_COLUMNS_SQL} FROM slot_rows),
found AS (
    SELECT *, 'equal' AS state FROM landed SEMI JOIN forecast_history USING ({HISTORY_COLUMNS_SQL})
    UNION ALL
    SELECT *, 'missing' FROM landed ANTI JOIN forecast_history USING (location_id, dates, retrieval_time)
    UNION ALL
    SELECT *, 'landed' FROM landed)
SELECT response_id, location_id, retrieval_time,
    count(*) FILTER (state = 'equal')::INT AS equal_slots,
    (40 - count(*) FILTER (state != 'landed'))::INT AS different_slots,
    count(*) FILTER (state = 'missing')::INT AS missing_slots
FROM found GROUP BY ALL"""

ORPHAN_REFERENCES = """
WITH mentions AS (
    SELECT 'user_location' AS table_name, location_id FROM user_location
    UNION ALL SELECT 'forecast_history', location_id FROM forecast_history
    UNION ALL SELECT 'slot_responses', location_id FROM slot_responses
    UNION ALL SELECT 'daily_responses', location_id FROM daily_responses
    UNION ALL SELECT 'feed_probes', location_id FROM feed_probes)
SELECT table_name, 'location_id' AS column_name, location_id AS missing_id, count(*) AS row_count
FROM mentions ANTI JOIN locations USING (location_id) GROUP BY ALL
UNION ALL
SELECT 'user_location', 'user_id', user_id, count(*)
FROM user_location ANTI JOIN user_detail USING (user_id) GROUP BY ALL"""

LOCATION_FRESHNESS = f"""
WITH {SUBSCRIBER_COUNTS_CTE},
gaps AS (
    SELECT *, date_diff('second',
        lag(retrieval_time) OVER (PARTITION BY location_id ORDER BY retrieval_time), retrieval_time) AS gap
    FROM forecast_history),
fetched AS (
    SELECT location_id, count(DISTINCT retrieval_time) AS retrievals, max(retrieval_time) AS last_retrieval,
        max(dates) AS covered_until, nullif(max(gap), 0) AS longest_gap_seconds,
        list(DISTINCT retrieval_time::DATE) AS fetch_days,
        range(min(retrieval_time)::DATE, DATE '2024-01-21', INTERVAL 1 DAY) AS due_days
    FROM gaps GROUP BY ALL)
SELECT location_id, coalesce(subscribers, 0) AS subscribers, coalesce(retrievals, 0) AS retrievals,
    last_retrieval, covered_until, longest_gap_seconds,
    len([due FOR due IN due_days IF NOT list_contains(fetch_days, due::DATE)])::INT AS missed_days,
    CASE WHEN last_retrieval IS NULL THEN 'never'
         WHEN last_retrieval >= TIMESTAMP '2024-01-20' THEN 'fresh' ELSE 'stale' END AS state
FROM locations LEFT JOIN subscribed USING (location_id) LEFT JOIN fetched USING (location_id)"""

FEED_HEALTH_DAILY = f"""
WITH {ALL_RESPONSES_CTE},
delivered AS (
    SELECT *, date_diff('second', retrieval_time, landed_at) AS delay, count(*) AS deliveries
    FROM responses GROUP BY ALL)
SELECT feed, retrieval_time::DATE AS retrieval_date, country, count(*) AS calls,
    sum(deliveries - 1)::BIGINT AS redelivered, count(*) FILTER ({IS_SUCCESS_STATUS}) AS ok,
    count(*) FILTER (status = 429) AS throttled, count(*) FILTER (status IS NULL) AS timed_out,
    count(*) FILTER (status != 429 AND NOT {IS_SUCCESS_STATUS}) AS other_errors,
    count(*) FILTER (delay > 3600) AS late, median(delay) AS median_delay_seconds
FROM delivered LEFT JOIN locations USING (location_id) GROUP BY ALL"""

FEED_OUTAGES = f"""
WITH followed AS (
    SELECT *, min({{'at': probed_at, 'id': probe_id}}) FILTER ({IS_SUCCESS_STATUS}) OVER (
        PARTITION BY location_id, feed ORDER BY probed_at DESC, probe_id DESC) AS recovery
    FROM (SELECT DISTINCT * FROM feed_probes))
SELECT location_id, feed, first(probe_id ORDER BY probed_at, probe_id) AS first_probe_id,
    min(probed_at) AS started_at, max(probed_at) AS last_failed_at, count(*) AS failures,
    recovery['at'] AS recovered_at, date_diff('second', min(probed_at), recovery['at']) AS outage_seconds
FROM followed WHERE NOT {IS_SUCCESS_STATUS} GROUP BY location_id, feed, recovery"""


def _field_errors_sql(feed: str, columns: str) -> str:
    null_checks = ", ".join(
        f"CASE WHEN f.{name} IS NULL THEN '{name}' END" for name in columns.split(", ")
    )
    return f"""SELECT '{feed}' AS feed, f.response_id, f.retrieval_time, unnest([{null_checks}]) AS field
    FROM {feed}_fields f JOIN {feed}_verdicts USING (delivery) WHERE verdict = 'bad_field'"""


PAYLOAD_FIELD_FAULTS = f"""
WITH {SLOT_ROWS_CTE}, {DAILY_ROWS_CTE},
faults AS ({_field_errors_sql("slot", HISTORY_COLUMNS_SQL)} UNION {_field_errors_sql("daily", DAILY_COLUMNS_SQL)})
SELECT feed, field, count(*) AS responses, min(retrieval_time) AS first_seen, max(retrieval_time) AS last_seen
FROM faults WHERE field IS NOT NULL GROUP BY ALL"""

REFETCH_QUEUE = f"""
WITH {SLOT_ROWS_CTE}, {SUBSCRIBER_COUNTS_CTE}
SELECT location_id, subscribers, verdict, retrieval_time AS rejected_at,
    max(retrieval_time) FILTER (verdict = 'ok') OVER (PARTITION BY location_id) AS last_accepted_at
FROM slot_verdicts JOIN subscribed USING (location_id)
QUALIFY verdict != 'ok' AND row_number() OVER (
    PARTITION BY location_id ORDER BY retrieval_time DESC, verdict != 'ok', response_id DESC) = 1"""

UNREACHED_SUBSCRIPTIONS = f"""
WITH {SUBSCRIPTION_PAIRS_CTE},
explained AS (
    SELECT user_id, location_id, CASE
        WHEN coalesce(trim(email, ' '), '') = '' THEN 'no_address'
        WHEN location_id IN (SELECT location_id FROM forecast_history WHERE {IN_DAY_REPORT}) THEN NULL
        WHEN location_id IN (SELECT location_id FROM forecast_history WHERE dates::DATE = DATE '2024-01-20')
            THEN 'off_report_hours'
        ELSE 'no_forecast' END AS reason
    FROM pairs JOIN user_detail USING (user_id))
SELECT * FROM explained WHERE reason IS NOT NULL"""

SINGLE_USER_RULE_IMPACT = f"""
WITH {SUBSCRIPTION_PAIRS_CTE},
today AS (SELECT DISTINCT location_id, dates, retrieval_time FROM forecast_history WHERE {IN_DAY_REPORT}),
own AS (
    SELECT DISTINCT user_id, location_id, dates, true AS is_own FROM pairs JOIN today USING (location_id)),
newest AS (
    SELECT user_id, dates, max(retrieval_time) AS retrieval_time
    FROM pairs JOIN today USING (location_id) GROUP BY ALL),
shown AS (
    SELECT user_id, location_id, dates, true AS is_shown FROM newest JOIN today USING (dates, retrieval_time))
SELECT user_id, count(*) FILTER (is_own AND is_shown) AS kept_slots,
    count(*) FILTER (is_shown IS NULL) AS dropped_slots, count(*) FILTER (is_own IS NULL) AS leaked_slots
FROM own FULL JOIN shown USING (user_id, location_id, dates) GROUP BY ALL"""
