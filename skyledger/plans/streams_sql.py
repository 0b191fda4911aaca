"""DuckDB reference queries for the streaming jobs' output tables after all input is processed."""

from skyledger.plans.shared_sql import (
    CURRENT_FORECASTS_CTE,
    CURRENT_DAILY_FORECASTS_CTE,
    HISTORY_COLUMNS_SQL,
    IS_SUCCESS_STATUS,
    SLOT_ROWS_CTE,
    to_decimal_sql,
)

_DISTINCT_PROBES_CTE = "once AS (SELECT DISTINCT * FROM feed_probes)"

INGESTED_HISTORY = f"""
WITH {SLOT_ROWS_CTE} SELECT DISTINCT response_id, item_no AS slot_no, {HISTORY_COLUMNS_SQL} FROM slot_rows"""

CURRENT_SLOTS = f"WITH {CURRENT_FORECASTS_CTE} SELECT * FROM current"

CURRENT_DAILY_FORECASTS = f"""
WITH {CURRENT_DAILY_FORECASTS_CTE}
SELECT location_id, forecast_date, dates, temperature_day, temperature_night, humidity, wind,
    weather_description, pop, retrieval_time
FROM current_days"""

DAY_EXTREMES = f"""
WITH {CURRENT_FORECASTS_CTE}
SELECT location_id, dates::DATE AS forecast_date, count(*)::INT AS slots, min(temp_min) AS low_k,
    max(temp_max) AS high_k, (sum({to_decimal_sql("rain_3h")}) FILTER (rain_3h >= 0))::DOUBLE AS rain_mm
FROM current GROUP BY ALL"""

SUBSCRIBER_ALERTS = """
WITH raised AS (
    SELECT *, 'heavy_rain' AS hazard FROM forecast_history WHERE rain_3h >= 10
    UNION ALL SELECT *, 'gale' FROM forecast_history WHERE gust_speed >= 17
    UNION ALL SELECT *, 'heat' FROM forecast_history WHERE feels_like >= 308.15::DOUBLE)
SELECT DISTINCT user_id, location_id, dates::DATE AS forecast_date, hazard
FROM user_location JOIN user_detail USING (user_id) JOIN locations USING (location_id)
JOIN raised USING (location_id)
WHERE is_activated = 1 AND dates >= TIMESTAMP '2024-01-20'"""

HEALTH_WINDOWS = f"""
WITH {_DISTINCT_PROBES_CTE},
windows AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, probed_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM once)
SELECT feed, window_start, count(*) AS probes, count(*) FILTER (NOT {IS_SUCCESS_STATUS}) AS failures,
    count(*) FILTER (status IS NULL) AS timeouts, failures / probes AS failure_share
FROM windows GROUP BY feed, window_start"""

PROBE_SESSIONS = f"""
WITH {_DISTINCT_PROBES_CTE},
gaps AS (
    SELECT *, epoch(probed_at - lag(probed_at) OVER (
        PARTITION BY location_id, feed ORDER BY probed_at)) AS gap
    FROM once),
sessions AS (
    SELECT *, max(probed_at) FILTER (gap IS NULL OR gap > 300) OVER (
        PARTITION BY location_id, feed ORDER BY probed_at) AS first_probe
    FROM gaps)
SELECT location_id, feed, first_probe, max(probed_at) AS last_probe, count(*) AS probes,
    date_diff('second', first_probe, min(probed_at) FILTER ({IS_SUCCESS_STATUS})) AS wait_seconds
FROM sessions GROUP BY location_id, feed, first_probe"""

PROBE_MATCHES = """
SELECT response_id, r.location_id, r.status, retrieval_time, probe_id,
    date_diff('second', probed_at, retrieval_time)::INT AS lag_seconds
FROM (SELECT * EXCLUDE (body) FROM slot_responses) r
LEFT JOIN feed_probes p ON p.location_id = r.location_id AND feed = 'slot' AND p.status BETWEEN 200 AND 299
    AND probed_at BETWEEN retrieval_time - INTERVAL 300 SECOND AND retrieval_time
QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY probed_at DESC, probe_id DESC) = 1"""
