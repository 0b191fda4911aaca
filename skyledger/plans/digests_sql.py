"""DuckDB SQL equivalents of the digest jobs' output, excluding HTML pages and message IDs."""

from skyledger.plans.fetching_sql import FETCH_SLOT_FEED
from skyledger.plans.loading_sql import INGEST_SLOT_FEED
from skyledger.plans.shared_sql import (
    AT_REPORT_HOUR,
    AT_OUTLOOK_HOUR,
    CURRENT_FORECASTS_CTE,
    MEASURES_DESC_SQL,
    HISTORY_COLUMNS_SQL,
    IN_DAY_REPORT,
    IN_OUTLOOK,
    SUBSCRIPTION_PAIRS_CTE,
    SLOT_ROWS_CTE,
    to_celsius_sql,
    current_forecasts_sql,
)

_TODAY = "dates::DATE = DATE '2024-01-20'"
_LOW_HIGH = f"""{to_celsius_sql(f"min(temp_min) FILTER ({_TODAY})")} AS low_c,
    {to_celsius_sql(f"max(temp_max) FILTER ({_TODAY})")} AS high_c"""
_RECIPIENTS = f"""{SUBSCRIPTION_PAIRS_CTE},
recipients AS (
    SELECT user_id, location_id, trim(email, ' ') AS recipient
    FROM pairs JOIN user_detail USING (user_id) WHERE recipient != '')"""

DIGEST_FIGURES = f"""
WITH {CURRENT_FORECASTS_CTE}
SELECT location_id, {_LOW_HIGH},
    count(*) FILTER ({IN_DAY_REPORT})::INT AS slots_shown, count(*) FILTER ({IN_OUTLOOK})::INT AS days_shown
FROM current JOIN locations USING (location_id) GROUP BY ALL HAVING slots_shown > 0"""

OUTBOX_ENVELOPES = f"""
WITH {_RECIPIENTS}
SELECT user_id, location_id, DATE '2024-01-20' AS report_date, recipient,
    'Weather forecast for today' AS subject
FROM recipients WHERE location_id IN (SELECT location_id FROM forecast_history WHERE {IN_DAY_REPORT})"""

DAILY_RUN_FIGURES = f"""
WITH {_RECIPIENTS},
extended AS (SELECT * FROM forecast_history UNION ALL SELECT * FROM ({INGEST_SLOT_FEED})),
figures AS (
    SELECT location_id, {_LOW_HIGH},
        any_value(weather_description) FILTER (dates = TIMESTAMP '2024-01-20 07:00:00') AS headline,
        count(*) FILTER ({IN_OUTLOOK})::INT AS days_shown,
        max(retrieval_time) FILTER ({_TODAY}) AS newest_retrieval
    FROM ({current_forecasts_sql("extended")}) GROUP BY ALL HAVING bool_or({IN_DAY_REPORT}))
SELECT * FROM recipients JOIN figures USING (location_id)"""

LIVE_DAY_FIGURES = f"""
WITH {_RECIPIENTS}, {SLOT_ROWS_CTE},
fetched AS ({FETCH_SLOT_FEED}),
landed AS (
    SELECT response_id FROM slot_responses JOIN fetched USING (location_id)
    WHERE outcome = 'landed' AND retrieval_time::DATE = DATE '2024-01-20'
    QUALIFY dense_rank() OVER (PARTITION BY location_id ORDER BY retrieval_time, response_id) = attempts),
extended AS MATERIALIZED (
    SELECT *, false AS is_loaded FROM forecast_history
    UNION ALL
    SELECT {HISTORY_COLUMNS_SQL}, true
    FROM slot_rows SEMI JOIN landed USING (response_id)
        ANTI JOIN forecast_history USING (location_id, dates, retrieval_time)
    QUALIFY row_number() OVER (
        PARTITION BY location_id, dates, retrieval_time ORDER BY {MEASURES_DESC_SQL}) = 1),
loads AS (
    SELECT location_id, count(*) FILTER (is_loaded) AS n, max(retrieval_time) FILTER ({_TODAY}) AS newest
    FROM extended GROUP BY ALL),
pages AS (
    SELECT location_id, {_LOW_HIGH}, bool_or({IN_DAY_REPORT}) AS has_page
    FROM ({current_forecasts_sql("extended")}) GROUP BY ALL HAVING has_page)
SELECT user_id, location_id, outcome AS fetch_outcome, coalesce(n, 0) AS rows_loaded,
    newest AS newest_retrieval, low_c, high_c, has_page IS NOT NULL AND recipient IS NOT NULL AS mailed,
    CASE WHEN has_page THEN recipient END AS recipient
FROM pairs JOIN fetched USING (location_id) LEFT JOIN loads USING (location_id)
    LEFT JOIN pages USING (location_id) LEFT JOIN recipients USING (user_id, location_id)"""

_SHOWN = f"dates::DATE = report_date AND {AT_REPORT_HOUR}"

CATCH_UP_FIGURES = f"""
WITH {SUBSCRIPTION_PAIRS_CTE},
known AS (
    SELECT * FROM forecast_history
    JOIN (SELECT DATE '2024-01-16' + unnest(range(5))::INT AS report_date)
        ON retrieval_time::DATE <= report_date
    QUALIFY row_number() OVER (
        PARTITION BY report_date, location_id, dates ORDER BY retrieval_time DESC, {MEASURES_DESC_SQL}) = 1),
figures AS (
    SELECT report_date, location_id, count(*) FILTER ({_SHOWN})::INT AS slots_shown,
        count(*) FILTER ({AT_OUTLOOK_HOUR} AND dates::DATE - report_date BETWEEN 0 AND 4)::INT AS days_shown,
        {to_celsius_sql("any_value(temperature) FILTER (dates = report_date + INTERVAL 7 HOUR)")} AS morning_c,
        max(retrieval_time) FILTER ({_SHOWN}) AS newest_retrieval
    FROM known GROUP BY ALL HAVING slots_shown > 0)
SELECT report_date, user_id, location_id, slots_shown, days_shown, morning_c, newest_retrieval
FROM figures JOIN pairs USING (location_id)"""
