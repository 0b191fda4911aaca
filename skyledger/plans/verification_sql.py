"""DuckDB reference queries for the verification jobs."""

from skyledger.plans.shared_sql import (
    CURRENT_FORECASTS_CTE,
    CURRENT_DAILY_FORECASTS_CTE,
    EARLY_REVISIONS_CTE,
    REVISIONS_CTE,
    to_decimal_sql,
    current_forecasts_sql,
)

_SLOT = "PARTITION BY location_id, dates"

FORECAST_AS_OF = current_forecasts_sql(
    "(SELECT * FROM forecast_history WHERE retrieval_time < TIMESTAMP '2024-01-20')"
)

FORECAST_AT_HORIZONS = f"""
WITH {REVISIONS_CTE}
SELECT location_id, dates, horizon_hours, retrieval_time, temperature, pop, rain_3h, weather_description
FROM (SELECT *, unnest([24, 48, 72, 96]) AS horizon_hours FROM revisions)
WHERE retrieval_time <= dates - to_hours(horizon_hours)
QUALIFY row_number() OVER ({_SLOT}, horizon_hours ORDER BY retrieval_time DESC) = 1"""

REVISION_INTERVALS = f"""
WITH {REVISIONS_CTE}
SELECT location_id, dates, (row_number() OVER slot)::INT AS revision_no, retrieval_time AS valid_from,
    lead(retrieval_time) OVER slot AS valid_to, temperature, pop, weather_description,
    ({to_decimal_sql("temperature")} - {to_decimal_sql("lag(temperature) OVER slot")})::DOUBLE AS temperature_change
FROM revisions WINDOW slot AS ({_SLOT} ORDER BY retrieval_time)"""

LEAD_TIME_DRIFT = f"""
WITH {EARLY_REVISIONS_CTE},
errors AS (
    SELECT *, {to_decimal_sql("temperature")} - {to_decimal_sql("final_temperature")} AS miss FROM early
    WHERE temperature BETWEEN 180 AND 340 AND final_temperature BETWEEN 180 AND 340)
SELECT country, lead_day, count(*) AS pairs, avg(miss) AS bias, avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse
FROM errors LEFT JOIN locations USING (location_id) GROUP BY ALL"""

RAIN_PROBABILITY_RELIABILITY = f"""
WITH {EARLY_REVISIONS_CTE}
SELECT lead_day, least(floor({to_decimal_sql("pop")} * 10), 9)::INT AS pop_bin, count(*) AS forecasts,
    avg(pop) AS mean_pop, avg(sign(final_rain)) AS wet_share, avg((pop - sign(final_rain)) ** 2) AS brier
FROM early WHERE pop BETWEEN 0 AND 1 AND final_rain >= 0 GROUP BY ALL"""

CONDITION_REVISION_MATRIX = f"""
WITH {REVISIONS_CTE},
ends AS (
    SELECT first(condition ORDER BY retrieval_time) AS first_condition,
        last(condition ORDER BY retrieval_time) AS final_condition
    FROM (
        SELECT *, coalesce(nullif(lower(trim(weather_main, ' ')), ''), 'unknown') AS condition FROM revisions)
    GROUP BY location_id, dates HAVING count(*) >= 2)
SELECT *, slots / sum(slots) OVER (PARTITION BY first_condition) AS share
FROM (SELECT first_condition, final_condition, count(*) AS slots FROM ends GROUP BY ALL)"""

MOST_REVISED_SLOTS = f"""
WITH {REVISIONS_CTE},
steps AS (
    SELECT *, {to_decimal_sql("temperature")} AS kelvin,
        abs(kelvin - lag(kelvin) OVER ({_SLOT} ORDER BY retrieval_time)) AS step
    FROM revisions JOIN locations USING (location_id) WHERE temperature BETWEEN 180 AND 340),
moved AS (
    SELECT country, location_id, dates, count(*) AS revisions, sum(step)::DOUBLE AS total_movement,
        (max(kelvin) - min(kelvin))::DOUBLE AS spread
    FROM steps GROUP BY ALL HAVING count(*) >= 2)
SELECT country,
    (row_number() OVER (PARTITION BY country ORDER BY total_movement DESC, location_id, dates))::INT AS place,
    * EXCLUDE (country)
FROM moved QUALIFY place <= 20"""

BLENDED_REVISIONS = f"""
WITH {REVISIONS_CTE},
weighted AS (
    SELECT *,
        0.5 ** (date_diff('second', retrieval_time, max(retrieval_time) OVER ({_SLOT})) / 86400) AS weight
    FROM revisions WHERE temperature BETWEEN 180 AND 340)
SELECT location_id, dates, count(*) AS revisions,
    sum(weight * temperature) / sum(weight) AS blended_temperature,
    min(temperature) AS lowest, max(temperature) AS highest,
    coalesce(sum(weight) FILTER (rain_3h > 0), 0) / sum(weight) AS wet_weight
FROM weighted GROUP BY ALL"""

FEED_AGREEMENT = f"""
WITH {CURRENT_FORECASTS_CTE}, {CURRENT_DAILY_FORECASTS_CTE},
days AS (
    SELECT location_id, dates::DATE AS forecast_date,
        min(temperature) FILTER (temperature BETWEEN 180 AND 340) AS slot_low,
        max(temperature) FILTER (temperature BETWEEN 180 AND 340) AS slot_high,
        max(pop) FILTER (pop BETWEEN 0 AND 1) AS slot_pop
    FROM current GROUP BY ALL)
SELECT location_id, forecast_date, temperature_day AS daily_temperature, slot_low, slot_high,
    temperature_day BETWEEN slot_low AND slot_high AS within_range, pop AS daily_pop, slot_pop
FROM current_days JOIN days USING (location_id, forecast_date)"""
