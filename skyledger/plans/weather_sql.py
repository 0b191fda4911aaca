"""DuckDB reference queries for the weather jobs, including exact baselines for the approximate jobs."""

from skyledger.plans.shared_sql import (
    CURRENT_FORECASTS_CTE,
    HAS_COORDINATES,
    SUBSCRIPTION_PAIRS_CTE,
    to_celsius_sql,
    to_decimal_sql,
    haversine_distance_sql,
)

_POSSIBLE = "FILTER (temperature BETWEEN 180 AND 340)"
_PLACED = f"placed AS (SELECT * FROM locations WHERE {HAS_COORDINATES})"

DAILY_LOW_HIGH = f"""
WITH {CURRENT_FORECASTS_CTE}
SELECT location_id, dates::DATE AS forecast_date, count(*)::INT AS slots,
    min(temp_min) AS low_k, max(temp_max) AS high_k,
    {to_celsius_sql("min(temp_min)")} AS low_c, {to_celsius_sql("max(temp_max)")} AS high_c
FROM current GROUP BY ALL"""

DAILY_WEATHER_SUMMARY = f"""
WITH {CURRENT_FORECASTS_CTE},
labelled AS (
    SELECT *, dates::DATE AS forecast_date, nullif(lower(trim(weather_main, ' ')), '') AS condition,
        CASE WHEN wind_direction BETWEEN 0 AND 360 THEN round(wind_direction / 45)::INT % 8 END AS sector
    FROM current),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY location_id, forecast_date, condition) AS condition_count,
        count(*) OVER (PARTITION BY location_id, forecast_date, sector) AS sector_count
    FROM labelled)
SELECT location_id, forecast_date, count(*)::INT AS slots, avg(temperature) {_POSSIBLE} AS mean_temperature,
    (sum({to_decimal_sql("rain_3h")}) FILTER (rain_3h >= 0))::DOUBLE AS rain_mm, max(gust_speed) AS max_gust,
    any_value(condition ORDER BY condition_count DESC, condition) AS main_condition,
    any_value(sector ORDER BY sector_count DESC, sector) AS wind_sector
FROM counted GROUP BY ALL"""

COUNTRY_DAY_ROLLUP = f"""
WITH {CURRENT_FORECASTS_CTE}
SELECT (grouping(country) + grouping(forecast_date))::INT AS level, country, forecast_date,
    count(DISTINCT location_id) AS places, count(*) AS slots,
    avg(temperature) {_POSSIBLE} AS mean_temperature, min(temperature) {_POSSIBLE} AS min_temperature,
    max(temperature) {_POSSIBLE} AS max_temperature, avg(sign(rain_3h)) FILTER (rain_3h >= 0) AS wet_share
FROM (SELECT *, dates::DATE AS forecast_date FROM current JOIN locations USING (location_id))
GROUP BY ROLLUP (country, forecast_date)"""

UTC_MAP_GRID = f"""
WITH {CURRENT_FORECASTS_CTE}, {_PLACED}
SELECT time_bucket(INTERVAL 3 HOUR, dates - to_seconds(utc_offset)) AS utc_slot,
    floor(lat)::INT AS cell_lat, floor(lon)::INT AS cell_lon, count(DISTINCT location_id) AS places,
    avg(temperature) {_POSSIBLE} AS mean_temperature, max(rain_3h) FILTER (rain_3h >= 0) AS max_rain,
    max(gust_speed) AS max_gust
FROM current JOIN placed USING (location_id) WHERE utc_offset IS NOT NULL GROUP BY ALL"""

RAIN_SPELLS = f"""
WITH {CURRENT_FORECASTS_CTE},
marked AS (
    SELECT *, lag(rain_3h) OVER place > 0 AND dates <= lag(dates) OVER place + INTERVAL 3 HOUR AS goes_on
    FROM current WINDOW place AS (PARTITION BY location_id ORDER BY dates)),
spells AS (
    SELECT *, max(dates) FILTER (goes_on IS NOT TRUE) OVER (
        PARTITION BY location_id ORDER BY dates) AS first_slot
    FROM marked WHERE rain_3h > 0)
SELECT location_id, first_slot, max(dates) AS last_slot, count(*)::INT AS slots,
    sum({to_decimal_sql("rain_3h")})::DOUBLE AS rain_mm, max(rain_3h) AS peak_mm,
    first(dates ORDER BY rain_3h DESC, dates) AS peak_slot
FROM spells GROUP BY ALL"""

ROLLING_RAIN_24H = f"""
WITH {CURRENT_FORECASTS_CTE},
paired AS (
    SELECT s.location_id, s.dates, p.dates = s.dates - INTERVAL 24 HOUR AS day_before,
        {to_decimal_sql("p.rain_3h")} AS rain, {to_decimal_sql("s.temperature")} - {to_decimal_sql("p.temperature")} AS change
    FROM current s JOIN current p
        ON p.location_id = s.location_id AND p.dates BETWEEN s.dates - INTERVAL 24 HOUR AND s.dates)
SELECT location_id, dates, count(*) FILTER (rain >= 0 AND NOT day_before)::INT AS rain_slots,
    (sum(rain) FILTER (rain >= 0 AND NOT day_before))::DOUBLE AS rain_24h,
    (any_value(change) FILTER (day_before))::DOUBLE AS temperature_change_24h
FROM paired GROUP BY ALL"""

HOURLY_TEMPERATURES = f"""
WITH {CURRENT_FORECASTS_CTE},
anchors AS (
    SELECT *, lead(dates) OVER place AS next_dates, lead(temperature) OVER place AS next_temperature
    FROM current WHERE temperature BETWEEN 180 AND 340
    WINDOW place AS (PARTITION BY location_id ORDER BY dates)),
hours AS (SELECT *, date_trunc('hour', dates) + to_hours(unnest(range(7))) AS hour_start FROM anchors)
SELECT location_id, hour_start, temperature, false AS interpolated FROM hours WHERE hour_start = dates
UNION ALL
SELECT location_id, hour_start,
    temperature + (next_temperature - temperature) * epoch(hour_start - dates) / epoch(next_dates - dates),
    true
FROM hours WHERE hour_start > dates AND hour_start < next_dates AND next_dates <= dates + INTERVAL 6 HOUR"""

NEAREST_COVERED_LOCATION = f"""
WITH {_PLACED},
covered AS (
    SELECT location_id, lat, lon, max(retrieval_time) AS newest
    FROM placed JOIN forecast_history USING (location_id)
    GROUP BY ALL HAVING newest >= TIMESTAMP '2024-01-20'),
uncovered AS (SELECT * FROM placed ANTI JOIN covered USING (location_id)),
nearest AS (
    SELECT u.location_id, c.location_id AS neighbour_id, {haversine_distance_sql("u", "c")}::INT AS distance_m,
        newest AS neighbour_retrieval
    FROM uncovered u JOIN covered c ON {haversine_distance_sql("u", "c")} <= 50000
    QUALIFY row_number() OVER (PARTITION BY u.location_id ORDER BY distance_m, neighbour_id) = 1)
SELECT location_id, neighbour_id, distance_m, neighbour_retrieval
FROM uncovered LEFT JOIN nearest USING (location_id)"""

NEARBY_LOCATION_GROUPS = f"""
WITH RECURSIVE {_PLACED},
links AS MATERIALIZED (
    SELECT a.location_id AS member, b.location_id AS neighbour
    FROM placed a JOIN placed b ON {haversine_distance_sql("a", "b")} <= 10000),
reached(location_id, member) AS (
    SELECT location_id, location_id FROM locations
    UNION
    SELECT location_id, neighbour FROM reached JOIN links USING (member))
SELECT location_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL"""

RAIN_SYSTEMS = f"""
WITH RECURSIVE {CURRENT_FORECASTS_CTE}, {_PLACED},
wet AS MATERIALIZED (
    SELECT location_id, lat, lon, rain_3h, dates - to_seconds(utc_offset) AS utc,
        row_number() OVER (ORDER BY utc, location_id) AS cell
    FROM current JOIN placed USING (location_id) WHERE rain_3h > 0 AND utc_offset IS NOT NULL),
links AS MATERIALIZED (
    SELECT a.cell, b.cell AS neighbour
    FROM wet a JOIN wet b ON a.utc = b.utc AND {haversine_distance_sql("a", "b")} <= 10000
    UNION ALL
    SELECT a.cell, b.cell
    FROM wet a JOIN wet b ON a.location_id = b.location_id AND abs(epoch(a.utc - b.utc)) = 10800),
reached(cell, origin) AS (
    SELECT cell, cell FROM wet
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (cell) WHERE origin < neighbour)
SELECT arg_min(location_id, cell) AS origin_location_id, min(utc) AS first_utc, max(utc) AS last_utc,
    count(*) AS cells, count(DISTINCT location_id) AS places, max(rain_3h) AS peak_mm
FROM wet JOIN (SELECT cell, min(origin) AS origin FROM reached GROUP BY cell) USING (cell) GROUP BY origin"""

SORTED_COUNTRY_VALUES = f"""
WITH {CURRENT_FORECASTS_CTE}
SELECT country, measure, list(value ORDER BY value) AS sorted_values
FROM (SELECT * FROM current JOIN locations USING (location_id))
UNPIVOT (value FOR measure IN (temperature, wind_speed, gust_speed, rain_3h)) GROUP BY ALL"""

EXACT_CONDITION_REACH = f"""
WITH {CURRENT_FORECASTS_CTE}, {SUBSCRIPTION_PAIRS_CTE},
faced AS (
    SELECT user_id, lower(trim(weather_main, ' ')) AS weather_group,
        unnest([strftime(dates, '%Y-%m-%d'), 'all']) AS period
    FROM current JOIN pairs USING (location_id)
    WHERE dates::DATE BETWEEN DATE '2024-01-20' AND DATE '2024-01-24')
SELECT weather_group, period, count(DISTINCT user_id) AS users
FROM faced WHERE weather_group != '' GROUP BY ALL"""

HEAVY_LOCATIONS = """
SELECT DISTINCT retrieval_time::DATE AS retrieval_date, location_id,
    count(*) OVER (PARTITION BY retrieval_date) AS day_rows,
    count(*) OVER (PARTITION BY retrieval_date, location_id) AS estimated_rows
FROM forecast_history QUALIFY estimated_rows * 50 >= day_rows"""
