"""DuckDB reference queries for the features, examples and baselines used to evaluate the models."""

from skyledger.plans.shared_sql import (
    CURRENT_FORECASTS_CTE,
    EARLY_REVISIONS_CTE,
    to_decimal_sql,
)

CLIMATE_FEATURES = f"""
WITH {CURRENT_FORECASTS_CTE}
SELECT location_id, avg(temperature) AS mean_temperature, avg(humidity) AS mean_humidity,
    avg(wind_speed) AS mean_wind_speed, avg(sign(rain_3h)) AS wet_share
FROM current
WHERE temperature BETWEEN 180 AND 340 AND humidity BETWEEN 0 AND 100 AND wind_speed BETWEEN 0 AND 120
    AND rain_3h >= 0
GROUP BY ALL"""

# Adds the training set's mean correction for the same lead day.
TEMPERATURE_BASELINE = f"""
WITH {EARLY_REVISIONS_CTE}
SELECT location_id, dates, retrieval_time, temperature, final_temperature,
    temperature + coalesce(
        avg(final_temperature - temperature) FILTER (trains) OVER (PARTITION BY lead_day), 0) AS predicted
FROM early WHERE temperature BETWEEN 180 AND 340 AND final_temperature BETWEEN 180 AND 340
QUALIFY NOT trains"""

# Predicts the training set's rain frequency for the same forecast probability bin (width 0.1).
RAIN_BASELINE = f"""
WITH {EARLY_REVISIONS_CTE}
SELECT location_id, dates, retrieval_time, pop, final_rain > 0 AS wet,
    coalesce(avg(sign(final_rain)) FILTER (trains) OVER (
        PARTITION BY least(floor({to_decimal_sql("pop")} * 10), 9)), pop) AS probability
FROM early WHERE pop BETWEEN 0 AND 1 AND final_rain >= 0
QUALIFY NOT trains"""
