"""DuckDB reference queries for the maintenance jobs."""

from skyledger.plans.shared_sql import (
    CURRENT_FORECASTS_CTE,
    HISTORY_COLUMNS_SQL,
    SLOT_ROWS_CTE,
    current_forecasts_sql,
)

LATEST_FORECASTS = """
SELECT * FROM forecast_history
QUALIFY rank() OVER (PARTITION BY location_id, dates ORDER BY retrieval_time DESC) = 1"""

MERGE_CURRENT_FORECASTS = f"""
WITH {SLOT_ROWS_CTE}, {CURRENT_FORECASTS_CTE},
everything AS (SELECT * FROM forecast_history UNION ALL SELECT {HISTORY_COLUMNS_SQL} FROM slot_rows),
merged AS ({current_forecasts_sql("everything")}),
changed AS (SELECT * FROM merged EXCEPT SELECT * FROM current)
SELECT *, 'kept' AS change FROM (SELECT * FROM merged INTERSECT SELECT * FROM current)
UNION ALL SELECT *, 'updated' FROM changed SEMI JOIN current USING (location_id, dates)
UNION ALL SELECT *, 'inserted' FROM changed ANTI JOIN current USING (location_id, dates)"""

COMPACT_HISTORY = """
SELECT *, dates::DATE AS forecast_date, count(*) AS copies FROM forecast_history GROUP BY ALL"""

ARCHIVE_OLD_REVISIONS = """
WITH marked AS (
    SELECT *, dates < TIMESTAMP '2024-01-20'
        AND retrieval_time < max(retrieval_time) OVER (PARTITION BY location_id, dates) AS archived
    FROM forecast_history)
SELECT location_id, dates::DATE AS forecast_date, count(*) FILTER (NOT archived) AS live_rows,
    count(*) FILTER (archived) AS archived_rows, max(retrieval_time) FILTER (archived) AS newest_archived
FROM marked GROUP BY ALL"""
