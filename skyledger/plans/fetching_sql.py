"""DuckDB reference queries for the fetching jobs."""

from skyledger.plans.shared_sql import (
    ALL_RESPONSES_CTE,
    HAS_COORDINATES,
    IS_SUCCESS_STATUS,
)


def _fetch_outcomes_sql(feed: str, success_condition: str) -> str:
    return f"""
WITH answers AS (
    SELECT *, coalesce({success_condition}, false) AS succeeded,
        row_number() OVER (PARTITION BY location_id ORDER BY retrieval_time, response_id) AS n
    FROM (SELECT DISTINCT * FROM {feed}_responses WHERE retrieval_time::DATE = DATE '2024-01-20')),
successes AS (SELECT location_id, min(n) AS success FROM answers WHERE succeeded AND n <= 3 GROUP BY ALL),
probed AS (
    SELECT location_id, bool_or({IS_SUCCESS_STATUS}) AS ready FROM feed_probes
    WHERE feed = '{feed}' AND probed_at::DATE = DATE '2024-01-20' GROUP BY ALL),
outcomes AS (
    SELECT location_id,
        CASE WHEN NOT {HAS_COORDINATES} THEN 'no_coordinates'
             WHEN ready IS NOT TRUE THEN 'not_ready'
             WHEN success IS NULL THEN 'failed' ELSE 'landed' END AS outcome,
        CASE outcome WHEN 'landed' THEN success WHEN 'failed' THEN 3 ELSE 0 END::INT AS attempts
    FROM locations LEFT JOIN probed USING (location_id) LEFT JOIN successes USING (location_id))
SELECT o.*, status, CASE WHEN succeeded THEN sha256(body) END AS body_sha256
FROM outcomes o LEFT JOIN answers a ON a.location_id = o.location_id AND a.n = o.attempts"""


FETCH_SLOT_FEED = _fetch_outcomes_sql(
    "slot", f"{IS_SUCCESS_STATUS} AND json_valid(body)"
)

FETCH_DAILY_FEED = _fetch_outcomes_sql("daily", IS_SUCCESS_STATUS)

READY_FEEDS = f"""
WITH latest AS (
    SELECT *, max(probed_at) FILTER ({IS_SUCCESS_STATUS}) OVER (PARTITION BY location_id, feed) AS last_ok_at
    FROM feed_probes
    QUALIFY row_number() OVER (PARTITION BY location_id, feed ORDER BY probed_at DESC, probe_id DESC) = 1)
SELECT location_id, feed, {IS_SUCCESS_STATUS} AS ready, probed_at AS last_probed_at, status AS last_status, last_ok_at
FROM (SELECT location_id, unnest(['slot', 'daily']) AS feed FROM locations)
LEFT JOIN latest USING (location_id, feed)"""

LAND_RAW = f"""
WITH {ALL_RESPONSES_CTE}
SELECT DISTINCT feed, response_id, location_id, status, retrieval_time,
    retrieval_time::DATE AS retrieval_date, strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM responses"""
