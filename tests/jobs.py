"""The jobs under test, their reference SQL, and a helper for running them concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from skyledger import cli
from skyledger.plans import (
    digests_sql,
    fetching_sql,
    learning_sql,
    loading_sql,
    maintenance_sql,
    monitoring_sql,
    reporting_sql,
    streams_sql,
    verification_sql,
    weather_sql,
)

SERVER_DEPENDENT_JOBS = (
    "probe_feeds",
    "import_database",
    "set_up_database",
    "send_outbox",
)
JOBS = {
    name: job
    for name, job in cli.discover_jobs().items()
    if name not in SERVER_DEPENDENT_JOBS
}
SQL_MODULES = (
    fetching_sql,
    loading_sql,
    reporting_sql,
    digests_sql,
    maintenance_sql,
    monitoring_sql,
    verification_sql,
    weather_sql,
)

SQL_BY_JOB = {
    name: getattr(module, name.upper())
    for name in JOBS
    for module in SQL_MODULES
    if hasattr(module, name.upper())
} | {
    "render_digests": digests_sql.DIGEST_FIGURES,
    "build_outbox": digests_sql.OUTBOX_ENVELOPES,
    "daily_digest_run": digests_sql.DAILY_RUN_FIGURES,
    "probe_to_mail_run": digests_sql.LIVE_DAY_FIGURES,
    "digest_catch_up": digests_sql.CATCH_UP_FIGURES,
    "approx_heavy_locations": weather_sql.HEAVY_LOCATIONS,
    "location_weather_clusters": learning_sql.CLIMATE_FEATURES,
    "temperature_correction_model": learning_sql.TEMPERATURE_BASELINE,
    "rain_probability_model": learning_sql.RAIN_BASELINE,
    "stream_ingest": streams_sql.INGESTED_HISTORY,
    "stream_latest": streams_sql.CURRENT_SLOTS,
    "stream_daily_latest": streams_sql.CURRENT_DAILY_FORECASTS,
    "stream_daily_low_high": streams_sql.DAY_EXTREMES,
    "stream_subscriber_alerts": streams_sql.SUBSCRIBER_ALERTS,
    "stream_feed_health": streams_sql.HEALTH_WINDOWS,
    "stream_probe_sessions": streams_sql.PROBE_SESSIONS,
    "stream_probe_match": streams_sql.PROBE_MATCHES,
}
# Rendered HTML, IDs and predictions are not covered by the reference SQL and are tested separately.
IGNORED_COLUMNS = ("html", "message_id", "cluster", "predicted", "probability")


def run_cases_concurrently(
    request: pytest.FixtureRequest, run_case: Callable, *param_names: str
) -> Iterator[dict[tuple, Future]]:
    """Call `run_case` with the named parameters of each selected test in the module, four at a time.

    On small tables a job uses only one core, so running jobs sequentially would leave the rest idle.
    """
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        tuple(item.callspec.params[name] for name in param_names)
        for item in selected_tests
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(run_case, *case) for case in cases}
        pool.shutdown(cancel_futures=True)
