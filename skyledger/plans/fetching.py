"""Jobs that call the forecast service and store its responses."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from skyledger import defaults, intake
from skyledger.functions.clock import date_of
from skyledger.functions.geo import has_valid_coordinates
from skyledger.functions.status import is_success
from skyledger.functions.strict_json import is_json
from skyledger.operators import probes
from skyledger.runtime import checkpoint
from skyledger.schemas import (
    BOOLEAN,
    DATE,
    FEEDS,
    INT,
    PROBES_SCHEMA,
    RESPONSES_SCHEMA,
    build_struct,
)
from skyledger.sources.service import ReplayService, ForecastRequest, Service
from skyledger.sources.stores import AppendTable
from skyledger.sources.tables import InputTables
from skyledger.sources.warehouse import Warehouse

RETRIES = 2

_JOURNAL = build_struct(
    RESPONSES_SCHEMA, attempt=INT, succeeded=BOOLEAN, fetch_date=DATE
)


def probe_feeds(
    spark: SparkSession,
    data_dir: str,
    *,
    service: Service,
    feed: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Probe `feed` (both feeds by default) once per location and store the results.

    Jobs that use the same `out_dir` read these probes in addition to those in the input table.
    """
    tables = InputTables(spark, data_dir)
    probes_table = _open_probes_table(tables, Warehouse(spark, out_dir))
    for feed_name in [feed] if feed else FEEDS:
        responses = service.answer(
            tables.locations.filter(has_valid_coordinates()), ForecastRequest(feed_name)
        )
        probes_table.append(
            responses.withColumnsRenamed(
                {"response_id": "probe_id", "retrieval_time": "probed_at"}
            )
            .withColumn("feed", lit(feed_name))
            .withColumn("probe_date", date_of("probed_at"))
        )
    return probes_table.appended().select(PROBES_SCHEMA.names)


def ready_feeds(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Return the latest probe result and the last successful probe time for each location and feed."""
    tables = InputTables(spark, data_dir)
    return probes.compute_readiness(
        tables.locations, _open_probes_table(tables, Warehouse(spark, out_dir)).read()
    )


def fetch_slot_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date | None = None,
    retries: int = RETRIES,
    service: Service | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Fetch and land the three-hour forecast for every location that was probed successfully on `day`.

    A response is accepted only if its body is valid JSON. Without a `service`, the day's recorded
    responses are replayed. Returns each location's outcome.
    """
    day = day or defaults.get_run_date()
    is_usable = is_success() & is_json("body")
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    return _fetch_with_retries(
        tables, warehouse, service, ForecastRequest("slot"), is_usable, day, retries
    )


def fetch_daily_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date | None = None,
    days: int = 8,
    retries: int = RETRIES,
    service: Service | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Fetch and land the daily forecast for every location that was probed successfully on `day`.

    Bodies are landed unparsed. Without a `service`, the day's recorded responses are replayed.
    Returns each location's outcome.
    """
    day = day or defaults.get_run_date()
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    return _fetch_with_retries(
        tables,
        warehouse,
        service,
        ForecastRequest("daily", days),
        is_success(),
        day,
        retries,
    )


def land_raw(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Archive the deduplicated responses of both feeds and return each stored body's size and hash."""
    raw_store = Warehouse(spark, out_dir).raw
    raw_store.land(
        intake.with_retrieval_date(InputTables(spark, data_dir).all_responses)
    )
    return raw_store.read().selectExpr(
        "feed",
        "response_id",
        "location_id",
        "status",
        "retrieval_time",
        "retrieval_date",
        "bigint(octet_length(body)) AS body_bytes",
        "sha2(body, 256) AS body_sha256",
    )


def _open_probes_table(tables: InputTables, warehouse: Warehouse) -> AppendTable:
    input_probes = tables.probes.withColumn("probe_date", date_of("probed_at"))
    return warehouse.append_table(
        "probes",
        build_struct(PROBES_SCHEMA, probe_date=DATE),
        ("probe_id",),
        base=input_probes,
        rebalance=False,
    )


def _fetch_with_retries(
    tables: InputTables,
    warehouse: Warehouse,
    service: Service | None,
    request: ForecastRequest,
    is_usable: Column,
    day: date,
    retries: int,
) -> DataFrame:
    """Fetch each ready location until it succeeds or exhausts its retries, and land successful responses.

    Every attempt is written to a journal before further processing, so downstream steps never
    resend a request and a restarted job resumes from each location's next attempt.
    """
    service = service or ReplayService(
        tables.read(f"{request.feed}_responses"), day, 1 + retries
    )
    journal = warehouse.append_table(
        f"requests/{request.feed}",
        _JOURNAL,
        ("location_id", "attempt"),
        rebalance=False,
    )

    def read_attempts() -> DataFrame:
        return journal.read().filter(col("fetch_date") == day)

    ready_ids = (
        _open_probes_table(tables, warehouse)
        .read()
        .filter(
            (col("feed") == request.feed) & (col("probe_date") == day) & is_success()
        )
        .select("location_id")
        .distinct()
    )
    ready_locations = checkpoint(
        tables.locations.filter(has_valid_coordinates()).join(ready_ids, "location_id")
    )
    for attempt in range(1, retries + 2):
        completed = read_attempts().filter(f"succeeded OR attempt >= {attempt}")
        pending = checkpoint(
            ready_locations.join(completed, "location_id", "left_anti")
        )
        if not pending.isEmpty():
            audit_columns = {
                "attempt": lit(attempt),
                "fetch_date": lit(day),
                "succeeded": is_usable,
            }
            journal.append(
                service.answer(pending, replace(request, attempt=attempt)).withColumns(
                    audit_columns
                )
            )
    intake.land(read_attempts().filter("succeeded"), request.feed, warehouse)
    return _get_fetch_outcomes(tables.locations, read_attempts())


def _get_fetch_outcomes(locations: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each location's fetch outcome, based on its last request."""
    request_struct = expr(
        "struct(succeeded, attempt, status, IF(succeeded, sha2(body, 256), NULL) AS hash)"
    )
    outcome = (
        when(~has_valid_coordinates(), "no_coordinates")
        .when(col("last").isNull(), "not_ready")
        .when(col("last.succeeded"), "landed")
        .otherwise("failed")
    )
    last_requests = requests.groupBy("location_id").agg(
        F.max(request_struct).alias("last")
    )
    return locations.join(last_requests, "location_id", "left").select(
        "location_id",
        outcome.alias("outcome"),
        coalesce("last.attempt", lit(0)).alias("attempts"),
        "last.status",
        col("last.hash").alias("body_sha256"),
    )
