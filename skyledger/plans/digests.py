"""Jobs that render the daily digests, build the outbox and send the emails."""

import time
from collections.abc import Sequence
from datetime import date, timedelta
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from skyledger import defaults, intake
from skyledger.functions.clock import date_of
from skyledger.operators import digest, reports, revisions, slot_times
from skyledger.operators.subscriptions import Audience
from skyledger.plans import fetching
from skyledger.runtime import (
    broadcast_if_small,
    checkpoint,
    run_concurrently,
    materialize,
)
from skyledger.schemas import (
    DATE,
    INT,
    LONG,
    SUBSCRIPTION_KEY,
    STRING,
    TIME,
    build_struct,
)
from skyledger.sources.mailer import Mailer, TableMailer
from skyledger.sources.service import Service
from skyledger.sources.tables import InputTables
from skyledger.sources.warehouse import Warehouse

CATCH_UP_DAYS_AT_ONCE = 7
RETRIES = 2
PAUSE_SECONDS = 60.0

_PAGE_OF_A_DAY = build_struct(
    slots_shown=INT, days_shown=INT, morning_c=INT, newest_retrieval=TIME, html=STRING
)
_STORED_DIGESTS = build_struct(
    build_struct(user_id=LONG, location_id=LONG), _PAGE_OF_A_DAY, report_date=DATE
)


def render_digests(
    spark: SparkSession, data_dir: str, *, day: date | None = None
) -> DataFrame:
    """Render each known location's HTML page: the headline and eight slots for `day`, plus the next four days."""
    day = day or defaults.get_run_date()
    tables = InputTables(spark, data_dir)
    pages = digest.render_digests(
        digest.select_current_digest_rows(tables.history, day)
    )
    return pages.join(tables.locations, "location_id").select(
        "location_id", "low_c", "high_c", "slots_shown", "days_shown", "html"
    )


def build_outbox(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write one outbox message per active subscription with an email address, and return the day's outbox.

    A rerun overwrites the day's unsent messages and leaves sent messages unchanged.
    """
    day = day or defaults.get_run_date()
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    pages = digest.render_digests(
        digest.select_current_digest_rows(warehouse.forecasts(tables), day)
    )
    _write_outbox(pages, Audience.of(tables), warehouse, day)
    messages = warehouse.outbox.read([day])
    return messages.select(
        "message_id", *SUBSCRIPTION_KEY, "report_date", "recipient", "subject", "html"
    )


def daily_digest_run(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the daily pipeline: ingest landed responses, export both reports, render digests and write the outbox.

    Responses come from the input table and from fetch jobs that landed them in `out_dir`. Each is
    parsed exactly once, by the first run after it lands. Returns the day's outbox with the key
    metrics of each location's current page.
    """
    day = day or defaults.get_run_date()
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    intake.land(tables.read("slot_responses"), "slot", warehouse)
    latest, audience = run_concurrently(
        spark,
        lambda: _ingest_and_get_latest(tables, warehouse, day),
        Audience.of(tables).settled,
    )
    pages = _generate_reports(latest, audience, warehouse, day)
    page_metrics = pages.selectExpr(
        "location_id",
        "low_c",
        "high_c",
        "headline",
        "days_shown",
        "newest_of_day AS newest_retrieval",
    )
    messages = warehouse.outbox.read([day]).join(page_metrics, "location_id")
    return messages.select(
        "message_id", *SUBSCRIPTION_KEY, "recipient", *page_metrics.columns[1:], "html"
    )


def send_outbox(
    spark: SparkSession,
    data_dir: str,
    *,
    mailer: Mailer,
    out_dir: str,
    day: date | None = None,
    retries: int = RETRIES,
    pause_seconds: float = PAUSE_SECONDS,
) -> DataFrame:
    """Send the day's outbox, retrying rejected messages after a delay, and return each message's outcome.

    Every attempt writes a receipt, so a restart skips accepted messages and preserves attempt
    counts. The `outcome` is 'sent', 'failed', or 'cancelled' if the subscription ended before the
    message could be sent. `subject` and `html` are null unless the message was sent. Outcomes and
    attempt counts are also written to the `deliveries` table.
    """
    day = day or defaults.get_run_date()
    warehouse = Warehouse(spark, out_dir)
    active_pairs = Audience.of(InputTables(spark, data_dir)).pairs()
    outbox = warehouse.outbox.read([day])
    messages = outbox.join(
        active_pairs.withColumn("is_wanted", lit(True)), list(SUBSCRIPTION_KEY), "left"
    )
    messages = checkpoint(
        messages.select("message_id", *SUBSCRIPTION_KEY, "is_wanted", "report_date")
    )
    status = _get_delivery_status(messages, warehouse, day)
    is_due = expr(f"outcome = 'failed' AND attempts <= {retries}")
    for attempt in range(1 + retries):
        if status.filter(is_due).isEmpty():
            break
        time.sleep(pause_seconds if attempt else 0)
        receipts = mailer.send(_get_due_messages(outbox, status, is_due))
        warehouse.receipts.append(receipts.withColumn("report_date", lit(day)))
        status = _get_delivery_status(messages, warehouse, day)
    warehouse.snapshot_table(
        "deliveries", status.drop(*SUBSCRIPTION_KEY).schema, rebalance=False
    ).replace(status, [day])
    content_exprs = (
        f"IF(outcome = 'sent', {name}, NULL) AS {name}" for name in ("subject", "html")
    )
    # Each subscription has one message per day. Joining on the subscription key avoids a second
    # shuffle of the pages when they are later joined to the subscriptions.
    return outbox.join(status.drop("message_id"), list(SUBSCRIPTION_KEY)).selectExpr(
        "message_id",
        *SUBSCRIPTION_KEY,
        "recipient",
        "outcome",
        "attempts",
        *content_exprs,
    )


def probe_to_mail_run(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date | None = None,
    service: Service | None = None,
    mailer: Mailer | None = None,
    pause_seconds: float = PAUSE_SECONDS,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the live pipeline end to end for one day: probe, fetch, load, report, write the outbox and send it.

    Without a `service`, the day's recorded probes and responses are replayed. Without a `mailer`,
    messages are written to the `mailbox` table in `out_dir` and count as sent. Returns one row per
    active subscription with its location's fetch and load results and the email sent, if any.
    """
    day = day or defaults.get_run_date()
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    job_options = {"day": day, "out_dir": warehouse.folder}
    if service:
        fetching.probe_feeds(
            spark, data_dir, service=service, feed="slot", out_dir=warehouse.folder
        )
    fetch_results = fetching.fetch_slot_feed(
        spark, data_dir, service=service, **job_options
    )
    latest, audience = run_concurrently(
        spark,
        lambda: _ingest_and_get_latest(tables, warehouse, day),
        Audience.of(tables).settled,
    )
    pages = _generate_reports(latest, audience, warehouse, day)
    mailer = mailer or TableMailer(spark, warehouse.path("mailbox"))
    deliveries = send_outbox(
        spark, data_dir, mailer=mailer, pause_seconds=pause_seconds, **job_options
    )

    loaded_rows = (
        warehouse.history(tables).appended().filter(date_of("retrieval_time") == day)
    )
    latest_retrievals = revisions.newest_retrieval(
        slot_times.filter_within_days(latest, day), ["location_id"]
    )
    location_stats = (
        fetch_results.selectExpr("location_id", "outcome AS fetch_outcome")
        .join(
            loaded_rows.groupBy("location_id").agg(count("loaded_from").alias("n")),
            "location_id",
            "left",
        )
        .join(latest_retrievals, "location_id", "left")
        .join(pages.select("location_id", "low_c", "high_c"), "location_id", "left")
    )
    return (
        audience.fan_out(location_stats)
        .join(deliveries.filter("outcome = 'sent'"), list(SUBSCRIPTION_KEY), "left")
        .selectExpr(
            *SUBSCRIPTION_KEY,
            "fetch_outcome",
            "coalesce(n, 0) AS rows_loaded",
            "retrieval_time AS newest_retrieval",
            "low_c",
            "high_c",
            "outcome IS NOT NULL AS mailed",
            "recipient",
            "html",
        )
    )


def digest_catch_up(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    only_missing: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill the digests for a date range, using point-in-time data as of the end of each day.

    Stored digests in the range are overwritten and all other days are left unchanged. Days are
    written in one-week batches, and `only_missing` resumes an interrupted run by skipping stored days.
    The range defaults to the five days ending on the run date. Returns the digests for the whole range.
    """
    last_day = last_day or defaults.get_run_date()
    first_day = first_day or last_day - timedelta(4)
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    digests_table = warehouse.snapshot_table(
        "digests", _STORED_DIGESTS, rebalance=False
    )
    days = [
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    completed_days = digests_table.days() if only_missing else []
    for batch_days in batched(
        (day for day in days if day not in completed_days), CATCH_UP_DAYS_AT_ONCE
    ):
        pages = digest.render_digests(
            digest.select_point_in_time_digest_rows(
                warehouse.forecasts(tables), batch_days
            )
        )
        pages = pages.withColumnRenamed("newest_shown", "newest_retrieval")
        digests_table.replace(Audience.of(tables).fan_out(pages), batch_days)
    return digests_table.read(days).select(
        "report_date", *SUBSCRIPTION_KEY, *_PAGE_OF_A_DAY.names
    )


def _ingest_and_get_latest(
    tables: InputTables, warehouse: Warehouse, day: date
) -> DataFrame:
    """Ingest landed responses and return the latest forecasts for the five days that the reports cover."""
    intake.ingest_landed(warehouse.history(tables), warehouse)
    forecasts = slot_times.filter_within_days(
        warehouse.forecasts(tables), day, slot_times.OUTLOOK_DAYS
    )
    return materialize(
        revisions.latest_forecasts(digest.mask_unused_measures(forecasts, day))
    )


def _generate_reports(
    latest: DataFrame, audience: Audience, warehouse: Warehouse, day: date
) -> DataFrame:
    """Export both reports and render the pages concurrently, then write the outbox and return the pages."""
    day_slots = slot_times.filter_day_slots(latest, day)
    outlook_slots = slot_times.filter_outlook_slots(latest, day)

    def export_report(name: str, df: DataFrame, measures: Sequence[str]) -> None:
        warehouse.export(name, reports.build_subscriber_reports(df, measures, audience))

    pages, *_ = run_concurrently(
        warehouse.spark,
        lambda: checkpoint(
            digest.render_digests(digest.select_current_digest_rows(latest, day))
        ),
        lambda: export_report("today_detail", day_slots, reports.DAY_MEASURES),
        lambda: export_report(
            "five_day_outlook", outlook_slots, reports.OUTLOOK_MEASURES
        ),
    )
    _write_outbox(pages, audience, warehouse, day)
    return pages


def _write_outbox(
    pages: DataFrame, audience: Audience, warehouse: Warehouse, day: date
) -> None:
    """Overwrite the day's unsent messages. Pages are joined last to avoid shuffling a copy per user."""
    sent_receipts = warehouse.receipts.read().filter(
        (col("report_date") == day) & col("error").isNull()
    )
    unsent_envelopes = digest.build_envelopes(audience.recipients(), day).join(
        sent_receipts, "message_id", "left_anti"
    )
    new_messages = audience.fan_out(
        pages.select("location_id", "html"), unsent_envelopes
    )
    sent_messages = warehouse.outbox.read([day]).join(
        sent_receipts, "message_id", "left_semi"
    )
    warehouse.outbox.replace(new_messages.unionByName(sent_messages), [day])


def _get_due_messages(
    outbox: DataFrame, status: DataFrame, is_due: Column
) -> DataFrame:
    """Select due messages with a semi join on their IDs or an anti join on the rest, whichever set is smaller.

    Nearly all are due on the first attempt and few on a retry, so neither case has to shuffle the pages.
    """
    due_ids, other_ids = (
        status.filter(condition).select("message_id") for condition in (is_due, ~is_due)
    )
    ids, join_type = (
        (due_ids, "left_semi")
        if due_ids.count() <= other_ids.count()
        else (other_ids, "left_anti")
    )
    return outbox.join(broadcast_if_small(ids), "message_id", join_type)


def _get_delivery_status(
    messages: DataFrame, warehouse: Warehouse, day: date
) -> DataFrame:
    """Derive each message's `outcome` and `attempts` from its receipts. Pending messages count as failed."""
    receipts = warehouse.receipts.read().filter(col("report_date") == day)
    attempts = receipts.groupBy("message_id").agg(
        count("*").alias("n"), expr("any(error IS NULL) AS is_sent")
    )
    outcome_sql = "CASE WHEN is_sent THEN 'sent' WHEN is_wanted THEN 'failed' ELSE 'cancelled' END AS outcome"
    status = messages.join(attempts, "message_id", "left")
    return checkpoint(
        status.selectExpr(
            "message_id",
            *SUBSCRIPTION_KEY,
            outcome_sql,
            "int(coalesce(n, 0)) AS attempts",
            "report_date",
        )
    )
