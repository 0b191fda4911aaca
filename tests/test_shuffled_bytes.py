"""Check that the daily run shuffles no response bodies, HTML or undisplayed measures. All data is synthetic."""

from pyspark.sql.functions import col

from skyledger import runtime
from skyledger.operators import digest
from skyledger.plans import digests
from skyledger.sources.service import ReplayService, ForecastRequest
from skyledger.sources.tables import InputTables
from skyledger.sources.warehouse import Warehouse
from tests.builders import (
    make_timestamp,
    make_forecast,
    make_df,
    make_location,
    make_response,
    settings,
    write_tables,
)
from tests.comparing import collect_sorted_rows


def test_undisplayed_slots_keep_only_values_needed_for_lows_and_highs(
    spark, tmp_path, out_dir
):
    day = make_timestamp().date()
    undisplayed_slot = make_timestamp("13:00", 21)
    history = [
        make_forecast(),
        make_forecast(dates=make_timestamp("07:00", 21)),
        make_forecast(dates=undisplayed_slot, feels_like=280.0, temp_min=250.0),
        make_forecast(dates=undisplayed_slot, feels_like=281.0, temp_min=240.0),
    ]
    tables = InputTables(spark, write_tables(tmp_path, forecast_history=history))

    latest_df = digests._ingest_and_get_latest(tables, Warehouse(spark, out_dir), day)

    assert collect_sorted_rows(latest_df, "dates", "humidity") == [
        (make_timestamp("07:00"), 60),
        (make_timestamp("07:00", 21), 60),
        *[(undisplayed_slot, None)] * 2,
    ]
    actual, expected = (
        collect_sorted_rows(
            digest.render_digests(digest.select_current_digest_rows(df, day))
        )
        for df in (latest_df, tables.history)
    )
    assert len(actual) == 1 and actual == expected


def test_replay_returns_one_row_per_request_with_single_duplicate_or_missing_responses(
    spark,
):
    recorded = [
        make_response(location_id, f"body {location_id}", location_id=location_id)
        for location_id in (1, 2, 2, 3, 5)
    ]
    service = ReplayService(
        make_df(spark, "slot_responses", recorded), make_timestamp().date(), 1
    )

    responses_df = service.answer(
        make_df(
            spark,
            "locations",
            [make_location(location_id) for location_id in (1, 2, 3, 3, 4)],
        ),
        ForecastRequest("slot"),
    )

    expected = [(1, "body 1"), (2, "body 2"), (3, "body 3"), (3, "body 3"), (4, None)]
    assert collect_sorted_rows(responses_df, "location_id", "body") == expected


def test_html_is_not_shuffled_when_due_message_ids_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(runtime, "MOST_BROADCAST_KEYS", 2)
    outbox_df = spark.range(10).selectExpr("string(id) AS message_id", "'page' AS html")
    delivery_log_df = spark.range(10).selectExpr(
        "string(id) AS message_id", "id > 0 AS is_due"
    )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        due_df = digests._get_due_messages(outbox_df, delivery_log_df, col("is_due"))
        plan = due_df._jdf.queryExecution().executedPlan().toString()

    assert "hashpartitioning" not in plan
    assert collect_sorted_rows(due_df, "message_id") == [
        (str(i),) for i in range(1, 10)
    ]
