"""Check that streams ingest files that arrive between runs, no matter how late their rows are."""

import os
import shutil
import time
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from skyledger.functions.clock import timestamp_ntz_literal
from skyledger.operators.probes import match_clearances
from skyledger.plans import streams
from skyledger.runtime import checkpoint
from skyledger.streaming.forecasts import CurrentSlotsSink
from skyledger.streaming.runner import StreamRun
from tests.builders import (
    make_arrow_table,
    make_timestamp,
    daily_payload,
    to_epoch_seconds,
    make_forecast,
    make_df,
    make_single_subscriber_tables,
    make_probe,
    make_response,
    settings,
    write_tables,
)
from tests.comparing import assert_tables_equal, collect_sorted_rows, run_sql
from tests.jobs import JOBS, SQL_BY_JOB


def test_newer_revision_can_raise_daily_low_and_stale_revision_is_ignored(
    spark, tmp_path, out_dir
):
    def ingest_and_collect(day: int, temp_min: float, rain: float) -> list[tuple]:
        row = make_forecast(
            retrieval_time=make_timestamp(day=day), temp_min=temp_min, rain_3h=rain
        )
        data_dir = write_tables(tmp_path, forecast_history=[row])
        os.utime(
            max(tmp_path.glob("forecast_history.parquet/*")),
            (0, to_epoch_seconds(make_timestamp(day=day))),
        )
        return collect_sorted_rows(
            streams.stream_daily_low_high(spark, data_dir, out_dir=out_dir),
            "slots",
            "low_k",
            "rain_mm",
        )

    assert ingest_and_collect(18, 270.0, 9.0) == [(1, 270.0, 9.0)]
    assert ingest_and_collect(19, 280.0, 1.0) == [(1, 280.0, 1.0)]
    assert ingest_and_collect(1, 250.0, 50.0) == [(1, 280.0, 1.0)]
    assert len(list(tmp_path.glob("out/progress/*/commits/[0-9]"))) == 3


def count_stored_rows(directory: str) -> int:
    return sum(
        pq.read_metadata(path).num_rows
        for path in Path(directory).rglob("part-*.parquet")
    )


def make_fetch_rows(location_id: int, fetch_index: int) -> dict[str, list[dict]]:
    """Build the rows that one fetch of a location adds to each input table."""
    retrieval_time = make_timestamp("00:30") + timedelta(hours=fetch_index)
    row_id = 1000 * fetch_index + location_id
    slots = [make_timestamp("01:00") + timedelta(hours=3 * slot) for slot in range(40)]
    response = make_response(
        row_id,
        daily_payload(location_id),
        location_id=location_id,
        retrieval_time=retrieval_time,
    )
    return {
        "forecast_history": [
            make_forecast(
                location_id=location_id,
                dates=slot,
                rain_3h=20.0,
                retrieval_time=retrieval_time,
            )
            for slot in slots
        ],
        "slot_responses": [response],
        "daily_responses": [response],
        "feed_probes": [make_probe(row_id, retrieval_time, location_id=location_id)],
    }


@pytest.mark.parametrize(
    ("job", "written"),
    [
        (streams.stream_latest, 40),
        (streams.stream_daily_latest, 8),
        (streams.stream_daily_low_high, 40 + 5),
        (streams.stream_subscriber_alerts, 0),
        (streams.stream_probe_sessions, 1 + 1),
        (streams.stream_probe_match, 1 + 1),
    ],
)
def test_small_batch_writes_only_incremental_rows(
    spark, tmp_path, out_dir, job, written
):
    fetches = [make_fetch_rows(location_id, 0) for location_id in range(50)]
    backlog = {
        name: [row for fetch in fetches for row in fetch[name]] for name in fetches[0]
    }
    job(
        spark,
        write_tables(tmp_path, **backlog, **make_single_subscriber_tables()),
        out_dir=out_dir,
    )
    initial_count = count_stored_rows(out_dir)

    job(spark, write_tables(tmp_path, **make_fetch_rows(1, 1)), out_dir=out_dir)

    assert count_stored_rows(out_dir) - initial_count == written


@pytest.mark.parametrize(
    "name",
    [
        "stream_daily_low_high",
        "stream_feed_health",
        "stream_probe_sessions",
        "merge_current_forecasts",
    ],
)
def test_compaction_between_batches_preserves_results(
    spark, awkward, monkeypatch, name
):
    monkeypatch.setattr("skyledger.sources.stores.MOST_LAYERS", 1)

    assert_tables_equal(JOBS[name](spark, awkward), run_sql(SQL_BY_JOB[name], awkward))


def test_probes_are_not_double_counted_after_checkpoint_loss(spark, tmp_path, out_dir):
    streams.stream_feed_health(
        spark,
        write_tables(tmp_path, feed_probes=[make_probe(1, make_timestamp())]),
        out_dir=out_dir,
    )
    restored_dir = shutil.copytree(
        out_dir, f"{out_dir}-restored", ignore=shutil.ignore_patterns("progress")
    )

    data_dir = write_tables(tmp_path, feed_probes=[make_probe(2, make_timestamp())])

    assert (
        collect_sorted_rows(
            streams.stream_feed_health(spark, data_dir, out_dir=restored_dir), "probes"
        )
        == [(2,)] * 4
    )


def test_skewed_responses_with_same_timestamp_are_matched_across_tasks(spark):
    skewed_df = spark.range(0, 8000, numPartitions=8).select(
        col("id").alias("response_id"),
        lit(1).alias("location_id"),
        timestamp_ntz_literal(make_timestamp()).alias("retrieval_time"),
    )
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }

    with settings(spark, large_input_conf):
        matches = match_clearances(
            checkpoint(skewed_df),
            make_df(spark, "feed_probes", [make_probe(7, make_timestamp())]),
        )
        actual = collect_sorted_rows(
            matches.select("probe_id", spark_partition_id().alias("task"))
        )

    assert [probe_id for probe_id, _ in actual] == [7] * 8000
    assert max(Counter(actual).values()) <= 2000


def test_late_probe_merges_two_sessions_across_midnight(spark, tmp_path, out_dir):
    def ingest_and_collect(*probes: dict) -> list[tuple]:
        sessions = streams.stream_probe_sessions(
            spark, write_tables(tmp_path, feed_probes=probes), out_dir=out_dir
        )
        return collect_sorted_rows(sessions, "first_probe", "probes", "wait_seconds")

    failed_probe = make_probe(1, make_timestamp("23:55", 19), status=None)
    successful_probe = make_probe(2, make_timestamp("00:05"))
    assert ingest_and_collect(failed_probe, successful_probe) == [
        (make_timestamp("23:55", 19), 1, None),
        (make_timestamp("00:05"), 1, 0),
    ]
    assert ingest_and_collect(
        make_probe(3, make_timestamp("00:00"), status=500), failed_probe
    ) == [(make_timestamp("23:55", 19), 3, 600)]


def test_late_probe_matches_previously_ingested_response(spark, tmp_path, out_dir):
    def ingest_and_collect(**tables: list[dict]) -> list[tuple]:
        matches = streams.stream_probe_match(
            spark, write_tables(tmp_path, **tables), out_dir=out_dir
        )
        return collect_sorted_rows(matches, "response_id", "probe_id", "lag_seconds")

    assert ingest_and_collect(
        slot_responses=[make_response(1, "", retrieval_time=make_timestamp("00:02"))]
    ) == [(1, None, None)]
    assert ingest_and_collect(
        feed_probes=[
            make_probe(5, make_timestamp("23:57", 19)),
            make_probe(6, make_timestamp("00:02:01")),
        ]
    ) == [(1, 5, 300)]


def test_single_file_table_is_ingested_once_in_multiple_batches(
    spark, sample, tmp_path
):
    first_result, second_result = (
        collect_sorted_rows(
            streams.stream_feed_health(spark, sample, out_dir=str(tmp_path))
        )
        for _ in range(2)
    )

    assert first_result == second_result
    assert len(list(tmp_path.glob("progress/*/commits/[0-9]"))) == 3


def test_single_file_table_is_reingested_when_file_is_replaced(
    spark, tmp_path, out_dir
):
    for count in (1, 2):
        table = make_arrow_table(
            "feed_probes",
            [make_probe(probe_id, make_timestamp()) for probe_id in range(count)],
        )
        pq.write_table(table, tmp_path / "feed_probes.parquet")

        windows = streams.stream_feed_health(spark, str(tmp_path), out_dir=out_dir)

        assert collect_sorted_rows(windows, "probes") == [(count,)] * 4


def test_running_stream_keeps_sink_readable_as_files_arrive(spark, tmp_path, out_dir):
    run = StreamRun(spark, write_tables(tmp_path), out_dir, every="100 milliseconds")
    sink = CurrentSlotsSink(run.warehouse)
    query = run.start(run.read("forecast_history"), sink)
    try:
        for humidity in (1, 2):
            batch_df = make_df(
                spark, "forecast_history", [make_forecast(humidity=humidity)]
            )
            batch_df.write.parquet(run.tables.path("forecast_history"), mode="append")
            deadline = time.monotonic() + 120
            while collect_sorted_rows(sink.read(), "humidity") != [(humidity,)]:
                assert not query.awaitTermination(0.5) and time.monotonic() < deadline
    finally:
        query.stop()
