"""Tests for stored tables, the database and the shared directory."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from skyledger import intake, runtime
from skyledger.operators.revisions import with_forecast_date
from skyledger.schemas import DATE, HISTORY_SCHEMA, build_struct
from skyledger.sources import files
from skyledger.sources.tables import InputTables
from skyledger.sources.warehouse import Warehouse
from tests.builders import make_timestamp, make_forecast, make_df, write_tables
from tests.comparing import collect_sorted_rows


def test_append_history_deduplicates_unless_skip_existing_is_false(
    spark, tmp_path, out_dir
):
    inputs = InputTables(
        spark, write_tables(tmp_path, forecast_history=[make_forecast(humidity=1)])
    )
    history = Warehouse(spark, out_dir).history(inputs)
    batch = [
        make_forecast(humidity=2),
        make_forecast(location_id=2, humidity=3),
        make_forecast(location_id=2, humidity=4),
    ]

    intake.append_history(make_df(spark, "forecast_history", batch), history)
    assert collect_sorted_rows(history.read(), "humidity") == [(1,), (4,)]

    intake.append_history(
        make_df(spark, "forecast_history", batch), history, skip_existing=False
    )
    assert collect_sorted_rows(history.read(), "humidity") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (4,),
    ]


def test_append_does_not_commit_task_output_left_by_killed_write(spark, out_dir):
    history = Warehouse(spark, out_dir).history()
    batch = make_df(spark, "forecast_history", [make_forecast()])
    # Simulate the task output Hadoop leaves behind if the process dies before the job commits.
    batch.write.parquet(
        f"{history.path}/_temporary/0/task_202401200000_0001_m_000000/forecast_date=2024-01-20"
    )

    intake.append_history(batch, history)

    assert history.read().count() == 1


def test_snapshot_update_replaces_only_target_partitions_and_isolates_readers(
    spark, out_dir
):
    def make_daily_forecasts(humidity: int, *days: int):
        forecasts = [
            make_forecast(dates=make_timestamp(day=day), humidity=humidity)
            for day in days
        ]
        return with_forecast_date(make_df(spark, "forecast_history", forecasts))

    table = Warehouse(spark, out_dir).snapshot_table(
        "days", build_struct(HISTORY_SCHEMA, forecast_date=DATE)
    )
    assert table.updates() == 0
    table.replace(make_daily_forecasts(1, 18, 19, 20))
    old_snapshot_df = table.read()
    unchanged_files = table.read([date(2024, 1, 18)]).inputFiles()

    table.replace(make_daily_forecasts(2, 19), [date(2024, 1, 19), date(2024, 1, 20)])

    assert collect_sorted_rows(table.read(), "dates", "humidity") == [
        (make_timestamp(day=18), 1),
        (make_timestamp(day=19), 2),
    ]
    assert collect_sorted_rows(old_snapshot_df, "humidity") == [(1,)] * 3
    assert table.read([date(2024, 1, 18)]).inputFiles() == unchanged_files
    assert [Path(path).name for path in table.superseded()] == [
        "day=2024-01-19",
        "day=2024-01-20",
    ]
    assert table.updates() == 2


def test_atomic_create_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "version.json")
    files.create_atomically(spark, path, b"first")

    with pytest.raises(FileExistsError):
        files.create_atomically(spark, path, b"second")
    assert files.read_text(spark, path) == "first"


def test_warehouse_defaults_to_unique_directory_under_checkpoint_dir(spark):
    first_dir = Warehouse(spark).folder
    second_dir = Warehouse(spark).folder

    assert first_dir != second_dir
    assert str(Path(first_dir).parent) == spark.conf.get("spark.checkpoint.dir")


def test_compaction_scales_shuffle_partitions_with_total_layer_size(
    spark, out_dir, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    changes = with_forecast_date(
        make_df(session, "forecast_history", [make_forecast()])
    )
    table = Warehouse(session, out_dir).delta_table(
        "slots", changes.schema, lambda layers: layers.distinct()
    )
    table.add(changes)
    table.add(changes)
    monkeypatch.setattr(
        runtime,
        "STORED_BYTES_PER_TASK",
        runtime.estimate_size_bytes(table.layers.read()) // 4,
    )

    table.compact()

    assert int(session.conf.get("spark.sql.shuffle.partitions")) >= 4
    assert collect_sorted_rows(table.layers.read()) == collect_sorted_rows(changes)
