"""Tests for CSV dialects, exports and bulk loading. Malformed lines are synthetic test data."""

import csv
import os
from itertools import groupby, product
from pathlib import Path

import pytest
from skyledger.plans import reporting
from skyledger.schemas import HISTORY_SCHEMA
from skyledger.sources import csv_files
from tests.builders import (
    make_timestamp,
    make_forecast,
    make_df,
    make_single_subscriber_tables,
    settings,
    write_tables,
)
from tests.comparing import collect_sorted_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def list_exported_files(out_dir: str, export_name: str) -> list[Path]:
    return sorted(Path(out_dir, "exports", export_name).glob("*.csv"))


def read_exported_records(out_dir: str, export_name: str) -> list[dict]:
    records = []
    for path in list_exported_files(out_dir, export_name):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


@pytest.mark.parametrize(
    ("write", "read"),
    [
        (csv_files.write_clean_csv, csv_files.read_clean_csv),
        (csv_files.export_result_csv, csv_files.read_result_csv),
    ],
)
def test_special_character_combinations_round_trip(spark, out_dir, write, read):
    texts = [
        None,
        *(
            "".join(chars)
            for length in range(5)
            for chars in product('a ,"\\\r\n\0', repeat=length)
        ),
    ]
    history_df = make_df(
        spark,
        "forecast_history",
        [make_forecast(weather_description=text) for text in texts],
    )

    write(history_df, out_dir)

    assert collect_sorted_rows(
        read(spark, out_dir, HISTORY_SCHEMA)
    ) == collect_sorted_rows(history_df)


def test_result_csv_uses_two_decimals_and_crlf_and_is_overwritten_on_rerun(
    spark, tmp_path, out_dir
):
    data_dir = write_tables(
        tmp_path, forecast_history=[make_forecast()], **make_single_subscriber_tables()
    )
    reporting.today_detail(spark, data_dir, out_dir=out_dir)
    newer_forecast = make_forecast(
        temperature=286.6,
        weather_description='a, "b"',
        humidity=None,
        retrieval_time=make_timestamp("01:02:03"),
    )
    write_tables(tmp_path, forecast_history=[newer_forecast])

    reporting.today_detail(spark, data_dir, out_dir=out_dir)

    parts = [
        path.read_bytes().split(b"\r\n", 1)
        for path in list_exported_files(out_dir, "today_detail")
    ]
    headers, records = zip(*parts)
    assert {*headers} == {
        b"user_id,location_id,temperature,weather_description,humidity,dates,retrieval_time"
    }
    assert (
        b"".join(records)
        == b'1,1,286.60,"a, ""b""",,2024-01-20 07:00:00,2024-01-20 01:02:03\r\n'
    )
    inferred_df = csv_files.read_result_csv(spark, f"{out_dir}/exports/today_detail")
    assert collect_sorted_rows(inferred_df, "user_id", "temperature") == [(1, 286.6)]


def test_exported_rows_are_contiguous_and_sorted_by_time_per_user_location(
    spark, sample, out_dir
):
    with settings(spark, NO_COALESCE_CONF):
        reporting.five_day_outlook(spark, sample, out_dir=out_dir)

    records = read_exported_records(out_dir, "five_day_outlook")
    groups = [
        (key, [record["dates"] for record in group])
        for key, group in groupby(
            records, lambda record: (record["user_id"], record["location_id"])
        )
    ]
    assert len(list_exported_files(out_dir, "five_day_outlook")) > 1
    assert len(groups) == len(dict(groups))
    assert all(timestamps == sorted(timestamps) for _, timestamps in groups)


def test_single_user_export_is_sorted_by_time(spark, sample, out_dir):
    with settings(spark, NO_COALESCE_CONF):
        reporting.named_user_today_detail(spark, sample, out_dir=out_dir)

    timestamps = [
        record["dates"]
        for record in read_exported_records(out_dir, "named_user_today_detail")
    ]
    assert len(set(timestamps)) == 8
    assert timestamps == sorted(timestamps)


def test_ordered_export_sorts_by_position_and_splits_skewed_keys_across_files(
    spark, tmp_path, out_dir
):
    for batch in range(4):
        write_tables(
            tmp_path,
            forecast_history=[
                make_forecast(dates=make_timestamp(f"{6 * batch:02d}:00"))
            ]
            + [make_forecast()] * 249,
        )

    with settings(spark, {"spark.sql.files.minPartitionNum": "4"}):
        reporting.ordered_result_export(spark, str(tmp_path), out_dir=out_dir)

    records = read_exported_records(out_dir, "ordered_history")
    assert [int(record["position"]) for record in records] == list(range(1, 1001))
    assert records == sorted(records, key=lambda record: record["dates"])
    line_counts = [
        len(path.read_bytes().splitlines())
        for path in list_exported_files(out_dir, "ordered_history")
    ]
    assert max(line_counts) < 300
