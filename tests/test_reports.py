"""Tests for report row selection rules."""

import json
from collections import Counter
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from skyledger.operators import reports
from skyledger.operators.subscriptions import Audience
from skyledger.plans import reporting, reporting_sql
from skyledger.sources.tables import InputTables
from tests.builders import (
    make_timestamp,
    make_forecast,
    make_location,
    make_single_subscriber_tables,
    write_tables,
)
from tests.comparing import collect_sorted_rows, run_sql


@pytest.fixture
def two_of_three_places(tmp_path) -> str:
    """Subscribe user 1 to locations 1 and 2. Location 2 was fetched later, in the same second as location 3."""
    retrieval_times = {1: "00:10", 2: "00:20", 3: "00:20"}
    return write_tables(
        tmp_path,
        locations=[make_location(location_id) for location_id in retrieval_times],
        user_detail=make_single_subscriber_tables()["user_detail"],
        user_location=[
            {"user_id": 1, "location_id": location_id, "is_activated": 1}
            for location_id in (1, 2, 2)
        ],
        forecast_history=[
            make_forecast(location_id=location_id, retrieval_time=make_timestamp(time))
            for location_id, time in retrieval_times.items()
        ],
    )


def test_subscribers_get_latest_forecast_per_subscribed_location(
    spark, two_of_three_places
):
    assert collect_sorted_rows(
        reporting.today_detail(spark, two_of_three_places), "location_id"
    ) == [(1,), (2,)]


def test_named_user_outlook_selects_latest_retrieval_across_locations(
    spark, two_of_three_places
):
    report = reporting.named_user_outlook(
        spark, two_of_three_places, user_name="Ash", country="Norland"
    )

    assert collect_sorted_rows(report, "location_id") == [(2,), (3,)]


@pytest.mark.parametrize(
    ("user_name", "country", "pairs"),
    [("Ash", "Norland", 2), ("ash", None, 0), (None, "Norland ", 0), ("", None, 0)],
)
def test_user_and_country_filters_match_exactly(
    spark, two_of_three_places, user_name, country, pairs
):
    for job in (reporting.active_subscriptions, reporting.today_detail):
        assert (
            job(
                spark, two_of_three_places, user_name=user_name, country=country
            ).count()
            == pairs
        )


def test_report_keeps_ties_and_filters_to_exact_slot_times_on_report_date(
    spark, tmp_path
):
    times = [
        make_timestamp("07:00", 21),
        make_timestamp("07:00", 21),
        make_timestamp("07:00:01", 21),
        make_timestamp("02:00", 21),
        make_timestamp("07:00", 20),
    ]
    history = [make_forecast(dates=time) for time in times]
    history.append(
        make_forecast(
            dates=make_timestamp("07:00", 21), retrieval_time=make_timestamp("00:29:59")
        )
    )
    data_dir = write_tables(
        tmp_path, forecast_history=history, **make_single_subscriber_tables()
    )

    report = reporting.today_detail(spark, data_dir, day=date(2024, 1, 21))

    assert (
        collect_sorted_rows(report, "dates", "retrieval_time")
        == [(make_timestamp("07:00", 21), make_timestamp("00:30"))] * 2
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_sharding_skewed_locations_preserves_join_results(spark, sample, how):
    tables = InputTables(spark, sample)
    unsharded = Audience.of(tables)
    sharded = replace(unsharded, subscribers_per_shard=5)
    per_location = tables.history.filter(
        "dates = TIMESTAMP_NTZ '2024-01-24 07:00:00'"
    ).select("location_id", "pop")

    assert collect_sorted_rows(
        sharded.fan_out(per_location, how=how)
    ) == collect_sorted_rows(unsharded.fan_out(per_location, how=how))


@pytest.mark.parametrize("differing", [1, 6000])
def test_tied_rows_in_skewed_slot_are_distributed_across_tasks(
    spark, tmp_path, differing
):
    tied_rows = [make_forecast(humidity=i % differing) for i in range(6000)]
    history = [
        make_forecast(dates=make_timestamp("10:00")),
        *tied_rows,
        make_forecast(dates=make_timestamp("04:00")),
    ]
    tables = InputTables(
        spark,
        write_tables(
            tmp_path, forecast_history=history, **make_single_subscriber_tables()
        ),
    )

    report = reports.build_subscriber_reports(
        tables.history, ["humidity"], Audience.of(tables)
    )
    actual = report.select(
        "dates", "humidity", spark_partition_id().alias("task")
    ).collect()

    assert [row.dates for row in actual] == sorted(row["dates"] for row in history)
    assert Counter(row.humidity for row in actual) == Counter(
        row["humidity"] for row in history
    )
    assert max(Counter(row.task for row in actual).values()) < len(history) / 3


def flatten_document(document: dict):
    city = document["city"]
    for item in document["list"]:
        main, wind, [weather] = item["main"], item["wind"], item["weather"]
        yield (
            city["id"],
            datetime(1970, 1, 1) + timedelta(seconds=item["dt"] + city["timezone"]),
            *map(main.get, ["temp", "feels_like", "temp_min", "temp_max"]),
            *map(main.get, ["pressure", "sea_level", "grnd_level", "humidity"]),
            *map(weather.get, ["main", "description"]),
            item["clouds"].get("all"),
            *map(wind.get, ["speed", "deg", "gust"]),
            *map(item.get, ["visibility", "pop"]),
            item["rain"]["3h"] if "rain" in item else None,
            city["timezone"],
        )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_published_documents_round_trip_to_current_forecasts(
    request, spark, out_dir, tables
):
    data_dir = request.getfixturevalue(tables)

    published = reporting.publish_current_json(
        spark, data_dir, out_dir=out_dir
    ).collect()

    lines = [
        line
        for path in Path(out_dir).glob("exports/current_json/*.txt")
        for line in path.read_bytes().splitlines()
    ]
    assert sorted(lines) == sorted(row.document.encode() for row in published)
    actual = Counter()
    for row in published:
        document = json.loads(row.document)
        forecasts = list(flatten_document(document))
        times = [values[1] for values in forecasts]
        assert times == sorted(times)
        assert (row.slots, document["cnt"]) == (len(times), len(times))
        assert (row.location_id, row.first_dates, row.last_dates) == (
            forecasts[0][0],
            times[0],
            times[-1],
        )
        actual.update(forecasts)
    expected = run_sql(reporting_sql.PUBLISHED_FORECASTS, data_dir).to_pylist()
    assert actual == Counter(tuple(row.values()) for row in expected)
