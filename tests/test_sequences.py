"""Check that time-series results do not depend on partition boundaries."""

from datetime import timedelta

from skyledger.operators import probes, timelines
from skyledger.plans import monitoring, monitoring_sql
from tests.builders import make_timestamp, make_forecast, make_df, make_probe, settings
from tests.comparing import assert_tables_equal, collect_sorted_rows, run_sql

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "60",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_outages_match_reference_sql_with_many_partitions(spark, awkward):
    with settings(spark, MANY_PARTITIONS_CONF):
        assert_tables_equal(
            monitoring.feed_outages(spark, awkward),
            run_sql(monitoring_sql.FEED_OUTAGES, awkward),
        )


def test_probes_with_same_timestamp_are_ordered_by_id(spark):
    tied_probes = [
        make_probe(probe_id, make_timestamp(), status=200 if probe_id == 700 else 500)
        for probe_id in range(1000)
    ]

    with settings(spark, MANY_PARTITIONS_CONF):
        actual = collect_sorted_rows(
            probes.find_outages(make_df(spark, "feed_probes", tied_probes)),
            "first_probe_id",
            "failures",
            "recovered_at",
        )

    assert actual == [(0, 700, make_timestamp()), (701, 299, None)]


def test_month_of_rain_yields_one_spell_full_rolling_windows_and_no_hourly_gaps(spark):
    times = [make_timestamp(day=1) + timedelta(hours=3 * i) for i in range(240)]
    history = make_df(
        spark,
        "forecast_history",
        [make_forecast(dates=time, rain_3h=0.1) for time in times],
    )

    assert collect_sorted_rows(timelines.rain_spells(history)) == [
        (1, times[0], times[-1], 240, 24.0, 0.1, times[0])
    ]
    assert collect_sorted_rows(timelines.compute_rolling_24h_metrics(history))[8:] == [
        (1, time, 8, 0.8, 0.0) for time in times[8:]
    ]
    expected_hours = [(times[0] + timedelta(hours=i),) for i in range(3 * 239 + 1)]
    assert (
        collect_sorted_rows(timelines.hourly_temperatures(history), "hour_start")
        == expected_hours
    )
