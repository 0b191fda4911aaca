"""Check that partition sizes stay bounded even when the entire history is in one Parquet row group."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from skyledger import runtime
from skyledger.operators.revisions import current_forecasts
from skyledger.sources.tables import InputTables
from tests.builders import make_timestamp, make_forecast, make_location, write_tables
from tests.comparing import collect_sorted_rows
from tests.jobs import JOBS

TEST_ROWS_PER_TASK = 100
JOBS_BY_SLOT = [
    "daily_weather_summary",
    "daily_low_high",
    "hourly_temperatures",
    "forecast_at_horizons",
    "lead_time_drift",
    "rain_probability_reliability",
    "condition_revision_matrix",
    "most_revised_slots",
    "feed_agreement",
    "temperature_correction_model",
    "rain_probability_model",
    "suspect_fetch_scores",
    "load_audit",
    "pivot_day_slots",
    "merge_current_forecasts",
    "rain_spells",
    "rolling_rain_24h",
    "approx_measure_quantiles",
    "forecast_as_of",
    "revision_intervals",
    "location_weather_clusters",
    "country_day_rollup",
    "utc_map_grid",
    "blended_revisions",
    "compact_history",
    "rain_systems",
]


@pytest.fixture(autouse=True)
def small_shares(monkeypatch):
    monkeypatch.setattr(runtime, "STORED_BYTES_PER_TASK", 4096)
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", TEST_ROWS_PER_TASK, raising=False)


@pytest.fixture
def session(spark):
    """Create an isolated session so that config changes do not affect other tests."""
    return spark.newSession()


class PlanCaptured(Exception):
    """Raised to abort a job at its first write or checkpoint, with the DataFrame as its argument."""


def make_revisions(num_locations: int) -> list[dict]:
    times = [
        make_timestamp("00:30", 19) + timedelta(seconds=second) for second in range(4)
    ]
    return [
        make_forecast(location_id=location_id, retrieval_time=time)
        for time in times
        for location_id in range(num_locations)
    ]


def get_max_partition_rows(df: DataFrame) -> int:
    return max(count for _, count in df.groupBy(spark_partition_id()).count().collect())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS_BY_SLOT)
def test_history_scan_is_repartitioned_before_sort_or_aggregate(
    session, tmp_path, monkeypatch, name
):
    def capture_and_abort(df: DataFrame):
        raise PlanCaptured(df)

    monkeypatch.setattr(
        DataFrameWriter, "__init__", lambda _, df: capture_and_abort(df)
    )
    monkeypatch.setattr(type(session.range(0)), "checkpoint", capture_and_abort)
    data_dir = write_tables(
        tmp_path, forecast_history=make_revisions(100), locations=[make_location()]
    )

    with pytest.raises(PlanCaptured) as exc_info:
        capture_and_abort(JOBS[name](session, data_dir))

    plan_nodes = re.findall(
        r"Exchange|Sort|Aggregate|FileScan parquet \[[^]]*dates#",
        get_executed_plan(*exc_info.value.args),
    )
    assert {
        parent
        for parent, node in zip(plan_nodes, plan_nodes[1:])
        if node.startswith("FileScan")
    } == {"Exchange"}


@pytest.mark.parametrize("places", [250, 1000])
def test_larger_row_group_increases_partition_count_not_size(session, tmp_path, places):
    repartitioned_df = InputTables(
        session, write_tables(tmp_path, forecast_history=make_revisions(places))
    ).history_by_slot

    assert repartitioned_df.rdd.getNumPartitions() == 4 * places // TEST_ROWS_PER_TASK
    assert get_max_partition_rows(repartitioned_df) <= 2 * TEST_ROWS_PER_TASK


def test_repartitioning_by_slot_adds_no_extra_shuffle_and_preserves_column_pruning(
    session, tmp_path
):
    tables = InputTables(
        session, write_tables(tmp_path, forecast_history=make_revisions(100))
    )

    plan = get_executed_plan(current_forecasts(tables.history_by_slot, ["temp_min"]))

    assert plan.count("Exchange") == 1
    assert "temp_max" not in plan
