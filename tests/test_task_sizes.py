"""Check that a larger history increases the task count rather than the data per task."""

import uuid
from pathlib import Path

import pytest

from skyledger import runtime
from tests.builders import make_timestamp, make_forecast, make_location, write_tables
from tests.jobs import JOBS

NUM_PARTITIONS = 6
SORTING_JOBS = [
    "daily_weather_summary",
    "rain_spells",
    "rolling_rain_24h",
    "approx_measure_quantiles",
    "forecast_as_of",
    "revision_intervals",
    "compact_history",
    "rain_systems",
    "location_weather_clusters",
    "country_day_rollup",
    "utc_map_grid",
    "blended_revisions",
    "merge_current_forecasts",
]


@pytest.fixture
def one_task_session(spark):
    """Create a session that defaults to a single partition for scans and shuffles."""
    session = spark.newSession()
    for setting in (
        "shuffle.partitions",
        "files.minPartitionNum",
        "files.openCostInBytes",
    ):
        session.conf.set(f"spark.sql.{setting}", 1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.mark.parametrize("name", SORTING_JOBS)
def test_history_is_scanned_and_shuffled_in_fixed_size_partitions(
    one_task_session, tmp_path, monkeypatch, name
):
    history = [
        make_forecast(
            location_id=location_id,
            retrieval_time=make_timestamp("00:30", 19),
            rain_3h=1.0,
        )
        for location_id in range(50)
    ]
    data_dir = write_tables(
        tmp_path, forecast_history=history, locations=[make_location()]
    )
    size_bytes = sum(
        file.stat().st_size
        for file in Path(data_dir, "forecast_history.parquet").iterdir()
    )
    monkeypatch.setattr(runtime, "STORED_BYTES_PER_TASK", size_bytes // NUM_PARTITIONS)
    sc = one_task_session.sparkContext
    job_group_id = uuid.uuid4().hex

    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        assert JOBS[name](one_task_session, data_dir).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages = filter(
        None,
        map(
            tracker.getStageInfo,
            {stage_id for job in jobs for stage_id in job.stageIds},
        ),
    )
    assert sum(stage.numCompletedTasks >= NUM_PARTITIONS for stage in stages) >= 2
    assert (
        int(one_task_session.conf.get("spark.sql.shuffle.partitions")) >= NUM_PARTITIONS
    )
    assert (
        one_task_session.read.parquet(
            f"{data_dir}/forecast_history.parquet"
        ).rdd.getNumPartitions()
        >= NUM_PARTITIONS
    )
