"""Check physical plans for scalability problems that run times on small tables would not reveal."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from skyledger.operators import payloads, revisions, slot_times
from skyledger.sources.stores import overwrite_parquet
from skyledger.sources.tables import InputTables
from tests.builders import make_timestamp, settings
from tests.comparing import collect_sorted_rows
from tests.jobs import JOBS


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "render_digests",
        "extended_outlook",
        "user_day_overview",
        "slot_calendar_gaps",
        "latest_forecasts",
        "load_audit",
        "location_freshness",
        "feed_health_daily",
        "feed_outages",
        "most_revised_slots",
        "country_day_rollup",
        "rain_spells",
        "hourly_temperatures",
        "approx_condition_reach",
    ],
)
def test_large_input_plans_avoid_single_partitions_nested_loops_and_python_udfs(
    spark, sample, plan_of, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(JOBS[name](spark, sample))

    assert not re.findall(
        "SinglePartition|CartesianProduct|NestedLoop|Python|Pandas", plan
    )
    # Only top-N results may be broadcast, since their size is bounded.
    broadcast_inputs = re.findall(
        r"BroadcastExchange \(\d+\)\W+(?:Filter \(\d+\)\W+)?(\w+)", plan
    )
    assert set(broadcast_inputs) <= {"TakeOrderedAndProject"}


@pytest.mark.parametrize(
    "name",
    [
        "daily_digest_run",
        "fetch_slot_feed",
        "today_detail",
        "merge_current_forecasts",
        "stream_latest",
    ],
)
def test_expensive_job_steps_avoid_single_partitions_nested_loops_and_python_udfs(
    spark, awkward, monkeypatch, name
):
    plans, df_class = [], type(spark.range(0))
    original_init = DataFrameWriter.__init__
    original_checkpoint = df_class.checkpoint

    def record_plan(df: DataFrame) -> DataFrame:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda writer, df: original_init(writer, record_plan(df)),
    )
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: original_checkpoint(record_plan(df))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        record_plan(JOBS[name](spark, awkward))

    assert len(plans) > 1
    assert not re.findall(
        "SinglePartition|CartesianProduct|NestedLoop|Python|Pandas", "".join(plans)
    )


def test_current_forecasts_limits_groups_before_single_shuffle_and_prunes_columns(
    spark, sample, plan_of
):
    plan = plan_of(
        revisions.current_forecasts(InputTables(spark, sample).history, ["temp_min"])
    )

    assert re.findall(r"^\(\d+\) (WindowGroupLimit|Exchange)", plan, re.MULTILINE) == [
        "WindowGroupLimit",
        "Exchange",
        "WindowGroupLimit",
    ]
    assert "temp_max" not in plan


def test_flattening_parses_each_body_once_without_shuffle(spark, sample, plan_of):
    flattened_df = payloads.flatten_slots(
        payloads.judge_slot_responses(InputTables(spark, sample).read("slot_responses"))
    )

    plan = plan_of(flattened_df.where("humidity > 50 AND location_id > 0"))

    assert plan.count("parseJson") == 1
    assert "Exchange" not in plan


def test_date_partitioned_history_is_pruned_without_changing_reports(
    spark, awkward, tmp_path, plan_of
):
    unpartitioned = InputTables(spark, awkward)
    overwrite_parquet(
        revisions.with_forecast_date(unpartitioned.history),
        str(tmp_path / "forecast_history.parquet"),
        ["forecast_date"],
    )
    for name in ("locations", "user_detail", "user_location"):
        (tmp_path / f"{name}.parquet").symlink_to(unpartitioned.path(name))

    plan = plan_of(
        slot_times.filter_outlook_slots(
            InputTables(spark, str(tmp_path)).history, make_timestamp().date()
        )
    )

    assert re.search(
        r"PartitionFilters: .*forecast_date#\d+ >= 2024-01-20.*< 2024-01-25", plan
    )
    for name in (
        "five_day_outlook",
        "render_digests",
        "archive_old_revisions",
        "stream_subscriber_alerts",
    ):
        assert collect_sorted_rows(
            JOBS[name](spark, str(tmp_path))
        ) == collect_sorted_rows(JOBS[name](spark, awkward))
