"""Test that history archiving and compaction are idempotent and leave reports unchanged."""

from pathlib import Path

from skyledger.operators.revisions import latest_forecasts
from skyledger.plans import maintenance
from skyledger.schemas import HISTORY_SCHEMA
from skyledger.sources.tables import InputTables
from tests.comparing import collect_sorted_rows


def test_archiving_stores_each_row_once_and_keeps_latest_in_live_tier(
    spark, awkward, out_dir
):
    for _ in range(2):
        maintenance.archive_old_revisions(spark, awkward, out_dir=out_dir)

    history_df = InputTables(spark, awkward).history
    live_df, archive_df = (
        spark.read.parquet(f"{out_dir}/tiered_history/tier={tier}").select(
            HISTORY_SCHEMA.names
        )
        for tier in ("live", "archive")
    )
    assert collect_sorted_rows(live_df.unionByName(archive_df)) == collect_sorted_rows(
        history_df
    )
    assert collect_sorted_rows(latest_forecasts(live_df)) == collect_sorted_rows(
        latest_forecasts(history_df)
    )


def test_compaction_rerun_overwrites_output_with_one_file_per_small_partition(
    spark, awkward, out_dir
):
    for _ in range(2):
        compacted_df = maintenance.compact_history(spark, awkward, out_dir=out_dir)

    forecast_dates, copy_counts = zip(
        *collect_sorted_rows(compacted_df, "forecast_date", "copies")
    )
    partition_dirs = [
        path.parent.name for path in Path(out_dir).glob("compacted_history/*/*.parquet")
    ]
    assert sum(copy_counts) == InputTables(spark, awkward).history.count()
    assert sorted(partition_dirs) == [
        f"forecast_date={day}" for day in sorted(set(forecast_dates))
    ]
