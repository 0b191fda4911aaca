"""Maintenance jobs for the forecast history. They write separate tables and never modify the input."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from skyledger import defaults, intake
from skyledger.functions.clock import date_of
from skyledger.operators import payloads, revisions, slot_times
from skyledger.operators.copies import count_copies
from skyledger.operators.revisions import current_forecasts, with_forecast_date
from skyledger.runtime import (
    scale_partitions_for_scan,
    repartition_large_scan,
    new_run_folder,
)
from skyledger.schemas import (
    DATE,
    DAY_KEY,
    HISTORY_SCHEMA,
    REVISION_KEY,
    SLOT_KEY,
    STRING,
    build_struct,
)
from skyledger.sources.stores import collect_distinct_dates, overwrite_parquet
from skyledger.sources.tables import InputTables
from skyledger.sources.warehouse import Warehouse

_MERGED = build_struct(HISTORY_SCHEMA, change=STRING, forecast_date=DATE)


def latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision of every slot in the history, including ties and duplicates."""
    return revisions.latest_forecasts(
        InputTables(spark, data_dir).history.select(HISTORY_SCHEMA.names)
    )


def merge_current_forecasts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert landed responses into a table of each slot's current forecast, one batch per landing date.

    The table is seeded from the history. `change` compares each row with that initial snapshot:
    'inserted', 'updated' or 'kept'. Each batch is atomic and idempotent.
    """
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    table = warehouse.delta_table("current_forecasts", _MERGED, revisions.upsert)
    if not table.layers.updates():
        snapshot = with_forecast_date(
            current_forecasts(
                repartition_large_scan(warehouse.forecasts(tables), SLOT_KEY)
            )
        )
        table.add(snapshot.withColumn("change", lit("kept")))

    with intake.screened(
        scale_partitions_for_scan(tables.responses("slot")), "slot", warehouse
    ) as validated:
        landed = payloads.flatten_slots(validated).withColumn(
            "landed_date", date_of("landed_at")
        )
        updates = with_forecast_date(
            current_forecasts(landed, keys=(*SLOT_KEY, "landed_date"))
        )
        updates = overwrite_parquet(updates, new_run_folder(spark), ["landed_date"])
    for landed_date in collect_distinct_dates(updates, "landed_date"):
        batch = updates.filter(col("landed_date") == landed_date)
        table.add(batch.withColumn("change", lit(None).cast("string")))
    return table.read().drop("forecast_date")


def compact_history(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated history partitioned by forecast date, with occurrence counts in `copies`."""
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    history = repartition_large_scan(warehouse.forecasts(tables), SLOT_KEY)
    compacted = with_forecast_date(count_copies(history.select(HISTORY_SCHEMA.names)))
    output_path = warehouse.path("compacted_history")
    stored = overwrite_parquet(
        compacted, output_path, ["forecast_date"], sort_by=REVISION_KEY
    )
    return stored.select(*HISTORY_SCHEMA.names, "forecast_date", "copies")


def archive_old_revisions(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date | None = None,
    out_dir: str | None = None
) -> DataFrame:
    """Split the history into a live tier and an archive of superseded revisions for dates before `day`.

    A single write produces the `tier=live` and `tier=archive` partitions, so every row ends up in
    exactly one. Returns each tier's row count per location and forecast date.
    """
    day = day or defaults.get_run_date()
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    history = warehouse.forecasts(tables)
    past_slots = revisions.mark_superseded(slot_times.filter_before_day(history, day))
    flagged = past_slots.unionByName(
        slot_times.filter_from_day(history, day).withColumn("superseded", lit(False))
    )
    tiered = with_forecast_date(
        flagged.selectExpr(
            *HISTORY_SCHEMA.names, "IF(superseded, 'archive', 'live') AS tier"
        )
    )
    stored = overwrite_parquet(
        tiered, warehouse.path("tiered_history"), ["tier", "forecast_date"]
    )
    is_archived = col("tier") == "archive"
    return stored.groupBy(*DAY_KEY).agg(
        count_if(~is_archived).alias("live_rows"),
        count_if(is_archived).alias("archived_rows"),
        F.max(when(is_archived, col("retrieval_time"))).alias("newest_archived"),
    )
