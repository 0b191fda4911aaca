"""Deduplication and upserts for forecast revisions.

The *current* row of a slot has the latest retrieval time, with ties broken by the greatest measures
in schema order (nulls lowest). This is a total order, so results do not depend on load order.

Deduplication also runs map-side, before the shuffle. A skewed location, slot or duplicated row
therefore contributes only one row per key from each task to the shuffle.
Input already partitioned by slot, such as `Tables.history_by_slot`, is not shuffled again.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from skyledger.functions.clock import date_of
from skyledger.schemas import DAY_KEY, MEASURES, REVISION_KEY, SLOT_KEY


def get_tiebreak_measures(measures: Sequence[str]) -> tuple[str, ...]:
    """Return the prefix of `MEASURES` needed to break ties when selecting `measures`.

    Rows that tie through the last requested measure agree on all requested measures, so the
    remaining columns can be pruned.
    """
    return MEASURES[: max((MEASURES.index(name) + 1 for name in measures), default=0)]


def precedence_key(measures: Sequence[str] = MEASURES) -> Column:
    """Return a struct that contains `measures` and sorts highest for the current row of a slot."""
    return struct("retrieval_time", *get_tiebreak_measures(measures))


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row of each group, sorted by the SQL ORDER BY expressions in `order`."""
    row_number = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)})"
    return (
        rows.selectExpr("*", f"{row_number} AS place").filter("place = 1").drop("place")
    )


def descending_order(*names: str) -> list[str]:
    """Return ORDER BY expressions that sort the given columns descending, with nulls last."""
    return [f"{name} DESC NULLS LAST" for name in names]


def with_forecast_date(rows: DataFrame) -> DataFrame:
    """Add `forecast_date`, the partition column for stored forecasts."""
    return rows.withColumn("forecast_date", date_of("dates"))


def current_forecasts(
    history: DataFrame,
    measures: Sequence[str] = MEASURES,
    keys: Sequence[str] = SLOT_KEY,
) -> DataFrame:
    """Return the current row of each slot, with its `keys`, `measures` and `retrieval_time`."""
    order = descending_order("retrieval_time", *get_tiebreak_measures(measures))
    return first_per_group(history, keys, order).selectExpr(
        *keys, *measures, "retrieval_time"
    )


def deduplicate_revisions(
    history: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Deduplicate by slot and retrieval time, keeping the row with the greatest measures.

    This leaves at most one row per slot and retrieval second, which bounds the partition size of
    any downstream window over the slot.
    """
    tiebreakers = get_tiebreak_measures(measures)
    if len(tiebreakers) == 1:
        return history.groupBy(*REVISION_KEY).agg(
            F.max(tiebreakers[0]).alias(tiebreakers[0])
        )
    return first_per_group(
        history, REVISION_KEY, descending_order(*tiebreakers)
    ).select(*REVISION_KEY, *measures)


def newest_retrieval(history: DataFrame, keys: Sequence[str] = SLOT_KEY) -> DataFrame:
    """Return the latest `retrieval_time` of each group."""
    return history.groupBy(*keys).agg(F.max("retrieval_time").alias("retrieval_time"))


def join_back_latest(history: DataFrame, latest_times: DataFrame) -> DataFrame:
    """Semi-join `history` to `latest_times` on all columns of `latest_times`."""
    return history.join(latest_times, latest_times.columns, "left_semi").select(
        history.columns
    )


def latest_forecasts(history: DataFrame) -> DataFrame:
    """Return all rows with their slot's latest retrieval time, including ties and duplicates.

    A slot can have any number of duplicates. A ranking window would send them all to one task,
    whereas AQE can split this join when it is skewed.
    """
    return join_back_latest(history, newest_retrieval(history))


def upsert(rows: DataFrame) -> DataFrame:
    """Keep the highest-ranked of each slot's stored row and updates, recording the outcome in `change`.

    A slot has at most one stored row, with a `change` of 'kept', 'inserted' or 'updated'. Updates
    have a null `change` and replace the stored row only if they rank strictly higher.
    """
    previous_change = F.max("change").over(Window.partitionBy(*SLOT_KEY))
    order = descending_order("retrieval_time", *MEASURES, "change")
    new_change = when(col("before").isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    current_rows = first_per_group(
        rows.withColumn("before", previous_change), SLOT_KEY, order
    )
    return current_rows.withColumn("change", coalesce("change", new_change)).drop(
        "before"
    )


def mark_superseded(history: DataFrame) -> DataFrame:
    """Add a `superseded` flag that is true when the row's slot has a strictly newer revision."""
    latest_times = newest_retrieval(history).withColumn("is_newest", lit(True))
    return history.join(latest_times, list(REVISION_KEY), "left").select(
        *history.columns, col("is_newest").isNull().alias("superseded")
    )


def current_daily_forecasts(days: DataFrame) -> DataFrame:
    """Return the latest flattened daily forecast for each location and `forecast_date`.

    Rows are keyed by date because the hour in the feed's timestamp can change between revisions.
    """
    order = descending_order("retrieval_time", "response_id", "day_no")
    return first_per_group(with_forecast_date(days), DAY_KEY, order)
