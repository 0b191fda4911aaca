"""Response ingestion steps shared by the batch and streaming jobs.

Each step is idempotent, so it can be rerun after an interruption without writing duplicates.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from skyledger.functions.clock import date_of
from skyledger.operators import payloads
from skyledger.operators.revisions import (
    descending_order,
    first_per_group,
    with_forecast_date,
)
from skyledger.runtime import cached, checkpoint, spread
from skyledger.schemas import MEASURES, RESPONSES_SCHEMA, REVISION_KEY
from skyledger.sources.stores import AppendTable
from skyledger.sources.warehouse import Warehouse

_JUDGES = {
    "slot": payloads.judge_slot_responses,
    "daily": payloads.judge_daily_responses,
}


def with_retrieval_date(responses: DataFrame) -> DataFrame:
    """Add `retrieval_date`, the partition column for stored responses."""
    return responses.withColumn("retrieval_date", date_of("retrieval_time"))


def land(responses: DataFrame, feed: str, warehouse: Warehouse) -> None:
    """Append a feed's responses to the raw archive, skipping duplicates."""
    warehouse.raw.land(with_retrieval_date(responses).withColumn("feed", lit(feed)))


def judge(responses: DataFrame, feed: str) -> DataFrame:
    """Validate a feed's responses, adding `payload` and `verdict`. Only rejected rows retain `body`."""
    validated_df = _JUDGES[feed](responses.select(RESPONSES_SCHEMA.names))
    return validated_df.withColumn(
        "body", when(col("verdict") != payloads.OK, col("body"))
    )


def quarantine(validated_df: DataFrame, feed: str, warehouse: Warehouse) -> None:
    """Quarantine rejected responses in full with their verdicts, skipping duplicates."""
    rejected_df = validated_df.filter(col("verdict") != payloads.OK).select(
        *RESPONSES_SCHEMA.names, "verdict"
    )
    warehouse.quarantine(feed).append_new(with_retrieval_date(rejected_df))


@contextmanager
def screened(
    responses: DataFrame, feed: str, warehouse: Warehouse
) -> Iterator[DataFrame]:
    """Quarantine rejected responses and yield all validation results, cached so each body is parsed once."""
    with cached(judge(responses, feed)) as validated_df:
        quarantine(validated_df, feed, warehouse)
        yield validated_df


def append_history(
    df: DataFrame, history: AppendTable, skip_existing: bool = True
) -> None:
    """Append forecasts to a history table.

    With `skip_existing`, deduplicate by slot and retrieval time: existing rows take precedence, and
    among new rows the one with the highest measures is kept. Otherwise, append every row.
    """
    source_id = (
        col("response_id") if "response_id" in df.columns else lit(None).cast("bigint")
    )
    df = with_forecast_date(df).withColumn("loaded_from", source_id)
    if skip_existing:
        sort_order = descending_order(*MEASURES, "loaded_from")
        history.append_new(
            df, lambda new_df: first_per_group(new_df, REVISION_KEY, sort_order)
        )
    else:
        history.append(df)


def ingest(responses: DataFrame, history: AppendTable, warehouse: Warehouse) -> None:
    """Load three-hour forecast responses into a history table and quarantine the rejected ones."""
    with screened(responses, "slot", warehouse) as validated_df:
        append_history(payloads.flatten_slots(validated_df), history)


def ingest_landed(history: AppendTable, warehouse: Warehouse) -> None:
    """Incrementally ingest three-hour responses from the raw archive, including late arrivals.

    Pending responses are found by comparing two id ledgers, so a run with no new data reads no bodies.
    """
    is_slot = col("feed") == "slot"
    pending_df = checkpoint(
        warehouse.ingested.unseen(warehouse.raw.ledger.read().filter(is_slot))
    )
    if not pending_df.isEmpty():
        ingest(
            spread(warehouse.raw.fetch(pending_df).filter(is_slot)), history, warehouse
        )
        warehouse.ingested.append(pending_df)
