"""The raw response archive and the ID ledger that indexes it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.runtime import broadcast_if_small, checkpoint
from skyledger.schemas import DATE, LONG, RESPONSES_SCHEMA, STRING, build_struct
from skyledger.sources import files
from skyledger.sources.stores import AppendTable, collect_distinct_dates

RESPONSE_IDS_SCHEMA = build_struct(response_id=LONG, feed=STRING, retrieval_date=DATE)
# Gzip files are not splittable, so cap each at about 160 MB of typical response bodies.
RESPONSES_PER_FILE = 10_000

_KEY = ["feed", "response_id"]
_PARTITION_COLUMNS = ["feed", "retrieval_date"]


def open_raw_table(spark: SparkSession, path: str) -> AppendTable:
    """Open the table of unmodified responses: gzipped JSON Lines partitioned by feed and retrieval date."""
    schema = build_struct(RESPONSES_SCHEMA, feed=STRING, retrieval_date=DATE)
    options = {
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
        "maxRecordsPerFile": RESPONSES_PER_FILE,
    }
    return AppendTable(
        spark,
        path,
        schema,
        _KEY,
        _PARTITION_COLUMNS,
        format="json",
        rebalance=False,
        write_options=options,
    )


def open_id_ledger(spark: SparkSession, path: str) -> AppendTable:
    """Open a ledger table that tracks response IDs without their bodies."""
    return AppendTable(
        spark, path, RESPONSE_IDS_SCHEMA, _KEY, _PARTITION_COLUMNS, rebalance=False
    )


class RawArchive:
    """Deduplicated archive of raw responses. New responses are detected using only the ledger."""

    def __init__(self, spark: SparkSession, path: str, ledger_path: str):
        self.bodies = open_raw_table(spark, path)
        self.ledger = open_id_ledger(spark, ledger_path)
        self._spark = spark
        self._marks = f"{ledger_path}/_marks"

    def read(self) -> DataFrame:
        """Read all responses with their `feed` and `retrieval_date`."""
        return self.bodies.read()

    def fetch(self, ids_df: DataFrame) -> DataFrame:
        """Read the responses for the given ledger rows, scanning only the matching date partitions."""
        partition_filter = col("retrieval_date").isin(
            collect_distinct_dates(ids_df, "retrieval_date")
        )
        return (
            self.read()
            .filter(partition_filter)
            .join(broadcast_if_small(ids_df), _KEY, "left_semi")
        )

    def land(self, responses_df: DataFrame) -> None:
        """Append the responses that are not yet archived.

        Bodies are written before their ledger entries, between numbered start and end marker files.
        An odd marker count therefore indicates an interrupted write, and only then is the ledger
        reconciled with the stored bodies.
        """
        marker_count = sum(map(str.isdigit, files.list_names(self._spark, self._marks)))
        if marker_count % 2 or (
            not marker_count and files.exists(self._spark, self.bodies.path)
        ):
            self.ledger.append(self._unlisted(self.read()))
        if not marker_count % 2:
            files.create_atomically(
                self._spark, f"{self._marks}/{marker_count}", b"begun"
            )
        new_ids_df = self._unlisted(responses_df)
        if not new_ids_df.isEmpty():
            new_responses_df = responses_df.join(
                broadcast_if_small(new_ids_df), _KEY, "left_semi"
            )
            self.bodies.append(
                new_responses_df.dropDuplicates(_KEY)
                if _has_duplicates(responses_df)
                else new_responses_df
            )
            self.ledger.append(new_ids_df)
        files.create_atomically(
            self._spark, f"{self._marks}/{marker_count | 1}", b"finished"
        )

    def _unlisted(self, responses_df: DataFrame) -> DataFrame:
        return checkpoint(
            self.ledger.unseen(
                responses_df.select(RESPONSE_IDS_SCHEMA.names).distinct()
            )
        )


def _has_duplicates(responses_df: DataFrame) -> bool:
    """Check for duplicate responses using only their keys, since deduplicating shuffles every body."""
    return not responses_df.groupBy(_KEY).count().filter("count > 1").isEmpty()
