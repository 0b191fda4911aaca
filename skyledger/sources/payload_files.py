"""Reader for payloads stored one per file, without request metadata."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, unix_seconds, xxhash64

from skyledger.functions.clock import epoch_to_local_time, timestamp_ntz_literal


def read_payload_files(
    spark: SparkSession, path: str, retrieved_at: datetime | None = None
) -> DataFrame:
    """Read each file as a successful response, keeping the body as is even if indented or double-encoded.

    The requested location is unknown, so `location_id` is null. Timestamps use `retrieved_at` if
    given, otherwise the file's modification time in the local time of the payload's city.
    """
    utc_offset = expr(
        "try_cast(get_json_object(get_json_object(value, '$'), '$.city.timezone') AS INT)"
    )
    modified_at = epoch_to_local_time(
        unix_seconds("_metadata.file_modification_time"), coalesce(utc_offset, lit(0))
    )
    retrieval_time = (
        timestamp_ntz_literal(retrieved_at.replace(microsecond=0))
        if retrieved_at
        else modified_at
    )
    return spark.read.text(path, wholetext=True).select(
        xxhash64("_metadata.file_path", "_metadata.file_modification_time").alias(
            "response_id"
        ),
        lit(None).cast("bigint").alias("location_id"),
        lit(200).alias("status"),
        col("value").alias("body"),
        retrieval_time.alias("retrieval_time"),
        retrieval_time.alias("landed_at"),
    )
