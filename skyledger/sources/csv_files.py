"""Readers and writers for the two CSV dialects and for the numbered lines of staged files.

*Clean* CSV stores flattened forecasts at full precision with LF line endings. *Result* CSV stores
reports with two decimal places and CRLF line endings. Both have a header, escape quotes by doubling
them, and write null as an empty field and the empty string as "".
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    replace,
    row_number,
)
from pyspark.sql.types import StructType

from skyledger.runtime import checkpoint
from skyledger.schemas import DOUBLE, STRING

_COMMON_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
_CLEAN_CSV_OPTIONS = {**_COMMON_CSV_OPTIONS, "lineSep": "\n"}
_RESULT_CSV_OPTIONS = {**_COMMON_CSV_OPTIONS, "lineSep": "\r\n"}


def write_clean_csv(rows: DataFrame, folder: str) -> None:
    """Overwrite `folder` with `rows` as clean CSV."""
    rows.write.options(**_CLEAN_CSV_OPTIONS).csv(folder, mode="overwrite")


def read_clean_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read clean CSV into `schema` by position, failing on the first malformed record."""
    return _read(spark, folder, schema, _CLEAN_CSV_OPTIONS)


def export_result_csv(rows: DataFrame, folder: str) -> None:
    """Overwrite `folder` with `rows` as result CSV, one file per partition, preserving row order."""
    formatted_columns = {
        field.name: _format_two_decimals(field.name)
        for field in rows.schema
        if field.dataType == DOUBLE
    }
    rows.withColumns(formatted_columns).write.options(**_RESULT_CSV_OPTIONS).csv(
        folder, mode="overwrite"
    )


def read_result_csv(
    spark: SparkSession, folder: str, schema: StructType | None = None
) -> DataFrame:
    """Read result CSV into `schema` by position, failing on the first malformed record.

    Without a schema, column names come from the header and types are inferred in an extra pass.
    """
    df = _read(
        spark, folder, schema, {**_RESULT_CSV_OPTIONS, "inferSchema": schema is None}
    )
    # The writer converts LF to CRLF even inside quoted fields, and the reader does not convert it back.
    string_columns = (field.name for field in df.schema if field.dataType == STRING)
    return df.withColumns(
        {name: replace(name, lit("\r\n"), lit("\n")) for name in string_columns}
    )


def _format_two_decimals(column_name: str) -> Column:
    return expr(
        f"coalesce(string(try_cast({column_name} AS DECIMAL(38, 2))), string({column_name}))"
    )


def _read(
    spark: SparkSession, folder: str, schema: StructType | None, options: dict
) -> DataFrame:
    # Spark reads a field equal to `nullValue` as null. With a sentinel that matches no field, only
    # empty fields become null and "" remains an empty string.
    reader = spark.read.options(
        **options, nullValue=uuid.uuid4().hex, multiLine=True, mode="FAILFAST"
    )
    # Without `charToEscapeQuoteEscaping`, the parser treats NUL as that character and drops it.
    return reader.csv(folder, schema, charToEscapeQuoteEscaping='"')


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line of every file in `folder` as (file_id, file_path, line_no, line_text).

    `file_id` is a hash of the path and content, so it does not depend on the modification time.
    Lines are numbered within each file split and offset by the line count of the preceding splits,
    so no single task has to hold an entire large file.
    """
    lines_df = spark.read.text(folder).select(
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("line_text"),
    )
    file_window = Window.partitionBy("file_path").orderBy("split")
    offsets_df = (
        lines_df.groupBy("file_path", "split")
        .count()
        .select(
            "file_path",
            "split",
            (F.sum("count").over(file_window) - col("count")).alias("shift"),
        )
    )
    split_window = Window.partitionBy("file_path", "split").orderBy("read_order")
    numbered_df = checkpoint(
        lines_df.withColumn("read_order", monotonically_increasing_id())
        .withColumn("number", row_number().over(split_window))
        .join(offsets_df, ["file_path", "split"])
        .selectExpr("file_path", "int(shift + number) AS line_no", "line_text")
    )
    file_ids_df = numbered_df.groupBy("file_path").agg(
        expr("bit_xor(xxhash64(file_path, line_no, line_text)) AS file_id")
    )
    return numbered_df.join(file_ids_df, "file_path").select(
        "file_id", *numbered_df.columns
    )


def write_csv_bundles(lines_df: DataFrame, folder: str) -> None:
    """Compact the lines of many small CSV files into a few large, splittable files in a new folder.

    Each line of a bundle is a file ID, a line number and the original line, separated by commas.
    """
    lines_df.select(concat_ws(",", "file_id", "line_no", "line_text")).write.text(
        folder, lineSep="\n"
    )


def read_csv_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of bundled files, returning the same columns as `read_csv_lines`."""
    return (
        spark.read.text(folder, lineSep="\n")
        .selectExpr("split(value, ',', 3) AS parts", "_metadata.file_path AS file_path")
        .selectExpr(
            "bigint(parts[0]) AS file_id",
            "file_path",
            "int(parts[1]) AS line_no",
            "parts[2] AS line_text",
        )
    )
