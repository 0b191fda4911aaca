"""Global sorting and row numbering without shuffling all rows into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    get,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from skyledger.runtime import checkpoint, is_small, get_task_count

# Part file numbers have five digits; beyond this limit the files would no longer sort by name.
MAX_RANGE_PARTITIONS = 100_000
# `monotonically_increasing_id` stores the row index in its low bits and the partition ID in its high bits.
_ROW_BITS = 33


def with_position(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort a file-backed DataFrame and prepend a 1-based `position` column.

    Rows are range-partitioned, then sorted and numbered within each partition. Only the partition
    sizes are collected, to compute the offsets. The input split is the last partitioning key, so
    heavily duplicated sort keys do not cause skew. The result keeps its order when written.
    """
    num_partitions = min(
        get_task_count(df.sparkSession, is_small(df)), MAX_RANGE_PARTITIONS
    )
    sorted_df = checkpoint(
        df.withColumn("split", spark_partition_id())
        .repartitionByRange(num_partitions, *order, "split")
        .sortWithinPartitions(*order)
        .select(*df.columns, monotonically_increasing_id().alias("row_id"))
    )
    partition_id = shiftright("row_id", _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    starts = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    partition_offsets = expr(f"array({', '.join(f'{start}L' for start in starts)})")
    position = get(partition_offsets, partition_id) + col("row_id") % (1 << _ROW_BITS)
    return sorted_df.select(position.alias("position"), *df.columns)
