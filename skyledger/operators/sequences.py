"""Time-ordered window operations that stay parallel under key skew.

A window partitioned by key sends all of that key's rows to one task. These helpers split each key's
timeline into blocks first and then handle the block boundaries, so their results are exact.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lag,
    lit,
    row_number,
    sequence,
    when,
)

from skyledger.functions.clock import epoch_seconds

PreviousValueGetter = Callable[[str], Column]


def time_block(time_col: str, block_seconds: int) -> Column:
    """Return the index of the fixed-size time block that `time_col` falls in."""
    return floor(epoch_seconds(time_col) / block_seconds)


def assign_overlapping_blocks(
    df: DataFrame, time_col: str, block_seconds: int, back: int, ahead: int = 0
) -> DataFrame:
    """Add `second` and `block`, replicating rows near a block boundary into the neighbouring block.

    In a window partitioned by key and `block`, each row with `is_own` set sees every row from `back`
    seconds before it to `ahead` seconds after it. Filter on `is_own` afterwards to drop the replicas.
    """
    second = col("second")
    blocks = sequence(
        floor((second - ahead) / block_seconds), floor((second + back) / block_seconds)
    )
    return (
        df.withColumn("second", epoch_seconds(time_col))
        .withColumn("block", explode(blocks))
        .withColumn("is_own", col("block") == floor(second / block_seconds))
    )


def merge_runs(
    segments: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    continues: Callable[[PreviousValueGetter], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    """Merge each run of consecutive segments of a key into one row (gaps and islands).

    Segments are sorted by `order`, and their `block` must be non-decreasing in that order. `continues`
    takes a getter for the previous segment's columns and returns whether the current one extends its
    run. `aggregates` must produce the same columns as an input segment, so results can be merged again.

    The first pass merges runs within each block. Only a block's first and last runs can cross a
    boundary, so only those go into the key's shared window partition in the second pass.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]

    def merge_within(
        df: DataFrame, group_col: str, sort_cols: Sequence[str], may_continue: Column
    ) -> DataFrame:
        window = Window.partitionBy(*keys, group_col).orderBy(*sort_cols)
        has_previous = row_number().over(window) > 1
        extends_run = (
            may_continue & has_previous & continues(lambda name: lag(name).over(window))
        )
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            df.withColumn("starts", when(extends_run, 0).otherwise(1))
            .withColumn("run", F.sum("starts").over(cumulative_window))
            .groupBy(*keys, group_col, "run")
            .agg(*agg_exprs)
        )

    runs = merge_within(segments, "block", order, lit(True))
    run = col("run")
    is_interior = (run > 1) & (
        run < F.max(run).over(Window.partitionBy(*keys, "block"))
    )
    runs = runs.withColumn("inside_block", when(is_interior, col("block")))
    return merge_within(runs, "inside_block", ["block", "run"], run == 1).select(
        *keys, *aggregates
    )
