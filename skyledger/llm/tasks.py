"""Helpers for running vectorised Python on text in Spark tasks, a few megabytes at a time.

Intermediate arrays are many times larger than the input text, so tasks process Arrow batches in slices.
Memory use scales with `SLICE_BYTES` or the longest single text, whichever is larger.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from skyledger.llm.arrays import sizes_to_offsets
from skyledger.runtime import estimate_size_bytes, ship_package

SLICE_BYTES = 1024 * 1024
BATCH_BYTES = 2 * SLICE_BYTES
# Per-row overhead added to the text size, since even an empty text produces a result.
ROW_BYTES = 256
# Spark's minimum scan split size. With less input than this per core, some cores stay idle.
MIN_SCAN_BYTES = 4 * 1024 * 1024


def sanitise_text(text: Column | str = "text") -> Column:
    """Sanitise text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition the input if it is too small for its scan to use all cores. Larger inputs are not shuffled."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return (
        docs.repartition(cores)
        if estimate_size_bytes(docs) < cores * MIN_SCAN_BYTES
        else docs
    )


def iter_text_spans(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices of at most `SLICE_BYTES`. An oversized text gets its own slice."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy() + ROW_BYTES)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches to limit the size of each batch's `text` column."""
    for batch in batches:
        for span in iter_text_spans(batch["text"]):
            yield batch[span]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column | str
) -> Column:
    """Apply `func` to the sanitised text column as an Arrow UDF. Individual texts are never split."""
    _prepare_session(SparkSession.active())

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[span]) for span in iter_text_spans(texts)])

    return arrow_udf(process_batch, result_type)(sanitise_text(text))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that depends on this package."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array with one field per array."""
    return pa.record_batch(fields).to_struct_array()


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size unless it is already configured.

    Spark defaults to 64 MB batches, with several copies held off-heap and another in each Python worker.
    """
    ship_package(spark)
    if spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
