"""Best-fit packing of documents into training sequences, splitting only documents longer than a sequence.

Spark computes a histogram of piece lengths, `packing_plan` turns it into bin layouts, and each piece
is assigned a slot based on its length and its rank among pieces of that length.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from skyledger.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    offsets_to_row_indices,
    positions_in_row,
)
from skyledger.llm.packing_plan import BinLayout, plan_layouts
from skyledger.llm.tasks import (
    map_batches,
    repartition_if_small,
    split_batches,
    sanitise_text,
)
from skyledger.llm.tokenizer import END_ID, Vocabulary
from skyledger.runtime import broadcast_if_small, materialize, get_task_count

SEQUENCE_LENGTH = 1024
_RUN_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def split_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into pieces of `capacity` tokens.

    Only piece 0 can be shorter. Each output row has the `doc_id`, a zero-based `piece` index, the
    `start` and `length` of the piece within the document's tokens, and the token `ids` as little-endian
    unsigned 32-bit integers. Null or empty text produces one piece containing only `end_id`. Every
    input row is treated as a document, even with a null or duplicate `doc_id`. Other columns are
    ignored, and empty input gives empty output.
    """

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            token_ids, doc_offsets = vocabulary.encoder().encode(batch["text"], end_id)
            doc_lengths = np.diff(doc_offsets)
            piece_offsets = sizes_to_offsets(-(-doc_lengths // capacity))
            doc_indices = offsets_to_row_indices(piece_offsets)
            piece_indices = positions_in_row(piece_offsets)
            piece_lengths = np.where(
                piece_indices == 0,
                (doc_lengths[doc_indices] - 1) % capacity + 1,
                capacity,
            )
            token_offsets = sizes_to_offsets(piece_lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": token_offsets[:-1] - doc_offsets[doc_indices],
                    "length": piece_lengths,
                    "ids": to_binary_array(token_ids, token_offsets),
                }
            )

    texts = repartition_if_small(
        docs.select(col("doc_id").cast("long"), sanitise_text().alias("text"))
    )
    return map_batches(
        texts,
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` within it, aiming to minimise the sequence count.

    Each row must have a `length` between 1 and `capacity`. Other columns must be sortable and are
    preserved, except that existing `sequence_id` and `offset` columns are replaced. Sequences are
    numbered from 0 and filled contiguously. Pieces of the same length are assigned in a deterministic
    order based only on their values; duplicate rows each get their own slot.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    wrapped = pieces.select(col("length").cast("long"), struct("*").alias("row"))
    # Salt the rows to avoid skew from frequent lengths: each task ranks one stripe (salt value) of every length.
    n_partitions = get_task_count(spark, small=False)
    salt = pmod("order", lit(n_partitions)).cast("int")
    salted = materialize(wrapped.withColumn("order", xxhash64("row"))).withColumn(
        "stripe", salt
    )

    cumulative_window = Window.partitionBy("length").orderBy("stripe")
    counts = salted.groupBy("length", "stripe").count()
    counts = materialize(
        counts.withColumn(
            "before", F.sum("count").over(cumulative_window) - col("count")
        )
    )
    if not counts.filter(
        f"length IS NULL OR length NOT BETWEEN 1 AND {capacity}"
    ).isEmpty():
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    histogram = dict(counts.groupBy("length").sum("count").collect())
    rank_ranges = spark.createDataFrame(
        _build_rank_ranges(plan_layouts(histogram, capacity))
    )

    rank_offsets = counts.groupBy("stripe").agg(
        expr("map_from_entries(collect_list((length, before))) AS before")
    )
    rank_in_stripe = row_number().over(
        Window.partitionBy("stripe", "length").orderBy("order", "row")
    )
    return (
        salted.repartitionById(n_partitions, "stripe")
        .join(
            rank_offsets.repartitionById(n_partitions, "stripe").hint("shuffle_hash"),
            "stripe",
        )
        .withColumn("before", expr("before[length]"))
        .withColumn("rank", col("before") + rank_in_stripe - 1)
        .join(broadcast_if_small(rank_ranges), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated token `ids` and its pieces' `doc_ids` and `offsets`."""
    return (
        packed.groupBy("sequence_id")
        .agg(
            array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
        )
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _build_rank_ranges(layouts: list[BinLayout]) -> pa.Table:
    """Build a lookup table that maps each length's rank ranges to slots in a layout's sequences."""
    ranges, next_rank, sequence_id = [], Counter(), 0
    for layout in layouts:
        offset = 0
        for length, copies in layout.items:
            ranges.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + layout.bins * copies,
                    copies,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += layout.bins * copies
            offset += length * copies
        sequence_id += layout.bins
    return pa.table(
        list(np.array(ranges, np.int64).reshape(-1, len(_RUN_COLUMNS)).T), _RUN_COLUMNS
    )
