"""Test bin-packing plans against their lower bound, and packed sequences against the tokenizer library."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from skyledger.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from skyledger.llm.packing_plan import best_fit, linear_groups, plan_layouts
from tests.comparing import collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    library_ids,
    prose,
    unpack_uint32,
)


def validate_and_count_bins(histogram, capacity, **options):
    """Assert that the plan places every item exactly once within capacity, and return its bin count."""
    layouts = plan_layouts(histogram, capacity, **options)
    packed_counts = Counter()
    for layout in layouts:
        assert (
            layout.bins > 0
            and 0 < sum(length * count for length, count in layout.items) <= capacity
        )
        for length, count in layout.items:
            packed_counts[length] += layout.bins * count
    assert packed_counts == histogram
    return sum(layout.bins for layout in layouts)


def test_groups_have_equal_cardinality_and_are_rounded_up():
    groups = linear_groups({90: 1, 80: 3, 70: 1, 60: 4}, 3)

    assert {size: list(runs) for size, runs in groups.items()} == {
        90: [(90, 1), (80, 2)],
        80: [(80, 1), (70, 1), (60, 1)],
        60: [(60, 3)],
    }


@pytest.mark.parametrize("seed", range(12))
def test_random_histograms_produce_valid_plans(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.integers(1, 200))
    histogram = Counter(rng.integers(1, capacity + 1, rng.integers(0, 400)).tolist())

    validate_and_count_bins(
        histogram,
        capacity,
        groupings=[(rng.uniform(0.02, 0.5), int(rng.integers(1, 40)))],
    )


@pytest.mark.parametrize("times", [1, 10**6])
def test_packs_realistic_histogram_within_one_percent_of_lower_bound(times):
    lengths = np.random.default_rng(0).lognormal(6, 1, 20_000).astype(int) % 1024 + 1
    histogram = {
        length: count * times for length, count in Counter(lengths.tolist()).items()
    }

    assert (
        validate_and_count_bins(histogram, 1024) <= 1.01 * times * lengths.sum() / 1024
    )


def test_packs_best_fit_decreasing_worst_case_optimally():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}

    assert sum(layout.bins for layout in best_fit([], histogram, 100)) == 1100
    assert validate_and_count_bins(histogram, 100) == 900


def test_documents_round_trip_through_packed_sequences(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        *(prose(seed, 1 + seed) for seed in range(60)),
    ]
    packed_df = pack_pieces(
        split_into_pieces(documents(spark, texts), vocabulary, capacity=64), capacity=64
    )
    sequences = {
        row.sequence_id: unpack_uint32(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    restored = [[] for _ in texts]

    for doc_id, piece, start, length, sequence_id, offset in collect_sorted_rows(
        packed_df.drop("ids")
    ):
        assert start == len(restored[doc_id]) and (length == 64 or piece == 0)
        restored[doc_id] += sequences[sequence_id][offset : offset + length]

    assert restored == [library_ids(text) + [2] for text in texts]
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 64
    assert (
        sum(map(len, sequences.values()))
        == sum(map(len, restored))
        > 64 * (len(sequences) - 2)
    )


def test_duplicate_rows_get_distinct_slots_regardless_of_partitioning(spark):
    pieces_df = spark.range(300).select(
        (col("id") % 4).alias("order"), lit(3).alias("length")
    )
    pieces_df = pieces_df.withColumn("offset", lit("replaced"))

    packed_rows = collect_sorted_rows(pack_pieces(pieces_df, capacity=10))

    assert sorted(row[2:] for row in packed_rows) == [
        (sequence_id, offset) for sequence_id in range(100) for offset in (0, 3, 6)
    ]
    assert packed_rows == collect_sorted_rows(
        pack_pieces(pieces_df.repartition(3), capacity=10)
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(
            spark.range(1).select(lit(length).cast("int").alias("length")), capacity=10
        )


def test_equal_length_pieces_are_shuffled_once_without_skew(spark):
    packed_df = pack_pieces(
        spark.range(8000).withColumn("length", lit(10)), capacity=10
    )

    plan = packed_df._jdf.queryExecution().executedPlan().toString()
    rows_per_partition = Counter(
        collect_sorted_rows(
            packed_df.select("sequence_id", spark_partition_id().alias("task")), "task"
        )
    )

    assert (
        len([line for line in plan.splitlines() if "ENSURE_REQUIREMENTS" in line]) == 1
    )
    assert len(rows_per_partition) == 8 and max(rows_per_partition.values()) < 1100
