"""Test top-k search against a brute-force reference that scores every candidate."""

import numpy as np
import pytest

from skyledger.llm.top_k import (
    block_count,
    quantise,
    search_top_k,
    run_threshold_algorithm,
    top_k,
)
from tests.comparing import collect_sorted_rows

INT64_INFO = np.iinfo(np.int64)


def brute_force_top_k(queries, candidates, k):
    for query_id, query in sorted(queries):
        dot_products = (
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        ranked = sorted(
            (-min(max(score, INT64_INFO.min), INT64_INFO.max), candidate_id)
            for score, candidate_id in dot_products
            if candidate_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(ranked[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def make_vectors_df(spark, vectors):
    return spark.createDataFrame(vectors, "vec_id long, vector array<long>")


@pytest.mark.parametrize(
    ("dimensions", "spread"), [(1, 3), (2, 2), (3, 1000), (16, 2), (16, 1000)]
)
def test_block_search_matches_brute_force_including_ties(dimensions, spread):
    vectors = np.random.default_rng(0).integers(-spread, spread + 1, (600, dimensions))
    ids = np.arange(600)
    rows = list(enumerate(vectors.tolist()))

    actual = search_top_k(
        vectors[:70].astype(float), vectors.astype(float), ids[:70], ids, 5
    )

    assert list(zip(*actual)) == [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(rows[:70], rows, 5)
    ]


def test_threshold_algorithm_terminates_early():
    candidates = (
        np.random.default_rng(0).integers(-1000, 1000, (20_000, 2)).astype(float)
    )

    _, scores, num_visited = run_threshold_algorithm(
        np.array([[5.0, -3.0]]), candidates, np.argsort(candidates, axis=0), 10
    )

    assert scores[0].tolist() == sorted(candidates @ [5, -3], reverse=True)[:10]
    assert num_visited < len(candidates) / 5


@pytest.mark.parametrize("block", [7, 10_000])
def test_results_are_independent_of_block_size(spark, block):
    vectors = list(
        enumerate(np.random.default_rng(1).integers(-3, 4, (200, 4)).tolist(), -50)
    )

    actual_df = top_k(
        make_vectors_df(spark, vectors[::10]),
        make_vectors_df(spark, vectors),
        10,
        block,
        block,
    )

    assert collect_sorted_rows(actual_df) == list(
        brute_force_top_k(vectors[::10], vectors, 10)
    )


def test_high_dimensional_vectors_use_more_blocks_without_changing_results(
    spark, monkeypatch
):
    monkeypatch.setattr("skyledger.llm.top_k.COMPONENTS_PER_BLOCK", 1000)
    vectors = list(
        enumerate(np.random.default_rng(2).integers(-3, 4, (50, 90)).tolist())
    )

    actual_df = top_k(
        make_vectors_df(spark, vectors[::2]), make_vectors_df(spark, vectors), 3
    )

    assert block_count(make_vectors_df(spark, vectors), rows_per_block=100) == 5
    assert collect_sorted_rows(actual_df) == list(
        brute_force_top_k(vectors[::2], vectors, 3)
    )


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, []),
        (3, [5]),
        (4, [1, 2, 3]),
        (5, [2**30 + 1, 1]),
        (6, [2**30 + 3]),
        (7, [INT64_INFO.min]),
    ]
    vectors_df = make_vectors_df(
        spark,
        [*valid_rows, (1, [1, 2]), (3, [6]), (None, [1, 1]), (8, None), (9, [1, None])],
    )

    assert collect_sorted_rows(top_k(vectors_df, vectors_df, 10)) == list(
        brute_force_top_k(valid_rows, valid_rows, 10)
    )


def test_quantise_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    embeddings = [
        [0.5, -0.0001, 0.0009],
        [],
        [3e38],
        None,
        [None],
        [float("nan")],
        [1.0, float("-inf")],
    ]
    vectors_df = spark.createDataFrame(
        list(enumerate(embeddings)), "vec_id long, embedding array<float>"
    )

    actual = vectors_df.orderBy("vec_id").select(quantise("embedding")).collect()

    assert [vector for (vector,) in actual] == [
        [512, -1, 0],
        [],
        [INT64_INFO.max],
        None,
        None,
        None,
        None,
    ]
