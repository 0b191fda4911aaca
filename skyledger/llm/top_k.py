"""Exact top-k inner product search using the threshold algorithm of Fagin, Lotem and Naor (2001).

Candidates and queries are both hash-partitioned into blocks of bounded size. Each task sorts its
candidates once per dimension and scans the sorted lists, descending where the query component is
positive and ascending where it is negative. Every visited candidate is scored in full. The values at
the current depth give an upper bound on the scores of unvisited candidates, so a query stops as soon as
that bound falls below its k-th best score. The per-block top-k results are then merged.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from skyledger.llm.arrays import flat_values, offsets_to_row_indices, positions_in_row
from skyledger.runtime import ship_package

SCALE = 1024
# Each side is shuffled once per block of the other side, so equal block sizes minimise the shuffle cost.
CANDIDATES_PER_BLOCK = QUERIES_PER_BLOCK = 32_768
# High-dimensional vectors get fewer rows per block, so task memory does not grow with the dimension.
COMPONENTS_PER_BLOCK = 2 * 1024 * 1024
QUERIES_PER_SCAN = 64

_LONG = np.iinfo(np.int64)


def quantise(embedding: Column | str, scale: int = SCALE) -> Column:
    """Quantise each component x to floor(scale * x), or return null if any component is null or non-finite.

    Results are clamped to the range of a long.
    """
    doubles = transform(embedding, lambda x: x.cast("double"))
    all_finite = forall(doubles, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return when(all_finite, transform(doubles, lambda x: floor(x * scale)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    candidates_per_block: int = CANDIDATES_PER_BLOCK,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the `k` candidates with the highest inner product for each query, or all if there are fewer.

    Both inputs have a `vec_id` and an integer `vector`. The result has `query_id`, a 1-based `rank`,
    `vec_id` and `score`. Ties go to the smaller id, and self-matches by id are excluded. Rows with a null
    id, vector or component are dropped. Duplicate ids keep the lexicographically smallest vector. Shorter
    vectors are zero-padded, and scores are clamped to the range of a long.
    Other columns are ignored, and the result is empty if either input is empty.
    """

    def search_block(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        candidate_table = candidate_table.sort_by("vec_id")
        query_ids = query_table["vec_id"].to_numpy()
        candidate_ids = candidate_table["vec_id"].to_numpy()
        rows, columns, scores = search_top_k(
            *_to_padded_matrices(query_table, candidate_table),
            query_ids,
            candidate_ids,
            k,
        )
        return pa.table(
            {
                "query_id": query_ids[rows],
                "vec_id": candidate_ids[columns],
                "score": scores,
            }
        )

    ship_package(queries.sparkSession)
    block_counts = {
        "query_block": block_count(queries, queries_per_block),
        "candidate_block": block_count(candidates, candidates_per_block),
    }

    def assign_blocks(
        vectors: DataFrame, block_col: str, other_block_col: str
    ) -> DataFrame:
        return (
            vectors.select(
                col("vec_id").cast("long"), col("vector").cast("array<long>")
            )
            .filter("vec_id IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
            .groupBy("vec_id")
            .agg(F.min("vector").alias("vector"))
            .withColumn(block_col, pmod(F.hash("vec_id"), lit(block_counts[block_col])))
            .withColumn(
                other_block_col,
                explode(sequence(lit(0), lit(block_counts[other_block_col] - 1))),
            )
        )

    query_groups = assign_blocks(queries, "query_block", "candidate_block").groupBy(
        *block_counts
    )
    candidate_groups = assign_blocks(
        candidates, "candidate_block", "query_block"
    ).groupBy(*block_counts)
    matches = query_groups.cogroup(candidate_groups).applyInArrow(
        search_block, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def search_top_k(
    queries: np.ndarray,
    candidates: np.ndarray,
    query_ids: np.ndarray,
    candidate_ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, candidate index and score of each match. `candidate_ids` must be sorted ascending."""
    results = [np.zeros((3, 0), np.int64)]
    sorted_rows = np.argsort(candidates, axis=0, kind="stable")
    for start in range(0, len(queries) if len(candidates) else 0, QUERIES_PER_SCAN):
        # Fetch k + 1 results, since one of them may be the query itself.
        top_rows, scores, _ = run_threshold_algorithm(
            queries[start : start + QUERIES_PER_SCAN], candidates, sorted_rows, k + 1
        )
        not_self = (
            candidate_ids[top_rows] != query_ids[start : start + QUERIES_PER_SCAN, None]
        )
        in_top_k = not_self & (np.cumsum(not_self, axis=1) <= k)
        results.append(
            np.array(
                [start + np.nonzero(in_top_k)[0], top_rows[in_top_k], scores[in_top_k]]
            )
        )
    return tuple(np.hstack(results))


def run_threshold_algorithm(
    queries: np.ndarray, candidates: np.ndarray, sorted_rows: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each query's ranked top-k row indices and scores, and the number of candidates visited.

    `sorted_rows` holds the candidate row indices sorted ascending by each dimension. Queries advance together
    in doubling steps, so each step is scored with one matrix product. Each query stops once its bound allows.
    """
    k = min(k, len(candidates))
    dimensions = np.arange(candidates.shape[1])
    top_rows = np.full((len(queries), k), len(candidates))
    scores = np.full((len(queries), k), _LONG.min)
    visited = np.zeros(len(candidates), bool)
    active = np.arange(len(queries))
    depth = 0
    while len(active) and not visited.all():
        positions = np.arange(depth, min(2 * depth + k, len(candidates)))
        non_negative = queries[active] >= 0
        from_top = sorted_rows[-1 - positions]
        from_bottom = sorted_rows[positions]
        new_rows = np.union1d(
            from_top[:, non_negative.any(axis=0)],
            from_bottom[:, ~non_negative.all(axis=0)],
        )
        new_rows = new_rows[~visited[new_rows]]
        depth = positions[-1] + 1
        visited[new_rows] = True
        top_rows[active], scores[active] = _merge(
            top_rows[active],
            scores[active],
            new_rows,
            _clip_to_long(queries[active] @ candidates[new_rows].T),
        )
        frontier = np.where(
            non_negative,
            candidates[from_top[-1], dimensions],
            candidates[from_bottom[-1], dimensions],
        )
        # Keep scanning if the bound equals the k-th score, since an unvisited candidate with a smaller id could tie.
        active = active[
            _clip_to_long((queries[active] * frontier).sum(axis=1))
            >= scores[active, -1]
        ]
    return top_rows, scores, int(visited.sum())


def block_count(vectors: DataFrame, rows_per_block: int) -> int:
    """Return the number of blocks needed to stay within the per-block row and component limits."""
    n_rows, n_components = vectors.selectExpr(
        "count(*)", "coalesce(sum(array_size(vector)), 0)"
    ).first()
    return max(n_rows // rows_per_block, n_components // COMPONENTS_PER_BLOCK) + 1


def _merge(
    top_rows: np.ndarray,
    scores: np.ndarray,
    new_rows: np.ndarray,
    new_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new candidates into each query's top k, ordered by descending score and then by row index."""
    k = top_rows.shape[1]
    rows = np.hstack([top_rows, np.broadcast_to(new_rows, new_scores.shape)])
    merged_scores = np.hstack([scores, new_scores])
    query_indices, columns = np.nonzero(
        merged_scores >= np.partition(merged_scores, -k, axis=1)[:, -k, None]
    )
    rows = rows[query_indices, columns]
    merged_scores = merged_scores[query_indices, columns]
    order = np.lexsort((rows, ~merged_scores, query_indices))
    selected = order[
        np.searchsorted(query_indices, np.arange(len(top_rows)))[:, None] + np.arange(k)
    ]
    return rows[selected], merged_scores[selected]


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Zero-pad vectors into equal-width matrices, using doubles if inner products stay exact, else Python ints."""
    flattened = [flat_values(table["vector"].combine_chunks()) for table in tables]
    width = max(np.diff(offsets).max(initial=1) for _, offsets in flattened)
    score_bound = width * np.prod(
        [np.abs(values.astype(float)).max(initial=1) for values, _ in flattened]
    )
    matrices = [
        np.zeros((len(table), width), float if score_bound < 2**53 else object)
        for table in tables
    ]
    for matrix, (values, offsets) in zip(matrices, flattened):
        matrix[offsets_to_row_indices(offsets), positions_in_row(offsets)] = values
    return matrices


def _clip_to_long(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, _LONG.min, _LONG.max).astype(np.int64)
