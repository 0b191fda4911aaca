"""Connected components by iterative graph contraction.

In each iteration, every task finds the components within its own partition of the edges, and every
node is mapped to the lowest-ranked root that any task found for it. Ranks are rehashed each iteration,
so even a path graph shrinks by a constant factor and the number of iterations is logarithmic
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). No task needs all
the edges of a component, or even of a node.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from skyledger.runtime import checkpoint
from skyledger.schemas import LONG, build_struct

EDGES_PER_CHUNK = 500_000


def with_component(
    df: DataFrame, edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Add `component`, the representative node of the connected component containing each row's `node`.

    `edges` has the columns `node` and `other`. An isolated node is its own component.
    """
    root_mappings = []
    edges = checkpoint(edges.where("node != other"))
    while not edges.isEmpty():
        roots = checkpoint(_find_roots(edges, len(root_mappings), edges_per_chunk))
        root_mappings.append(roots)
        contracted = _replace_with_roots(
            _replace_with_roots(edges, "node", roots), "other", roots
        ).where("node != other")
        undirected = contracted.selectExpr(
            "least(node, other) AS node", "greatest(node, other) AS other"
        )
        edges = checkpoint(undirected.distinct())

    labelled = df.withColumn("component", col("node"))
    if not root_mappings:
        return labelled
    # Later iterations produce smaller mappings, so compose them from last to first.
    final_roots = root_mappings.pop()
    while root_mappings:
        final_roots = _replace_with_roots(root_mappings.pop(), "root", final_roots)
    return _replace_with_roots(labelled, "component", final_roots)


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their roots, leaving unmapped nodes unchanged."""
    mapping = roots.select(col("node").alias(column), col("root").alias("moved"))
    return (
        df.join(mapping, column, "left")
        .withColumn(column, coalesce("moved", column))
        .drop("moved")
    )


def _find_roots(edges: DataFrame, seed: int, edges_per_chunk: int) -> DataFrame:
    """Find each node's `root` for one iteration. Range partitioning tends to co-locate connected edges.

    The helpers are nested so they are pickled by value and executors do not need the package installed.
    """

    def contract(chunk: pd.DataFrame) -> pd.DataFrame:
        endpoints = pd.DataFrame(
            {
                "node": np.concatenate([chunk["node"], chunk["other"]]),
                "rank": np.concatenate([chunk["node_rank"], chunk["other_rank"]]),
            }
        )
        nodes = endpoints.drop_duplicates("node").sort_values("rank")
        node_ids = nodes["node"].to_numpy()
        ranks = nodes["rank"].to_numpy()
        left, right = np.split(pd.Index(node_ids).get_indexer(endpoints["node"]), 2)
        parent = np.arange(len(node_ids))
        while (left != right).any():
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            left, right = parent[left], parent[right]
        return pd.DataFrame(
            {"node": node_ids, "root": node_ids[parent], "rank": ranks[parent]}
        )

    def contract_in_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_chunk:
                yield contract(pd.concat(buffer))
                buffer = []
        if buffer:
            yield contract(pd.concat(buffer))

    node_type = edges.schema["node"].dataType
    return (
        edges.repartitionByRange("node", "other")
        .withColumns(
            {
                f"{endpoint}_rank": xxhash64(lit(seed), endpoint)
                for endpoint in ("node", "other")
            }
        )
        .mapInPandas(
            contract_in_chunks, build_struct(node=node_type, root=node_type, rank=LONG)
        )
        .groupBy("node")
        .agg(min_by("root", "rank").alias("root"))
    )
