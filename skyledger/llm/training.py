"""Shared classifier training utilities: bounded sampling of labelled documents and gradient-based optimisation."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from skyledger.llm.tasks import ROW_BYTES, repartition_if_small, sanitise_text


def build_training_set(
    docs: DataFrame, labels: DataFrame, features: Column, max_rows: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Sample documents with `draw_sample` and collect their `features` and labels."""
    return collect_features(draw_sample(docs, labels, max_rows, max_bytes), features)


def draw_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample labelled documents, returning their `text`, boolean `label` and sample position `turn`.

    `labels` has `doc_id` and a `label` of 0 or 1. Rows with a null in either column are dropped, and
    duplicate ids keep the maximum label. Ids are selected in hash order, up to `max_rows` ids or
    `max_bytes` of untruncated text. The sample and its order are therefore deterministic and
    independent of partitioning.
    """
    sample_order = [xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(col("label").cast("boolean")).alias("label"))
        .orderBy(sample_order)
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text")
    doc_sizes = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.sum(octet_length(sanitise_text()) + ROW_BYTES).alias("size"))
        .filter(col("size") <= max_bytes)
        .orderBy(sample_order)
        .limit(max_rows)
        .toArrow()
    )
    n_selected = int(
        np.searchsorted(np.cumsum(doc_sizes["size"].to_numpy()), max_bytes, "right")
    )
    selected = doc_sizes.select(["doc_id", "label"])[:n_selected].append_column(
        "turn", [np.arange(n_selected)]
    )
    return repartition_if_small(texts).join(
        broadcast(docs.sparkSession.createDataFrame(selected)), "doc_id"
    )


def collect_features(
    sample: DataFrame, features: Column
) -> tuple[pa.Array, np.ndarray]:
    """Compute `features` on the executors and collect them with their labels, in sample order."""
    table = (
        sample.select(
            "turn",
            xxhash64("text").alias("version"),
            "label",
            features.alias("features"),
        )
        .toArrow()
        .sort_by([("turn", "ascending"), ("version", "ascending")])
    )
    # Arrow's memory pool would otherwise retain the memory of the unsorted copies for the rest of the job.
    pa.default_memory_pool().release_unused()
    return table["features"].combine_chunks(), table["label"].to_numpy()


def sigmoid(margins: np.ndarray | float) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


def minimise(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float | np.ndarray,
) -> np.ndarray:
    """Minimise an objective with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    params = initial_params.astype(float)
    first_moment = np.zeros(initial_params.shape)
    second_moment = np.zeros(initial_params.shape)
    for step in range(1, steps + 1):
        gradient = gradient_fn(params)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params -= rate * (1 - (step - 1) / steps) * direction
    return params
