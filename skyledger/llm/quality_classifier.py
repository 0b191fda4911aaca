"""Quality classifier: logistic regression over hashed word n-grams, trained with FTRL-Proximal.

The optimiser follows McMahan et al., "Ad click prediction: a view from the trenches" (2013). L1
regularisation leaves most weights at exactly zero, so the model is a small sparse vector that tasks
multiply with each text's sparse features.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from skyledger.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flat_values,
    to_list_array,
    mix64,
    offsets_to_row_indices,
    row_sums,
)
from skyledger.llm.tasks import to_struct_array, apply_text_udf
from skyledger.llm.training import build_training_set, sigmoid
from skyledger.llm.words import (
    byte_class,
    hash_strings,
    ngram_hashes,
    lag_within_rows,
    split_words,
)

BUCKET_BITS = 20
BUCKETS = 1 << BUCKET_BITS
NGRAM_SIZES = (1, 2)

_SHAPE_TABLE = np.select(
    [
        byte_class(string.ascii_uppercase),
        byte_class(string.digits),
        byte_class(string.punctuation),
    ],
    [ord("A"), ord("0"), np.arange(256)],
    ord("a"),
).astype(np.uint8)


@dataclass(frozen=True)
class QualityModel:
    """Sparse linear model: the hash `buckets` with non-zero weight, their `weights` and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return a column with the probability that each text is high quality.

        A null or empty text has no features, so its score depends only on the intercept. Rows are scored
        independently, so identical texts get identical scores. Texts are never truncated, no other column
        is read or modified, and empty input produces empty output.
        """

        def score_texts(texts: pa.Array) -> pa.Array:
            dense_weights = np.zeros(BUCKETS)
            dense_weights[self.buckets] = self.weights
            buckets, values, offsets = hashed_ngrams(texts)
            return pa.array(
                sigmoid(self.bias + row_sums(dense_weights[buckets] * values, offsets))
            )

        return apply_text_udf(score_texts, "double", text)


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-Proximal hyperparameters: learning rate scale and smoothing, L1 and L2 penalties, and epochs."""

    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 3

    def train(
        self,
        buckets: np.ndarray,
        values: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
    ) -> QualityModel:
        """Train with one update per example. The intercept is an extra, final bucket set for every text."""
        z = np.zeros(BUCKETS + 1)
        grad_sq_sums = np.zeros(BUCKETS + 1)
        for _ in range(self.epochs):
            for start, stop, label in zip(offsets, offsets[1:], labels):
                active = np.append(buckets[start:stop], BUCKETS)
                features = np.append(values[start:stop], 1.0)
                prev_z = z[active]
                prev_sq_sums = grad_sq_sums[active]
                weights = self._weights(prev_z, prev_sq_sums)
                gradient = (sigmoid((weights * features).sum()) - label) * features
                grad_sq_sums[active] = new_sq_sums = prev_sq_sums + gradient**2
                z[active] = (
                    prev_z
                    + gradient
                    - (np.sqrt(new_sq_sums) - np.sqrt(prev_sq_sums))
                    / self.alpha
                    * weights
                )
        weights = self._weights(z, grad_sq_sums)
        nonzero = np.flatnonzero(weights[:BUCKETS])
        return QualityModel(
            nonzero.astype(np.int32), weights[nonzero], float(weights[BUCKETS])
        )

    def _weights(self, z: np.ndarray, grad_sq_sums: np.ndarray) -> np.ndarray:
        """Compute the closed-form weights that minimise the cumulative regularised loss."""
        soft_thresholded = z - np.clip(z, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sums)) / self.alpha + self.l2
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    most_rows: int = 8000,
    most_bytes: int = 24 * 1024 * 1024,
    learner: FtrlConfig = FtrlConfig(),
) -> QualityModel:
    """Fit a quality model on a sample of at most `most_rows` documents and `most_bytes` of text.

    See `draw_sample` for how `labels` is interpreted. With no labels, every text scores 0.5.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        buckets, values, offsets = hashed_ngrams(texts)
        return to_struct_array(
            buckets=to_list_array(buckets, offsets),
            values=to_list_array(values, offsets),
        )

    features_col = apply_text_udf(
        extract_features, "buckets array<int>, values array<float>", "text"
    )
    features, targets = build_training_set(
        docs, labels, features_col, most_rows, most_bytes
    )
    (buckets, offsets), (values, _) = map(flat_values, features.flatten())
    return learner.train(buckets, values, offsets, targets)


def hashed_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash each text into an L2-normalised sparse vector and return the buckets, values and row offsets.

    N-grams are built from both lower-cased words and word shapes, so all caps, repeated words and
    symbols are detected even for words not seen in training. Each value is the square root of the
    bucket's relative frequency among the text's n-grams.
    """
    words = split_words(texts)
    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    is_repeat = word_hashes == lag_within_rows(word_hashes, words.offsets, 0)
    shape_hashes = mix64(_shape_hashes(words.vocabulary)[words.codes] + is_repeat)
    row_prefixes = offsets_to_row_indices(words.offsets) << BUCKET_BITS
    ngrams = [
        row_prefixes
        | (ngram_hashes(hashes, words.offsets, size) >> 64 - BUCKET_BITS).view(np.int64)
        for hashes in (word_hashes, shape_hashes)
        for size in NGRAM_SIZES
    ]
    keys, counts = np.unique(np.concatenate(ngrams), return_counts=True)
    values = np.sqrt(
        counts / (len(ngrams) * np.diff(words.offsets))[keys >> BUCKET_BITS]
    )
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << BUCKET_BITS)
    return (keys & BUCKETS - 1).astype(np.int32), values.astype(np.float32), offsets


def _shape_hashes(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word's shape. For example, "Word," has shape "Aa," and "NOW!!" has shape "A!!"."""
    data, offsets = flatten_bytes(vocabulary)
    shapes = _SHAPE_TABLE[data]
    keep_indices = np.flatnonzero(
        (shapes != lag_within_rows(shapes, offsets, 0))
        | byte_class(string.punctuation)[data]
    )
    encoded_shapes = to_binary_array(
        shapes[keep_indices], np.searchsorted(keep_indices, offsets)
    ).dictionary_encode()
    return hash_strings(encoded_shapes.dictionary)[encoded_shapes.indices.to_numpy()]
