"""Weighted word-shingle sets and their DartMinHash signatures (Christiani, 2020).

Each element has a (weight, rank) plane divided into unit-area regions. A hash of the element and
region determines the number and positions of that region's darts (pseudorandom points), so all sets
share the same darts. A dart hits a set if it lies below the element's weight in that set. Each dart
is assigned to one signature coordinate, which keeps its minimum-rank hit. The probability that two
sets match on a coordinate therefore equals their weighted Jaccard similarity.

Ranks are scanned in ascending order, only until every coordinate has a hit. A signature of length k
for a set of total weight n costs about n + k log k hashes, compared with n * k for classic MinHash.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.arrays import (
    HASH_MULTIPLIER,
    mix64,
    sizes_to_offsets,
    offsets_to_row_indices,
    positions_in_row,
    concat_ranges,
    row_sums,
)
from skyledger.llm.words import hash_strings, ngram_hashes, split_words

SETS_PER_BATCH = 128
# Poisson(1) CDF scaled to uint64: a hash below the n-th threshold means at most n darts.
_POISSON_THRESHOLDS = (
    np.cumsum([1 / math.e / math.factorial(n) for n in range(16)]) * 2.0**64
).astype(np.uint64)


@dataclass(frozen=True)
class WeightedSets:
    """A batch of non-empty sets with positive `weights`. Element `codes` index into the distinct `hashes`."""

    hashes: np.ndarray
    codes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> WeightedSets:
    """Build each text's set of lowercase shingles of `shingle_words` words, weighted by frequency.

    A shorter text produces a single shingle, and all texts with no words produce the same shingle.
    """
    words = split_words(texts)
    sizes = np.diff(words.offsets)
    hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    hashes = np.insert(hashes, words.offsets[:-1][sizes == 0], 0)
    sizes = np.maximum(sizes, 1)
    offsets = sizes_to_offsets(sizes)
    counts = np.maximum(sizes - shingle_words + 1, 1)
    shingles = ngram_hashes(hashes, offsets, shingle_words)[
        concat_ranges(offsets[1:] - counts, counts)
    ]
    codes, distinct_hashes = pd.factorize(shingles)
    keys, weights = np.unique(
        offsets_to_row_indices(sizes_to_offsets(counts)) << 32 | codes,
        return_counts=True,
    )
    return WeightedSets(
        distinct_hashes,
        keys & 0xFFFFFFFF,
        weights,
        np.searchsorted(keys, np.arange(len(texts) + 1) << 32),
    )


def compute_minhash_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Compute each set's signature: the minimum rank of its dart hits at each of `num_hashes` coordinates."""
    total_weights = row_sums(sets.weights, sets.offsets)
    # Scan enough ranks per iteration that few sets need another pass.
    rank_spans = np.ceil(
        num_hashes * (math.log(num_hashes) + 2) / total_weights
    ).astype(np.int64)
    min_ranks = np.full((len(total_weights), num_hashes), np.inf)
    for batch_start in range(0, len(total_weights), SETS_PER_BATCH):
        pending = np.arange(
            batch_start, min(batch_start + SETS_PER_BATCH, len(total_weights))
        )
        iteration = 0
        while len(pending):
            rows, darts, ranks = _find_dart_hits(
                sets, pending, iteration * rank_spans[pending], rank_spans[pending]
            )
            np.minimum.at(
                min_ranks.ravel(),
                rows * num_hashes + (darts % num_hashes).view(np.int64),
                ranks,
            )
            pending = pending[np.isinf(min_ranks[pending]).any(axis=1)]
            iteration = iteration + 1
    return min_ranks


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into LSH bands and return one hash key per band."""
    bands = signatures.view(np.uint64).reshape(len(signatures), num_bands, -1)
    keys = np.arange(num_bands, dtype=np.uint64)
    for coordinate in range(bands.shape[2]):
        keys = mix64(keys * HASH_MULTIPLIER + bands[:, :, coordinate])
    return keys.view(np.int64)


def _find_dart_hits(
    sets: WeightedSets,
    rows: np.ndarray,
    start_ranks: np.ndarray,
    rank_spans: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the set index, hash and rank of each dart that hits a set in `rows` within that set's rank range."""
    sizes = np.diff(sets.offsets)[rows]
    elements = concat_ranges(sets.offsets[rows], sizes)
    # Split each element's weight into unit-width strips. The last strip may be partial.
    strip_offsets = sizes_to_offsets(np.ceil(sets.weights[elements]).astype(np.int64))
    weight_levels = positions_in_row(strip_offsets)
    element_idx = elements[offsets_to_row_indices(strip_offsets)]
    strip_rows = offsets_to_row_indices(sizes_to_offsets(sizes))[
        offsets_to_row_indices(strip_offsets)
    ]
    strip_hashes = mix64(
        sets.hashes[sets.codes[element_idx]]
        + weight_levels.view(np.uint64) * HASH_MULTIPLIER
    )
    remaining_weights = sets.weights[element_idx] - weight_levels

    strip_idx = offsets_to_row_indices(sizes_to_offsets(rank_spans[strip_rows]))
    rank_levels = concat_ranges(start_ranks[strip_rows], rank_spans[strip_rows])
    region_hashes = mix64(
        strip_hashes[strip_idx] + rank_levels.view(np.uint64) * HASH_MULTIPLIER
    )

    dart_offsets = sizes_to_offsets(np.searchsorted(_POISSON_THRESHOLDS, region_hashes))
    region_idx = offsets_to_row_indices(dart_offsets)
    darts = mix64(
        region_hashes[region_idx]
        + positions_in_row(dart_offsets).view(np.uint64) * HASH_MULTIPLIER
    )
    is_hit = (darts >> 32) * 0.5**32 < remaining_weights[strip_idx[region_idx]]
    darts = darts[is_hit]
    region_idx = region_idx[is_hit]
    return (
        rows[strip_rows[strip_idx[region_idx]]],
        darts,
        rank_levels[region_idx] + (mix64(darts) >> 11) * 0.5**53,
    )
