"""Exact similarity checks within a cell: a size-bounded group of texts processed by a single task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from skyledger.llm.arrays import sizes_to_offsets, concat_ranges, row_sums
from skyledger.llm.darts import WeightedSets, build_shingle_sets
from skyledger.llm.tasks import split_batches

# Ensures that a similarity equal to the threshold passes regardless of floating-point rounding.
_FLOAT_TOLERANCE = 1e-9


def link_cells(
    batches: Iterator[pa.RecordBatch], shingle_words: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Merge clusters that contain similar texts within each cell. Input must be sorted by `cell`.

    Rows with the same `leader` are already in one cluster and are never compared. Each row is returned
    with `text` dropped and `root` added: the leader of the first row in its cell that it is connected to.
    """
    for batch in _rebatch_by_cell(batches):
        comparator = _JaccardComparator(
            build_shingle_sets(batch["text"], shingle_words),
            threshold - _FLOAT_TOLERANCE,
        )
        cells, leaders = batch["cell"].to_numpy(), batch["leader"].to_numpy()
        cell_offsets = [0, *np.flatnonzero(cells[1:] != cells[:-1]) + 1, len(batch)]
        roots = [
            comparator.roots(start, leaders[start:end])
            for start, end in pairwise(cell_offsets)
        ]
        yield batch.drop_columns("text").append_column(
            "root", pa.array(np.concatenate(roots))
        )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no cell is split across batches."""
    buffered = []
    for batch in split_batches(batches):
        combined = pa.concat_batches([*buffered, batch])
        cells = combined["cell"].to_numpy()
        last_cell_start = int(np.searchsorted(cells, cells[-1]))
        if last_cell_start:
            yield combined[:last_cell_start]
        buffered = [combined[last_cell_start:]]
    yield from buffered


class _JaccardComparator:
    """Compares sets by weighted Jaccard similarity, pruning candidates that cannot reach the threshold."""

    def __init__(self, sets: WeightedSets, threshold: float):
        self.threshold = threshold
        self.totals = row_sums(sets.weights, sets.offsets)
        # Elements unique to one set never contribute to an intersection, so exclude them from comparisons.
        shared_indices = np.flatnonzero(np.bincount(sets.codes)[sets.codes] > 1)
        self.codes = sets.codes[shared_indices]
        self.weights = sets.weights[shared_indices]
        self.offsets = np.searchsorted(shared_indices, sets.offsets)
        self.shared_totals = row_sums(self.weights, self.offsets)
        self.scratch = np.zeros(len(sets.hashes), sets.weights.dtype)

    def roots(self, start: int, leaders: np.ndarray) -> np.ndarray:
        """Return the connected-component root of each set in the cell beginning at index `start`.

        Components are expanded one at a time and each set is compared only with unvisited sets, so a
        large cluster of near-duplicates costs about one comparison per set.
        """
        roots = leaders.copy()
        rows = start + np.arange(len(leaders))
        unvisited = rows[self.shared_totals[rows] >= self.threshold * self.totals[rows]]
        while len(unvisited) > 1:
            root = leaders[unvisited[0] - start]
            in_root_cluster = leaders[unvisited - start] == root
            frontier = unvisited[in_root_cluster].tolist()
            unvisited = unvisited[~in_root_cluster]
            while frontier and len(unvisited):
                matches = self._similar(frontier.pop(), unvisited)
                if len(matches):
                    is_merged = np.isin(leaders, leaders[matches - start])
                    roots[is_merged] = root
                    frontier += unvisited[is_merged[unvisited - start]].tolist()
                    unvisited = unvisited[~is_merged[unvisited - start]]
        return roots

    def _similar(self, row: int, candidates: np.ndarray) -> np.ndarray:
        candidates = self._passing(
            row,
            candidates,
            np.minimum(self.shared_totals[candidates], self.shared_totals[row]),
        )
        if not len(candidates):
            return candidates
        row_slice = slice(self.offsets[row], self.offsets[row + 1])
        sizes = self.offsets[candidates + 1] - self.offsets[candidates]
        candidate_elements = concat_ranges(self.offsets[candidates], sizes)
        self.scratch[self.codes[row_slice]] = self.weights[row_slice]
        min_weights = np.minimum(
            self.scratch[self.codes[candidate_elements]],
            self.weights[candidate_elements],
        )
        self.scratch[self.codes[row_slice]] = 0
        return self._passing(
            row, candidates, row_sums(min_weights, sizes_to_offsets(sizes))
        )

    def _passing(
        self, row: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        return candidates[
            overlaps
            >= self.threshold * (self.totals[candidates] + self.totals[row] - overlaps)
        ]
