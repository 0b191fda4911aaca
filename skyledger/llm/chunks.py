"""Content-defined chunking of text, and token repair at the boundaries of separately encoded chunks."""

import hashlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from skyledger.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)
from skyledger.llm.tokenizer import Encoder, unpack_ids

WINDOW_BYTES = 16
MIN_CHUNK_BYTES = 64
_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)


@dataclass(frozen=True)
class Chunks:
    """A batch of texts as a flat byte array, with text boundaries (`offsets`) and chunk boundaries (`cuts`)."""

    data: np.ndarray
    offsets: np.ndarray
    cuts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, chunk_bytes: int) -> "Chunks":
        """Split texts where a rolling gear hash falls below a threshold, roughly every `chunk_bytes` bytes.

        A boundary depends only on the bytes just before it, so a passage is chunked the same way at any
        position. Boundaries never split a UTF-8 character, but may fall in the middle of a word.
        """
        data, offsets = flatten_bytes(texts)
        # Each step doubles the window of the recurrence `hash = 2 * hash + gear[byte]`.
        hashes, width = _GEAR_TABLE.take(data), 1
        while width < WINDOW_BYTES:
            hashes[width:] += hashes[:-width] << width
            width *= 2
        candidates = (
            np.flatnonzero(hashes[:-1] < (1 << WINDOW_BYTES) // chunk_bytes) + 1
        )
        candidates = candidates[
            candidates - offsets[np.searchsorted(offsets, candidates) - 1]
            >= MIN_CHUNK_BYTES
        ]
        candidates = candidates[np.diff(candidates, prepend=0) >= MIN_CHUNK_BYTES]
        return cls(
            data,
            offsets,
            np.union1d(candidates[data[candidates] & 0xC0 != 0x80], offsets),
        )

    @property
    def contents(self) -> pa.BinaryArray:
        """The bytes of each chunk."""
        return to_binary_array(self.data, self.cuts)

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit BLAKE2b hash of each chunk."""
        data = memoryview(self.data)
        return [
            hashlib.blake2b(data[a:b], digest_size=16).digest()
            for a, b in pairwise(self.cuts.tolist())
        ]

    def stitch(
        self, encoded_chunks: pa.BinaryArray, encoder: Encoder
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge separately encoded chunks into token ids and offsets for the full texts.

        A window around each chunk boundary extends to the nearest safe split point on either side. Beyond
        it, the chunk's ids are guaranteed to match those of the full text, so only the windows are re-encoded.
        """
        ids, _ = unpack_ids(encoded_chunks)
        safe_cuts = encoder.safe_cuts(self.data, self.offsets)
        next_safe_idx = np.searchsorted(safe_cuts, self.cuts)
        windows = np.unique(next_safe_idx[safe_cuts[next_safe_idx] != self.cuts]) - 1
        window_ids, window_offsets = encoder.encode(
            to_binary_array(self.data, safe_cuts).take(windows)
        )

        token_starts = sizes_to_offsets(encoder.token_sizes.take(ids))
        start_idx, end_idx = np.searchsorted(
            token_starts, [safe_cuts[windows], safe_cuts[windows + 1]]
        )
        # Interleave runs of the original chunk tokens with the re-encoded windows.
        starts, sizes = np.zeros((2, 2 * len(windows) + 1), np.int64)
        starts[0::2], sizes[0::2] = np.append(0, end_idx), np.append(
            start_idx, len(ids)
        ) - np.append(0, end_idx)
        starts[1::2], sizes[1::2] = len(ids) + window_offsets[:-1], np.diff(
            window_offsets
        )
        shifts = sizes_to_offsets(sizes[1::2] - (end_idx - start_idx))[
            np.searchsorted(safe_cuts[windows], self.offsets)
        ]
        return (
            np.append(ids, window_ids)[concat_ranges(starts, sizes)],
            np.searchsorted(token_starts, self.offsets) + shifts,
        )
