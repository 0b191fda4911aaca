"""Vectorized tokenization and hashing. Tokens are dictionary-encoded, so per-token work runs once per batch."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from skyledger.llm.arrays import HASH_MULTIPLIER, mix64, sizes_to_offsets


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens: `codes` index into `vocabulary`, and `offsets` delimit each text's codes."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace (U+0020 and U+0009 to U+000D)."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces empty tokens.
    non_empty = codes != pc.index(encoded.dictionary, "").as_py()
    offsets = sizes_to_offsets(tokens.value_lengths().to_numpy())
    offsets -= np.searchsorted(np.flatnonzero(~non_empty), offsets)
    return TokenizedTexts(
        encoded.dictionary, codes[non_empty].astype(np.int64), offsets
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def byte_class(chars: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that marks the given ASCII characters."""
    table = np.zeros(256, bool)
    table[list(chars.encode("ascii"))] = True
    return table


def lag_within_rows(
    values: np.ndarray, offsets: np.ndarray, fill_value: int
) -> np.ndarray:
    """Lag values by one position within each row, using `fill_value` at the start of a row."""
    shifted = np.empty(len(values) + 1, values.dtype)
    shifted[1:] = values
    shifted[offsets] = fill_value
    return shifted[:-1]


def ngram_hashes(hashes: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """Hash each token together with up to `n - 1` preceding tokens from the same text."""
    combined = hashes
    for _ in range(n - 1):
        combined = lag_within_rows(combined, offsets, 1) * HASH_MULTIPLIER + hashes
    return mix64(combined)
