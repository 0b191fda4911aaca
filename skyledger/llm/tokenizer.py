"""Broadcast a `tokenizers` vocabulary to the executors and speed up encoding with a word-level cache.

A byte-level BPE tokenizer pre-tokenizes text with a regex and never merges across those splits.
Some byte pairs are always split, regardless of context. Splitting a text at these safe boundaries and
encoding each piece gives exactly the same ids as encoding the whole text, so the library is only
called for pieces that are not in the worker's cache.
"""

import codecs
import hashlib
import json
import os
import re
import string
from array import array
from dataclasses import dataclass
from functools import cached_property
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from skyledger.llm.arrays import to_binary_array, flatten_bytes, sizes_to_offsets
from skyledger.llm.words import byte_class

DEFAULT_FILE = "byte_bpe_50k.json"
END_ID = 2
ID_TYPE = np.dtype("<u4")
# Per-worker cache limits on entry count and piece size. A full cache takes about 60 MB.
REMEMBERED_PIECES = 400_000
MAX_CACHED_PIECE_BYTES = 32

# In byte-level tokens, printable Latin-1 bytes map to themselves and the rest to code points from U+0100.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_STAND_INS = count(0x100)
_ALPHABET = "".join(
    chr(byte if byte in _PRINTABLE else next(_STAND_INS)) for byte in range(0x100)
)
# UTF-8 encoded Latin-1 letters with an optional leading space, which the byte-level regex never splits.
_PLAIN_WORD = re.compile(rb" ?(?:[A-Za-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++")

_encoder_cache: dict[str, "Encoder"] = {}


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition, so only the driver needs access to the file."""

    definition: Broadcast
    digest: str

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Vocabulary":
        """Load and broadcast a tokenizer JSON file, defaulting to the byte-level one in `TOKENIZER_DIR`."""
        content = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_bytes()
        return cls(
            spark.sparkContext.broadcast(content.decode()),
            hashlib.sha256(content).hexdigest(),
        )

    def encoder(self) -> "Encoder":
        """Return this process's encoder, cached across tasks until a different vocabulary is used."""
        if self.digest not in _encoder_cache:
            _encoder_cache.clear()
            _encoder_cache[self.digest] = Encoder(self.definition.value)
        return _encoder_cache[self.digest]


class Encoder:
    """Encodes like `Tokenizer.encode` without added special tokens, truncation or padding."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._safe_pairs = _safe_pairs(json.loads(definition)).ravel()
        self._remembered: dict[bytes, bytes] = {}
        # True for plain byte-level BPE, where tokens map directly to the input bytes.
        self.is_byte_level = bool(self._safe_pairs.any())
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self._words_stay_whole = self.is_byte_level and all(
            re.search(r"[^\w ]", token) for token in added_tokens
        )

    @cached_property
    def id_limit(self) -> int:
        """The exclusive upper bound on token ids."""
        return max(self.tokenizer.get_vocab().values()) + 1

    @cached_property
    def token_bytes(self) -> pa.BinaryArray:
        """The bytes for each id in a byte-level vocabulary, plus a final empty entry for unknown ids."""
        encoding_map = codecs.charmap_build(_ALPHABET)
        bytes_by_id = [b""] * (self.id_limit + 1)
        for token, token_id in self.tokenizer.get_vocab(
            with_added_tokens=False
        ).items():
            bytes_by_id[token_id] = codecs.charmap_encode(
                token, "ignore", encoding_map
            )[0]
        for token_id, token in self.tokenizer.get_added_tokens_decoder().items():
            bytes_by_id[token_id] = token.content.encode()
        return pa.array(bytes_by_id, pa.binary())

    @cached_property
    def token_sizes(self) -> np.ndarray:
        """The byte length of each token, indexed by id."""
        return np.diff(flatten_bytes(self.token_bytes)[1]).astype(np.int32)

    def safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the sorted byte offsets where texts can be split without changing their token ids."""
        pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        safe = np.zeros(len(data) + 1, bool)
        safe[1:-1] = self._safe_pairs.take(pairs)
        # All non-ASCII whitespace starts with one of these lead bytes, so never split after such a character.
        multibyte = np.flatnonzero(data >= 0xC2)
        safe[multibyte[data[multibyte] == 0xC2] + 2] = safe[
            multibyte[np.isin(data[multibyte], [0xE1, 0xE2, 0xE3])] + 3
        ] = False
        safe[offsets] = True
        return np.flatnonzero(safe)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into flat token ids and row offsets, appending `end_id` to each text if given."""
        data, offsets = flatten_bytes(texts)
        split_points = self.safe_cuts(data, offsets)
        pieces = to_binary_array(data, split_points).dictionary_encode()
        encoded = self._encode_pieces(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, piece_offsets = unpack_ids(encoded.take(pieces.indices))
        offsets = piece_offsets[np.searchsorted(split_points, offsets)]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), sizes_to_offsets(
            np.diff(offsets) + 1
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
        """Decode each row of ids to text, like `Tokenizer.decode` without skipping special tokens."""
        if not self.is_byte_level:
            rows = [ids[start:end].tolist() for start, end in pairwise(offsets)]
            return pa.array(
                self.tokenizer.decode_batch(rows, skip_special_tokens=False),
                pa.string(),
            )
        data, byte_offsets = flatten_bytes(
            self.token_bytes.take(np.minimum(ids.astype(np.uint64), self.id_limit))
        )
        bounds = pairwise(byte_offsets[offsets].tolist())
        return pa.array(
            [str(data[start:end], "utf-8", "replace") for start, end in bounds],
            pa.string(),
        )

    def _encode_pieces(self, pieces: list[bytes]) -> pa.BinaryArray:
        if len(self._remembered) > REMEMBERED_PIECES:
            # Evict the newest entries first, since frequent words tend to be cached early.
            for _ in range(len(self._remembered) - REMEMBERED_PIECES * 3 // 4):
                self._remembered.popitem()
        encoded = list(map(self._remembered.get, pieces))
        for index in [index for index, ids in enumerate(encoded) if ids is None]:
            piece = pieces[index]
            encoded[index] = array("I", self._ask_library(piece)).tobytes()
            if len(piece) <= MAX_CACHED_PIECE_BYTES:
                self._remembered[piece] = encoded[index]
        return pa.array(encoded, pa.binary())

    def _ask_library(self, piece: bytes) -> list[int]:
        """Encode an uncached piece. Plain words skip pre-tokenization, which makes them three times as fast."""
        if self._words_stay_whole and _PLAIN_WORD.fullmatch(piece):
            byte_level_text, _ = codecs.charmap_decode(piece, "strict", _ALPHABET)
            return [
                token.id for token in self.tokenizer.model.tokenize(byte_level_text)
            ]
        return self.tokenizer.encode(piece.decode(), add_special_tokens=False).ids


def unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values of little-endian unsigned 32-bit integers into flat token ids and row offsets."""
    data, offsets = flatten_bytes(packed)
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


def _safe_pairs(config: dict) -> np.ndarray:
    """Build a lookup table of the byte pairs that the tokenizer always splits, ignoring non-ASCII whitespace.

    The byte-level regex splits wherever whitespace follows non-whitespace and wherever punctuation
    follows a letter. For any other kind of tokenizer, no pair is marked safe, so texts are encoded
    without splitting.
    """
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    if (
        config.get("normalizer")
        or config["model"].get("dropout")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        return np.zeros((256, 256), bool)
    ends_non_whitespace = byte_class(
        string.ascii_letters + string.digits + string.punctuation
    )
    ends_non_whitespace[0x80:0xC0] = True
    safe = np.outer(ends_non_whitespace, byte_class(" \t\r\n"))
    safe |= np.outer(byte_class(string.ascii_letters), byte_class(string.punctuation))
    for token in added_tokens:
        for pair in pairwise(token["content"].encode()):
            safe[pair] = False
    return safe
