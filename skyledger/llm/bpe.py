"""Byte-level BPE encoding and decoding, with a cache for chunks shared across documents.

Spark counts chunk fingerprints across the corpus. The shared chunks that benefit most from caching are
each encoded once, by a single task, and their token ids are broadcast in a size-bounded dictionary.
Uncached chunks are deduplicated within each batch slice and encoded by the task that reads them. The
texts are never shuffled, and the token ids match the tokenizer's output exactly in both cases.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    xxhash64,
)

from skyledger.llm.arrays import to_binary_array, flat_values, to_list_array
from skyledger.llm.chunks import Chunks
from skyledger.llm.tasks import (
    map_batches,
    repartition_if_small,
    split_batches,
    sanitise_text,
)
from skyledger.llm.tokenizer import Encoder, Vocabulary
from skyledger.runtime import ship_package

CHUNK_BYTES = 512
MAX_SHARED_CHUNKS = 65_536
MAX_SHARED_BYTES = 16 * 1024 * 1024


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    with_decoded: bool = False,
    chunk_bytes: int = CHUNK_BYTES,
    max_shared_bytes: int = MAX_SHARED_BYTES,
) -> DataFrame:
    """Tokenize each document, returning `doc_id`, `ids`, `n_chunks` and `n_shared_chunks`.

    The ids match the tokenizer's output without added special tokens, truncation or padding. Null or
    empty text yields no tokens. Rows with a null or duplicate `doc_id` are encoded normally. `with_decoded`
    adds the decoded text as `decoded`, which avoids a second round trip to Python. Texts of any
    length are encoded in full, other columns are ignored, and empty input produces no rows.
    """
    if not vocabulary.encoder().is_byte_level:
        raise ValueError(
            "Chunks can only be reused with a plain byte-level BPE tokenizer"
        )
    texts_df = repartition_if_small(
        docs.select(col("doc_id").cast("long"), sanitise_text().alias("text"))
    )
    broadcast_cache = docs.sparkSession.sparkContext.broadcast(
        encode_shared_chunks(texts_df, vocabulary, chunk_bytes, max_shared_bytes)
    )

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            encoder = vocabulary.encoder()
            chunks = Chunks.of(batch["text"], chunk_bytes)
            cached_ids = pa.array(
                list(map(broadcast_cache.value.get, chunks.fingerprints())), pa.binary()
            )
            ids, offsets = chunks.stitch(
                _encode_with_cache(cached_ids, chunks, encoder), encoder
            )
            chunk_offsets = np.searchsorted(chunks.cuts, chunks.offsets)
            columns = {
                "doc_id": batch["doc_id"],
                "ids": to_list_array(ids.view(np.int32), offsets),
                "n_chunks": np.diff(chunk_offsets),
                "n_shared_chunks": np.diff(
                    np.searchsorted(
                        np.flatnonzero(cached_ids.is_valid()), chunk_offsets
                    )
                ),
            }
            yield pa.record_batch(
                columns
                | ({"decoded": encoder.decode(ids, offsets)} if with_decoded else {})
            )

    schema = "doc_id long, ids array<int>, n_chunks long, n_shared_chunks long"
    return map_batches(
        texts_df, encode_texts, schema + (", decoded string" if with_decoded else "")
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, including special tokens.

    Invalid UTF-8 sequences become U+FFFD, null and unknown ids are skipped, and a null array decodes
    to an empty string.
    """
    ship_package(SparkSession.active())

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return vocabulary.encoder().decode(*flat_values(id_lists))

    return arrow_udf(decode_batch, "string")(array_compact(ids))


def encode_shared_chunks(
    texts_df: DataFrame, vocabulary: Vocabulary, chunk_bytes: int, max_bytes: int
) -> dict[bytes, bytes]:
    """Return token ids by fingerprint for the most frequent shared chunks, up to `max_bytes` of text."""

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            chunks = Chunks.of(batch["text"], chunk_bytes)
            fingerprints = pa.array(chunks.fingerprints(), pa.binary())
            sources = batch["source"].take(
                np.searchsorted(chunks.offsets, chunks.cuts[1:]) - 1
            )
            yield pa.record_batch(
                {
                    "fingerprint": fingerprints,
                    "source": sources,
                    "text": chunks.contents,
                }
            )

    def compute_chunk_sizes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in extract_chunks(batches):
            yield batch.set_column(2, "size", pc.binary_length(batch["text"]))

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ids = to_binary_array(*vocabulary.encoder().encode(batch["text"]))
            yield pa.record_batch({"fingerprint": batch["fingerprint"], "ids": ids})

    # `source` identifies one text containing the chunk, so only those texts need to be chunked again.
    hashed_df = texts_df.select(xxhash64("text").alias("source"), "text")
    ranked_chunks = (
        map_batches(
            hashed_df, compute_chunk_sizes, "fingerprint binary, source long, size int"
        )
        .groupBy("fingerprint", "size")
        .agg(count("*").alias("uses"), F.min("source").alias("source"))
        .filter(f"uses > 1 AND size <= {max_bytes}")
        .orderBy(desc("uses"), desc("size"), "fingerprint")
        .limit(MAX_SHARED_CHUNKS)
        .toArrow()
    )
    num_selected = int(
        np.searchsorted(np.cumsum(ranked_chunks["size"].to_numpy()), max_bytes, "right")
    )
    selected_df = broadcast(
        texts_df.sparkSession.createDataFrame(ranked_chunks[:num_selected])
    )
    sources_df = (
        hashed_df.join(selected_df, "source", "semi")
        .groupBy("source")
        .agg(F.min("text").alias("text"))
    )
    chunks_df = (
        map_batches(
            sources_df, extract_chunks, "fingerprint binary, source long, text binary"
        )
        .join(selected_df, ["fingerprint", "source"], "semi")
        .distinct()
    )
    encoded = map_batches(
        chunks_df, encode_chunks, "fingerprint binary, ids binary"
    ).toArrow()
    return dict(zip(encoded["fingerprint"].to_pylist(), encoded["ids"].to_pylist()))


def _encode_with_cache(
    cached_ids: pa.BinaryArray, chunks: Chunks, encoder: Encoder
) -> pa.BinaryArray:
    """Return token ids for every chunk, reusing `cached_ids` and encoding each distinct cache miss once."""
    is_missing = cached_ids.is_null()
    distinct_chunks = chunks.contents.filter(is_missing).dictionary_encode()
    new_ids = to_binary_array(*encoder.encode(distinct_chunks.dictionary)).take(
        distinct_chunks.indices
    )
    return pc.replace_with_mask(cached_ids, is_missing, new_ids)
