"""Store token ids as fixed-length sequences in Arrow stream files that a trainer can memory-map.

Each row of a file is one sequence:

- `input_ids`: a fixed-size list of 16-bit ids, or 32-bit ids for larger vocabularies;
- `attention_mask`: a fixed-size list that is false for the padding in a file's last sequence;
- `doc_ids` and `doc_ends`: the documents that end in the sequence and their exclusive end offsets.

Documents are packed contiguously and may span sequences, but never files. A Parquet manifest lists
the files in order. Each task attempt writes to unique file names and only files from the successful
attempt are listed, so losing an executor cannot corrupt the output.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from skyledger.llm.arrays import (
    to_binary_array,
    flat_values,
    to_list_array,
    offsets_to_row_indices,
)
from skyledger.llm.tasks import map_batches, split_batches, sanitise_text
from skyledger.llm.tokenizer import END_ID, ID_TYPE, Vocabulary
from skyledger.runtime import get_task_count
from skyledger.sources import files

SEQUENCE_LENGTH = 1024
SEQUENCES_PER_BATCH = 512
TOKENS_PER_FILE = 64 * 1024 * 1024


def write_token_files(
    docs: DataFrame,
    vocabulary: Vocabulary,
    output_dir: str,
    sequence_length: int = SEQUENCE_LENGTH,
    tokens_per_file: int = TOKENS_PER_FILE,
    end_id: int = END_ID,
) -> None:
    """Encode every text, append `end_id`, and write the token ids in ascending `doc_id` order.

    `output_dir` must be new and accessible to both Spark and PyArrow. Files roll over shortly after
    reaching `tokens_per_file`. A null or empty text is encoded as just `end_id`. Every row is written:
    null ids sort first, and duplicate ids are ordered by text hash. Empty input produces an empty
    manifest and no token files. Texts are never truncated, and other columns are ignored.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{output_dir}/manifest"):
        raise FileExistsError(f"{output_dir} already holds token files")
    uri = files.to_uri(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = split_batches(batches)
        for file_index, first_chunk in enumerate(chunks):
            encoder = vocabulary.encoder()
            file_name = f"tokens-{uuid.uuid4().hex}.arrows"
            fits_uint16 = max(encoder.id_limit, end_id + 1) <= 1 << 16
            file_system, path = _resolve_file_system(uri)
            file_system.create_dir(path)
            with file_system.open_output_stream(f"{path}/{file_name}") as sink:
                writer = _SequenceWriter(
                    sink, sequence_length, np.uint16 if fits_uint16 else np.uint32
                )
                for chunk in chain([first_chunk], chunks):
                    writer.add(chunk["doc_id"], *encoder.encode(chunk["text"], end_id))
                    if writer.n_tokens >= tokens_per_file:
                        break
                writer.close()
            yield pa.record_batch(
                {
                    "number": [file_index],
                    "file": [file_name],
                    "n_tokens": [writer.n_tokens],
                }
            )

    # The input partition id is the last range key, so even heavily duplicated rows are spread across tasks.
    sorted_docs = (
        docs.select(
            col("doc_id").cast("long"),
            sanitise_text().alias("text"),
            spark_partition_id().alias("split"),
        )
        .repartitionByRange("doc_id", xxhash64("text"), "split")
        .sortWithinPartitions("doc_id", xxhash64("text"))
    )
    written_files = map_batches(
        sorted_docs, write_partition, "number long, file string, n_tokens long"
    )
    file_window = Window.orderBy("task", "number")
    manifest = written_files.withColumn("task", spark_partition_id()).select(
        "file",
        (F.sum("n_tokens").over(file_window) - col("n_tokens")).alias("start"),
        "n_tokens",
    )
    manifest.write.parquet(f"{output_dir}/manifest")


def read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the manifest: each `file`, its global token offset `start`, and `n_tokens` excluding padding."""
    return spark.read.parquet(f"{input_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document with `doc_id`, the global token offset `start`, `n_tokens` and `ids`.

    `ids` includes the end token and is packed as little-endian unsigned 32-bit integers.
    """
    uri = files.to_uri(spark, input_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = _resolve_file_system(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_stream(f"{path}/{entry['file']}") as source:
                yield from _reassemble_documents(
                    pa.ipc.open_stream(source), entry["start"]
                )

    manifest = read_manifest(spark, input_dir).repartition(
        get_task_count(spark, small=False)
    )
    return map_batches(
        manifest, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class MappedSequences:
    """Random access to the sequences in a memory-mapped local file. Opening it reads only the batch headers."""

    def __init__(self, path: str):
        self._table = pa.ipc.open_stream(pa.memory_map(path)).read_all()

    def __len__(self) -> int:
        return len(self._table)

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views of the mapped file."""
        return (
            self._table["input_ids"][number].values.to_numpy(),
            self._table["attention_mask"][number].values,
        )


class _SequenceWriter:
    """Buffers token ids and writes them in batches of fixed-length sequences."""

    def __init__(self, sink: pa.NativeFile, length: int, id_type: type):
        self.length, self.n_tokens = length, 0
        self.schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_type), length),
                "attention_mask": pa.list_(pa.bool_(), length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_ends": pa.list_(pa.int32()),
            }
        )
        self.stream = pa.ipc.new_stream(sink, self.schema)
        self.ids = np.zeros(0, id_type)
        self.doc_ids = pa.array([], pa.int64())
        self.ends = np.zeros(0, int)

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        self.doc_ids = pa.concat_arrays([self.doc_ids, doc_ids])
        self.ends = np.concatenate([self.ends, len(self.ids) + offsets[1:]])
        self.ids = np.concatenate([self.ids, ids.astype(self.ids.dtype)])
        self.n_tokens += len(ids)
        while len(self.ids) >= SEQUENCES_PER_BATCH * self.length:
            self._write_batch(SEQUENCES_PER_BATCH)

    def close(self) -> None:
        if len(self.ids):
            self._write_batch(-(-len(self.ids) // self.length))
        self.stream.close()

    def _write_batch(self, n_sequences: int) -> None:
        size = n_sequences * self.length
        ids = self.ids[:size]
        mask = np.repeat([True, False], [len(ids), size - len(ids)])
        list_offsets = np.searchsorted(
            self.ends, np.arange(n_sequences + 1) * self.length, "right"
        )
        n_docs = int(list_offsets[-1])
        columns = [
            pa.FixedSizeListArray.from_arrays(
                pa.array(np.pad(ids, (0, size - len(ids)))), self.length
            ),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length),
            to_list_array(self.doc_ids[:n_docs], list_offsets),
            to_list_array(
                ((self.ends[:n_docs] - 1) % self.length + 1).astype(np.int32),
                list_offsets,
            ),
        ]
        self.stream.write_batch(pa.record_batch(columns, self.schema))
        self.ids, self.doc_ids, self.ends = (
            self.ids[size:],
            self.doc_ids[n_docs:],
            self.ends[n_docs:] - size,
        )


def _reassemble_documents(
    batches: Iterable[pa.RecordBatch], start: int
) -> Iterator[pa.RecordBatch]:
    carryover = np.zeros(0, ID_TYPE)
    for batch in batches:
        unpadded_ids = (
            batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
        )
        ids = np.concatenate([carryover, unpadded_ids.to_numpy()], dtype=ID_TYPE)
        ends, list_offsets = flat_values(batch["doc_ends"])
        bounds = np.append(
            0,
            len(carryover)
            + offsets_to_row_indices(list_offsets) * batch["input_ids"].type.list_size
            + ends,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].flatten(),
                "start": start + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": to_binary_array(ids, bounds),
            }
        )
        carryover = ids[bounds[-1] :]
        start = start + bounds[-1]


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path, mapping Hadoop's `s3a://` scheme to `s3://`."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
