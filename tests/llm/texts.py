"""Synthetic text and table builders for the tests."""

import os
import random
import struct
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

SYLLABLES = {
    "aa": "ka lo mi nu pe ra si to va de".split(),
    "bb": "sch ung ber ein lich tz keit ach ü pf".split(),
    "cc": "ми ро да не ску ла то вы ше за".split(),
}
DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)


def prose(seed: int, words: int = 120, lang: str = "aa") -> str:
    """Generate sentences in a synthetic language, with about 40 words per line."""
    rng = random.Random(f"{lang}{seed}")
    parts = []
    for position in range(1, words + 1):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        parts.append(word.capitalize() if position % 10 == 1 else word)
        parts.append(
            ".\n" if position % 40 == 0 else ". " if position % 10 == 0 else " "
        )
    return "".join(parts).strip()


def junk(seed: int) -> str:
    """Generate low-quality text using one of four corruptions, selected by the seed."""
    words = prose(seed).split()
    return (
        " | ".join(words),
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(word for word in words[:10] for _ in range(12)),
    )[seed % 4]


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace `num_edits` randomly chosen words with unique placeholders."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "x",
    "12345 678 !!!",
    "a b c a b c a b c\na b c a b c a b c\n\n\na b c a b c a b c ",
    "nul\0inside \x0bvertical\x0cfeed \x1c\x1f\x85 no\xa0break em　 wide",
    "İstanbul ǅ ß ÉTÉ é K 日本語のテキスト 😀👩‍🚀 𝔘𝔫𝔦",
    "it's we're  <|endoftext|>  I'll x<|endoftext|>y <|endoftext| \n\n\nz   ",
    "y" * 20_000,
]


@cache
def very_long_text() -> str:
    """Return a text longer than a task processes in a single batch."""
    return prose(0, 320_000)


def documents(
    spark: SparkSession, texts: list[str | None], **columns: list
) -> DataFrame:
    """Build a documents DataFrame with sequential IDs from 0, unless `columns` overrides them."""
    base_columns = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(base_columns | columns))


def make_labels_df(spark: SparkSession, labels: list[int | None]) -> DataFrame:
    """Build a labels DataFrame with sequential document IDs from 0."""
    doc_ids = pa.array(range(len(labels)), pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": doc_ids, "label": pa.array(labels, pa.int32())})
    )


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by `doc_id`."""
    return df.toArrow().sort_by("doc_id")[column].to_pylist()


def write_corpus(
    data_dir: Path, extra_columns: tuple[str, ...] = (), **tables: list[tuple]
) -> str:
    """Write the three input tables as Parquet, empty unless rows are given, with dummy `extra_columns` on each."""
    for name, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "labels": LABELS_SCHEMA,
        "embeddings": EMBEDDINGS_SCHEMA,
    }.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in tables.get(name, [])], schema
        )
        for column in extra_columns:
            table = table.append_column(column, pa.repeat("extra", len(table)))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def tokenizer_path(filename: str = "byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


@cache
def library() -> Tokenizer:
    """Load the reference tokenizer from the `tokenizers` library."""
    return Tokenizer.from_file(tokenizer_path())


def library_ids(text: str | None) -> list[int]:
    return library().encode(text or "", add_special_tokens=False).ids


def unpack_uint32(packed_ids: bytes) -> list[int]:
    """Decode bytes as little-endian unsigned 32-bit integers."""
    return list(struct.unpack(f"<{len(packed_ids) // 4}I", packed_ids))
