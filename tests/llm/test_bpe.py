"""Test BPE encoding and decoding against the tokenizer library, using texts that stress chunk boundaries."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import bpe
from skyledger.llm.chunks import Chunks
from skyledger.llm.tokenizer import Vocabulary
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    library,
    library_ids,
    prose,
    tokenizer_path,
)

FRAGMENTS = [
    *" \n\t\r\xa0\x85\x1c 　'.,|<>0179éß日😀",
    *"   |\n\n| the|ing|tion|'s|'re|'ll|S|endoftext|aaaaaaa".split("|"),
    "<|endoftext|>",
]


def generate_edge_case_texts(count, fragment_limit):
    rng = random.Random(0)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(fragment_limit)))
        for _ in range(count)
    ]


def split_by_offsets(ids, offsets):
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def test_cached_encoding_matches_library(vocabulary, monkeypatch):
    monkeypatch.setattr("skyledger.llm.tokenizer.REMEMBERED_PIECES", 500)
    texts = generate_edge_case_texts(3000, 12)

    for _ in range(2):
        assert split_by_offsets(*vocabulary.encoder().encode(pa.array(texts))) == list(
            map(library_ids, texts)
        )


@pytest.mark.parametrize("chunk_bytes", [32, 128])
def test_stitch_corrects_tokens_at_chunk_boundaries(vocabulary, chunk_bytes):
    texts = [
        *generate_edge_case_texts(200, 900),
        "",
        prose(1, 500).replace(" ", "").replace(".", ""),
        "",
    ]
    chunks = Chunks.of(pa.array(texts), chunk_bytes)
    encoded_chunks = [
        np.array(library_ids(chunk.decode()), "<u4").tobytes()
        for chunk in chunks.contents.to_pylist()
    ]

    ids, offsets = chunks.stitch(pa.array(encoded_chunks), vocabulary.encoder())

    assert split_by_offsets(ids, offsets) == list(map(library_ids, texts))
    assert ids.tobytes() != b"".join(encoded_chunks)


def test_chunk_boundaries_are_shift_resistant():
    passage = prose(1, 2000)
    original = Chunks.of(pa.array([passage]), 256).fingerprints()
    shifted = Chunks.of(
        pa.array(["other", f"{prose(2, 33)} {passage}"]), 256
    ).fingerprints()

    assert len(original) > 20 and set(original[2:]) <= set(shifted)


@pytest.mark.parametrize("most_shared_bytes", [0, 2000, bpe.MAX_SHARED_BYTES])
def test_dictionary_size_affects_chunk_reuse_but_not_token_ids(
    spark, vocabulary, most_shared_bytes
):
    texts = [
        *(f"{prose(seed, 20 + seed)} {prose(99, 900)}" for seed in range(12)),
        *EDGE_CASE_TEXTS,
    ]

    encoded_df = bpe.encode(
        documents(spark, texts), vocabulary, True, 256, most_shared_bytes
    )
    result = encoded_df.toArrow().sort_by("doc_id").to_pydict()

    assert result["ids"] == list(map(library_ids, texts))
    assert result["decoded"] == [text or "" for text in texts]
    reuse_ratio = result["n_shared_chunks"][0] / result["n_chunks"][0]
    assert {0: reuse_ratio == 0, 2000: 0 < reuse_ratio < 0.5}.get(
        most_shared_bytes, reuse_ratio > 0.8
    )


def test_decode_matches_library_for_arbitrary_ids(spark, vocabulary):
    rng = random.Random(0)
    id_lists = [
        [rng.randrange(limit) for _ in range(9)]
        for limit in (256, 50_257)
        for _ in range(300)
    ]
    id_lists += [list(range(50_257)), [], [40, 99_999, 50_256]]
    docs = documents(
        spark,
        [""] * (len(id_lists) + 2),
        ids=pa.array([*id_lists, None, [None, -1, 40]]),
    )

    decoded = collect_by_doc_id(
        docs.select("doc_id", bpe.decode("ids", vocabulary).alias("text")), "text"
    )

    assert decoded == [
        *library().decode_batch(id_lists, skip_special_tokens=False),
        "",
        "I",
    ]


def test_non_byte_level_tokenizer_encodes_whole_texts_and_rejects_chunk_reuse(spark):
    word_vocabulary = Vocabulary.load(spark, tokenizer_path("word_bpe_49k.json"))
    encoder = word_vocabulary.encoder()
    texts = generate_edge_case_texts(100, 12)

    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert split_by_offsets(*encoder.encode(pa.array(texts))) == expected
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(spark, texts), word_vocabulary)
