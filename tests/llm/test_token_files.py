"""Test token file round trips, layout and zero-copy reads."""

from pathlib import Path

import pyarrow as pa
import pytest

from skyledger.llm.token_files import (
    MappedSequences,
    read_manifest,
    read_token_files,
    write_token_files,
)
from tests.comparing import collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    library_ids,
    prose,
    unpack_uint32,
    very_long_text,
)


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_documents_round_trip_in_doc_id_order(spark, vocabulary, tmp_path, end_id):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 7,
        " a" * 15,
        *(prose(seed, 10 * seed) for seed in range(40)),
    ]
    doc_ids = [37 * i % 101 - 50 for i in range(len(texts))]
    output_dir = str(tmp_path / "with blank")

    write_token_files(
        documents(spark, texts, doc_id=doc_ids),
        vocabulary,
        output_dir,
        sequence_length=8,
        end_id=end_id,
    )

    start = 0
    for (doc_id, text), row in zip(
        sorted(zip(doc_ids, texts)),
        collect_sorted_rows(read_token_files(spark, output_dir)),
        strict=True,
    ):
        expected = [*library_ids(text), end_id]
        assert (*row[:3], unpack_uint32(row[3])) == (
            doc_id,
            start,
            len(expected),
            expected,
        )
        start += len(expected)


def test_files_roll_over_at_document_boundaries(spark, vocabulary, out_dir):
    docs = documents(spark, ["first", very_long_text(), "last"])

    write_token_files(docs, vocabulary, out_dir, tokens_per_file=1)

    spans = collect_sorted_rows(read_token_files(spark, out_dir), "start", "n_tokens")
    assert spans == collect_sorted_rows(
        read_manifest(spark, out_dir), "start", "n_tokens"
    )
    assert spans[1] == (2, len(library_ids(very_long_text())) + 1)


def test_writes_all_rows_with_null_or_duplicate_ids(spark, vocabulary, out_dir):
    write_token_files(
        documents(spark, ["a", "a", "b c"], doc_id=[1, 1, None]), vocabulary, out_dir
    )

    assert collect_sorted_rows(read_token_files(spark, out_dir), "start", "doc_id") == [
        (0, None),
        (3, 1),
        (5, 1),
    ]


def test_sequences_are_zero_copy_views_of_memory_mapped_file(
    spark, vocabulary, out_dir
):
    expected = [*library_ids(prose(1, 3000)), 2]
    write_token_files(
        documents(spark, [prose(1, 3000)]), vocabulary, out_dir, sequence_length=7
    )
    file_name = read_manifest(spark, out_dir).first().file
    allocated_before = pa.total_allocated_bytes()

    sequences = MappedSequences(f"{out_dir}/{file_name}")
    (ids, mask), (last_ids, last_mask) = sequences[600], sequences[-1]

    assert pa.total_allocated_bytes() <= allocated_before and not ids.flags.owndata
    assert len(sequences) == -(-len(expected) // 7)
    assert ids.tolist() == expected[4200:4207] and mask.true_count == 7
    assert len(last_ids) == 7 and last_mask.true_count == (len(expected) - 1) % 7 + 1


def test_ignores_orphaned_file_and_refuses_to_overwrite_committed_output(
    spark, vocabulary, out_dir
):
    Path(out_dir).mkdir()
    # Simulate the partial file a task leaves behind when its executor is lost.
    Path(out_dir, "tokens-0.arrows").write_bytes(b"cut off")

    write_token_files(documents(spark, ["a"]), vocabulary, out_dir)

    assert collect_sorted_rows(
        read_token_files(spark, out_dir), "doc_id", "n_tokens"
    ) == [(0, 2)]
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ["b"]), vocabulary, out_dir)
