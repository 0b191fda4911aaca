"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from skyledger.llm.corpus import Corpus
from tests.comparing import collect_sorted_rows
from tests.llm.texts import junk, library_ids, prose, unpack_uint32, write_corpus


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    """Write a corpus of clean texts (IDs 0-39), junk (40-59), a short text (60), notices (61) and duplicates (62-63)."""
    notices = "\n".join(
        f"{prose(seed, 10)} All rights reserved." for seed in range(100, 108)
    )
    texts = [*map(prose, range(40)), *map(junk, range(40, 60)), prose(60, 30), notices]
    texts += [prose(3), prose(4).replace(prose(4).split()[50], "changed", 1)]
    documents = [
        (doc_id, text, "aa", "web", len(text)) for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, int(doc_id < 40), 0) for doc_id in range(60)]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=documents, labels=labels
    )


def test_each_filter_drops_expected_documents_and_preserves_others(spark, corpus):
    docs = Corpus(spark, corpus).documents

    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(40, 60), (60, 61), (62, 63)]
    ):
        filtered_df = stage(spark, docs, corpus)
        assert filtered_df.dtypes == docs.dtypes
        assert collect_sorted_rows(filtered_df) == [
            row for row in collect_sorted_rows(docs) if row[0] not in dropped_ids
        ]
        docs = spark.createDataFrame(filtered_df.toArrow())


def test_pipeline_outputs_exactly_the_clean_documents(spark, corpus):
    pieces = collect_sorted_rows(
        corpus_pipeline.run_pipeline(spark, corpus), "doc_id", "ids"
    )

    assert [(doc_id, unpack_uint32(ids)) for doc_id, ids in pieces] == [
        (doc_id, [*library_ids(prose(doc_id)), 2]) for doc_id in range(40)
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, odd_corpus, name, stage
):
    docs = Corpus(spark, odd_corpus).documents

    result = stage(spark, docs, odd_corpus)
    ids = result.toArrow()["doc_id"].to_pylist()

    assert result.dtypes == docs.dtypes or name == "best_fit_packing"
    assert {0, 90, None} <= set(ids)
    assert ids.count(1) == (1 if name == "near_dedup" else 3)


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run_pipeline(spark, empty_corpus).collect() == []
