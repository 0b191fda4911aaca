"""Shared vocabulary and edge-case dataset fixtures for the corpus tests."""

import pytest
from pyspark.sql import SparkSession

from skyledger.llm.tokenizer import Vocabulary
from tests.llm.texts import EDGE_CASE_TEXTS, junk, prose, very_long_text, write_corpus

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = tuple(
    "score predicted held_out kept label labels class_id digest row size salt bucket cell ids piece start length "
    "offset sequence_id rank vector n_words words count features assessment split lang_pred".split()
)


@pytest.fixture(scope="session")
def vocabulary(spark: SparkSession) -> Vocabulary:
    return Vocabulary.load(spark)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to tables with nulls in every column, edge-case and very long texts, duplicates and conflicting columns."""
    texts = [
        *map(prose, range(24)),
        *map(junk, range(24, 40)),
        *EDGE_CASE_TEXTS,
        very_long_text(),
        prose(0),
    ]
    documents = [
        (doc_id, text, "aa", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    documents += [
        documents[1],
        documents[1],
        (None, prose(99), "aa", "web", 1),
        (90, prose(90), None, None, None),
    ]
    labels = [(doc_id, int(doc_id < 24), int(doc_id % 8 == 0)) for doc_id in range(40)]
    labels += [labels[2], (None, 1, 1), (41, None, None), (777, 0, 1)]
    embeddings = [(i * 50, [i % 3, 1.0]) for i in range(8)]
    embeddings += [
        embeddings[0],
        (None, [1.0, 1.0]),
        (400, None),
        (500, [None, 1.0]),
        (600, [float("nan"), 1.0]),
    ]
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    return write_corpus(
        data_dir,
        CONFLICTING_COLUMNS,
        documents=documents,
        labels=labels,
        embeddings=embeddings,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
