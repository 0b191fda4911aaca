"""Test the language models against a pure-Python Kneser-Ney reference and on held-out texts."""

import math
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm.language import (
    DISCOUNT,
    NGRAM_ORDER,
    HashedModels,
    fit_language_models,
    extract_ngrams,
    with_rejection_flag,
)
from tests.comparing import assert_tables_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_doc_id,
    documents,
    prose,
)


def make_labelled_documents(spark, seeds, num_words=60):
    langs = [lang for _ in seeds for lang in SYLLABLES]
    return documents(
        spark,
        [prose(seed, num_words, lang) for seed in seeds for lang in SYLLABLES],
        lang=langs,
    )


@pytest.fixture(scope="module")
def models(spark):
    return fit_language_models(make_labelled_documents(spark, range(40)))


def reference_cross_entropy(training_texts, text):
    def to_ngrams(source):
        normalized = " " * (NGRAM_ORDER - 1)
        for character in source:
            normalized += (
                character.lower()
                if character.isalpha()
                else "" if normalized[-1] == " " else " "
            )
        return [
            normalized[end - NGRAM_ORDER : end]
            for end in range(NGRAM_ORDER, len(normalized) + 1)
        ]

    counts = {
        NGRAM_ORDER: Counter(
            ngram for source in training_texts for ngram in to_ngrams(source)
        )
    }
    for order in range(NGRAM_ORDER - 1, 0, -1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    @cache
    def probability(ngram):
        if not ngram:
            return 2**-16
        context_counts = [
            count
            for other, count in counts[len(ngram)].items()
            if other[:-1] == ngram[:-1]
        ]
        discounted = max(counts[len(ngram)][ngram] - DISCOUNT, 0)
        return (
            (discounted + DISCOUNT * len(context_counts) * probability(ngram[1:]))
            / sum(context_counts)
            if context_counts
            else probability(ngram[1:])
        )

    return -sum(math.log2(probability(ngram)) for ngram in to_ngrams(text)) / len(
        to_ngrams(text)
    )


def test_cross_entropy_matches_python_reference(spark, models):
    texts = [prose(70, 15, "bb"), "  Schung, xyz 12 berlich!", "ü"]
    training_texts = [prose(seed, 60, "bb") for seed in range(40)]

    actual = collect_by_doc_id(
        models.identify(documents(spark, texts)), "cross_entropy"
    )

    assert actual == pytest.approx(
        [reference_cross_entropy(training_texts, text) for text in texts]
    )


@pytest.mark.parametrize("context", ["kal", "q", "xxka"])
def test_probabilities_sum_to_one(models, context):
    last_ngram = extract_ngrams(pa.array([context]))[0][-1]
    continuations = last_ngram << 16 | np.arange(1, 2**16, dtype=np.uint64)

    sums = (
        HashedModels(models.languages, models.entries.toArrow())
        .probabilities(continuations)
        .sum(axis=1)
    )

    assert sums == pytest.approx([1, 1, 1], abs=1e-4)


@pytest.mark.parametrize("words", [2, 200])
def test_identifies_language_of_held_out_texts(spark, models, words):
    docs = make_labelled_documents(spark, range(100, 130), words)

    assert collect_by_doc_id(models.identify(docs), "lang_pred") == collect_by_doc_id(
        docs, "lang"
    )


def test_only_texts_without_letters_are_undetermined(spark, models):
    result = (
        models.identify(documents(spark, EDGE_CASE_TEXTS))
        .toArrow()
        .sort_by("doc_id")
        .to_pylist()
    )

    for text, row in zip(EDGE_CASE_TEXTS, result, strict=True):
        if any(map(str.isalpha, text or "")):
            assert row["lang_pred"] in SYLLABLES and 0 < row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["cross_entropy"]) == (
                "und",
                0,
                None,
            )


def test_results_are_unchanged_when_model_exceeds_broadcast_limit(spark, models):
    docs = documents(spark, [*EDGE_CASE_TEXTS, prose(1), prose(2, 30, "cc")])
    docs = docs.union(docs.filter("doc_id > 8"))

    assert_tables_equal(
        models.identify(docs, most_broadcast_entries=10),
        models.identify(docs).toArrow(),
    )


def test_ties_break_alphabetically_and_training_ignores_unlabelled_texts(spark):
    tied_models = fit_language_models(
        documents(spark, ["same words", "same words", "other"], lang=["zz", "yy", None])
    )
    empty_models = fit_language_models(
        documents(spark, ["other"], lang=pa.array([None], pa.string()))
    )

    assert tied_models.identify(documents(spark, ["other"])).first()[1:3] == ("yy", 0.5)
    assert empty_models.identify(documents(spark, ["other"])).first()[1:3] == (
        "und",
        0.0,
    )


def test_rejects_unknown_languages_with_bounded_false_rejection_rate(spark, models):
    known_docs = make_labelled_documents(spark, range(100, 200))
    unknown_text = (
        "The quick brown fox jumps over the lazy dog while the wizards box. " * 7
    )
    docs = known_docs.select("doc_id", "text").union(
        documents(spark, [unknown_text, "?"], doc_id=[1000, 1001])
    )

    *known_rejected, unknown_rejected, non_alpha_rejected = collect_by_doc_id(
        with_rejection_flag(models.identify(docs), known_docs, 0.05), "rejected"
    )

    assert 0 < np.mean(known_rejected) <= 0.05
    assert unknown_rejected and non_alpha_rejected
