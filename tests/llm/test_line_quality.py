"""Test line labelling against brute-force enumeration, and text metrics against a pure-Python reference."""

import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from skyledger.llm.line_quality import (
    LineModel,
    extract_content_text,
    fit_line_model,
    likelihood_gradient,
    viterbi,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    junk,
    make_labels_df,
    prose,
    very_long_text,
)


def path_score(log_odds, labels, transition_weight):
    return np.dot(log_odds, labels) + transition_weight * sum(
        a == b for a, b in zip(labels, labels[1:])
    )


def reference_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def assess_texts(spark, texts, model=LineModel()):
    return collect_by_doc_id(
        documents(spark, texts).select("doc_id", model.assess().alias("result")),
        "result",
    )


@pytest.mark.parametrize("cohesion", [-1.0, 0.0, 0.7, 3.0])
def test_viterbi_matches_brute_force(cohesion):
    offsets = np.cumsum([0, 1, 0, 2, 5, 8, 8, 3])
    log_odds = np.random.default_rng(1).normal(0, 2, offsets[-1])

    actual = viterbi(log_odds, offsets, cohesion)

    for start, end in zip(offsets, offsets[1:]):
        paths = product([False, True], repeat=end - start)
        assert tuple(actual[start:end]) == max(
            paths, key=lambda y: path_score(log_odds[start:end], y, cohesion)
        )


def test_viterbi_labels_ties_as_content():
    assert viterbi(np.zeros(3), np.array([0, 3]), 1.0).all()


def test_likelihood_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    features = rng.random((7, 3))
    labels = rng.random(7) < 0.5
    params = rng.normal(size=4)

    def compute_loss(weights):
        total = 0
        for chain in (slice(0, 4), slice(4, 7)):
            log_odds = features[chain] @ weights[:-1]
            scores = [
                path_score(log_odds, y, weights[-1])
                for y in product([False, True], repeat=len(log_odds))
            ]
            total += np.logaddexp.reduce(scores) - path_score(
                log_odds, labels[chain], weights[-1]
            )
        return total

    numerical_gradient = [
        (compute_loss(params + step) - compute_loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(4)
    ]
    line_positions = np.array([0, 1, 2, 3, 0, 1, 2])
    assert likelihood_gradient(
        params, features, labels, line_positions
    ) == pytest.approx(numerical_gradient, abs=1e-6)


def test_text_metrics_match_python_reference(spark):
    repeated_span = " ".join(f"w{i}" for i in range(15))
    threshold_text = (
        f"{repeated_span} {' '.join(f'u{i}' for i in range(30))} {repeated_span}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "c a b c",
        "a a a a",
        prose(1, 49),
        prose(1, 50),
        threshold_text,
        threshold_text + " w0 w1 w2",
    ]
    texts += [*map(junk, range(4)), very_long_text(), prose(2), prose(2)]

    for text, result in zip(texts, assess_texts(spark, texts), strict=True):
        assert result.items() >= reference_measures(text or "").items()
        assert len(result["content_lines"]) == (text or "").count("\n") + 1
        assert not (result["base_failed"] and result["kept"])


def test_short_line_label_depends_on_adjacent_lines(spark):
    menu = "Home | News | Shop | Help"
    heading = "Chapter 12"
    in_prose = f"{prose(1, 40)}\n{heading}\n{prose(2, 40)}"
    in_menu = f"{menu}\n{heading}\n<< {menu} >>"

    prose_result, menu_result = assess_texts(spark, [in_prose, in_menu])

    assert prose_result["content_lines"] == [True, True, True]
    assert menu_result["content_lines"] == [False, False, False]


def test_filters_by_content_ratio_and_extracts_content(spark):
    page = f"Home | News | Shop\n\n{prose(1)}\nAll rights reserved."
    docs = documents(spark, [page, f"{prose(2, 40)}\n{junk(4)}", None])
    result = docs.select("*", LineModel().assess().alias("result"))
    result = result.select(
        "doc_id",
        "result.kept",
        extract_content_text("result.content_lines").alias("content"),
    )

    assert collect_by_doc_id(result, "kept") == [True, False, False]
    assert collect_by_doc_id(result, "content") == [prose(1), prose(2, 40), ""]


def test_trained_model_rejects_listings_that_default_model_accepts(spark):
    def make_listing(seed):
        words = prose(seed).replace(".", "").split()
        return "\n".join(
            " ".join(words[start : start + 3]) for start in range(0, len(words), 3)
        )

    docs = documents(
        spark,
        [prose(seed, 400) if seed % 2 else make_listing(seed) for seed in range(200)],
    )
    model = fit_line_model(
        docs, make_labels_df(spark, [seed % 2 for seed in range(200)])
    )
    held_out_texts = [prose(500), make_listing(501), junk(504)]

    assert [result["kept"] for result in assess_texts(spark, held_out_texts)] == [
        True,
        True,
        False,
    ]
    assert [
        result["kept"] for result in assess_texts(spark, held_out_texts, model)
    ] == [True, False, False]


def test_fit_returns_default_model_without_labels(spark):
    assert (
        fit_line_model(documents(spark, [prose(1)]), make_labels_df(spark, [None]))
        == LineModel()
    )
