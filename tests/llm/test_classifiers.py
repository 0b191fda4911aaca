"""Test the toxicity and quality classifiers on held-out texts, and the sampling of their training sets."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from skyledger.llm.arrays import row_sums
from skyledger.llm.quality_classifier import (
    FtrlConfig,
    fit_quality_model,
    hashed_ngrams,
)
from skyledger.llm.tasks import ROW_BYTES
from skyledger.llm.toxicity import ToxicityModel, fit_toxicity_model
from skyledger.llm.training import build_training_set
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    junk,
    make_labels_df,
    prose,
    very_long_text,
)

# Made-up placeholders for insults and group names.
INSULTS = ("grubnix", "snarfle")
GROUPS = ("zorbians", "quillfolk")


def score_texts(spark, model, texts):
    return np.array(
        collect_by_doc_id(
            documents(spark, texts).select("doc_id", model.score().alias("score")),
            "score",
        )
    )


def test_margin_includes_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    model = ToxicityModel(
        np.arange(6), -1.0, rng.normal(size=6), rng.normal(size=(6, 3))
    )
    active_terms = [0, 2, 3, 5]

    margins, _ = model.margins(np.array(active_terms), np.array([0, 0, 4]))

    interaction_sum = sum(
        model.factors[a] @ model.factors[b]
        for a in active_terms
        for b in active_terms
        if a < b
    )
    assert margins == pytest.approx(
        [-1.0, -1.0 + model.weights[active_terms].sum() + interaction_sum]
    )


def test_factors_learn_interactions_that_linear_model_cannot(spark):
    """Each insult is toxic with only one group, an XOR pattern that is not linearly separable."""
    rng = random.Random(0)
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(300)]
    texts = [
        f"{INSULTS[a]} {prose(seed, 20)} {GROUPS[b]}"
        for seed, (a, b) in enumerate(pairs)
    ]
    docs = documents(spark, texts + [prose(seed, 20) for seed in range(300, 600)])
    labels_df = make_labels_df(spark, [int(a == b) for a, b in pairs] + [0] * 300)
    held_out_texts = [
        f"{prose(900, 20)} {group.title()}, {insult}!"
        for insult in INSULTS
        for group in GROUPS
    ]

    factor_predictions = (
        score_texts(spark, fit_toxicity_model(docs, labels_df), held_out_texts) >= 0.7
    )
    linear_predictions = (
        score_texts(spark, fit_toxicity_model(docs, labels_df, rank=0), held_out_texts)
        >= 0.7
    )

    assert factor_predictions.tolist() == [True, False, False, True]
    assert linear_predictions.tolist() != [True, False, False, True]


def test_detects_insult_at_end_of_long_text(spark):
    texts = [
        f"{prose(seed)} {INSULTS[seed % 2] if seed % 5 == 0 else ''}"
        for seed in range(300)
    ]
    model = fit_toxicity_model(
        documents(spark, texts),
        make_labels_df(spark, [int(n % 5 == 0) for n in range(300)]),
    )

    toxic, *clean = score_texts(
        spark,
        model,
        [f"{very_long_text()} {INSULTS[0]}", very_long_text(), *EDGE_CASE_TEXTS],
    )

    assert toxic > 0.7
    assert 0 <= min(clean) and max(clean) < 0.3
    assert clean[1] == clean[2]


def test_distinguishes_unseen_insult_variant_from_benign_word_with_same_prefix(spark):
    texts = [
        f"{prose(seed)} {'grubbel' if seed % 5 else INSULTS[0]}{seed}"
        for seed in range(300)
    ]
    model = fit_toxicity_model(
        documents(spark, texts),
        make_labels_df(spark, [int(n % 5 == 0) for n in range(300)]),
    )

    toxic, clean = score_texts(
        spark, model, [f"{prose(900)} {stem}ish" for stem in (INSULTS[0], "grubbel")]
    )

    assert toxic > 0.7 and clean < 0.3


def test_selects_most_predictive_terms_regardless_of_partitioning(spark):
    docs = documents(
        spark,
        [f"{prose(seed)} {INSULTS[0] if seed % 5 == 0 else ''}" for seed in range(100)],
    )
    labels_df = make_labels_df(spark, [int(n % 5 == 0) for n in range(100)])

    model, repartitioned_model = (
        fit_toxicity_model(df, labels_df, most_terms=2)
        for df in (docs, docs.repartition(3))
    )

    assert (
        len(model.terms) == 2
        and model.terms.tolist() == repartitioned_model.terms.tolist()
    )
    assert model.weights.tolist() == repartitioned_model.weights.tolist()
    assert (score_texts(spark, model, [INSULTS[0], prose(900)]) >= 0.7).tolist() == [
        True,
        False,
    ]


def test_quality_model_generalizes_to_held_out_texts_and_another_language(spark):
    docs = documents(
        spark, [junk(seed) if seed % 3 == 0 else prose(seed) for seed in range(240)]
    )
    model = fit_quality_model(
        docs, make_labels_df(spark, [int(seed % 3 > 0) for seed in range(240)])
    )
    high_quality_texts = [
        prose(seed, 20 + seed % 300, lang)
        for seed in range(500, 800, 20)
        for lang in ("aa", "bb")
    ]

    assert (
        score_texts(spark, model, [*high_quality_texts, very_long_text()]) >= 0.3
    ).all()
    assert (
        score_texts(spark, model, [junk(seed) for seed in range(500, 540)]) < 0.3
    ).all()
    edge_scores = score_texts(spark, model, EDGE_CASE_TEXTS)
    assert ((0 <= edge_scores) & (edge_scores <= 1)).all() and edge_scores[
        0
    ] == edge_scores[1] == edge_scores[2]


def test_two_ftrl_updates_match_published_formula():
    config = FtrlConfig(alpha=0.5, beta=1.0, l1=0.1, l2=0.2, epochs=1)
    z = n = 0.0

    def compute_weight():
        return (
            0.0
            if abs(z) <= 0.1
            else -(z - np.sign(z) * 0.1) / ((1.0 + n**0.5) / 0.5 + 0.2)
        )

    for _ in range(2):
        gradient = 1 / (1 + np.exp(-2 * compute_weight())) - 1
        z, n = (
            z + gradient - ((n + gradient**2) ** 0.5 - n**0.5) / 0.5 * compute_weight(),
            n + gradient**2,
        )

    model = config.train(
        np.array([7, 9, 7]),
        np.array([1, 0.01, 1]),
        np.array([0, 2, 3]),
        np.array([1, 1]),
    )

    assert model.buckets.tolist() == [7]
    assert [model.weights[0], model.bias] == pytest.approx(
        [compute_weight(), compute_weight()]
    )


def test_features_have_unit_norm_and_are_independent_of_batch():
    buckets, values, offsets = hashed_ngrams(pa.array([prose(1), "", prose(2), "x x"]))
    single_text_buckets, _, _ = hashed_ngrams(pa.array([prose(2)]))

    assert row_sums(values**2, offsets) == pytest.approx([1, 0, 1, 1])
    assert buckets[offsets[2] : offsets[3]].tolist() == single_text_buckets.tolist()


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
def test_scores_default_to_one_half_without_labels(spark, fit):
    model = fit(documents(spark, [prose(1)]), make_labels_df(spark, []))

    assert score_texts(spark, model, [prose(1), None]).tolist() == [0.5, 0.5]


def test_training_set_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    docs = documents(spark, [f"{n:044}" for n in range(100)])
    labels_df = make_labels_df(spark, [n % 2 for n in range(100)])

    def sample_texts(df, max_rows, max_bytes):
        texts, labels = build_training_set(
            df, labels_df, col("text"), max_rows, max_bytes
        )
        assert [int(text) % 2 for text in texts.to_pylist()] == labels.tolist()
        return texts.to_pylist()

    row_limited_sample = sample_texts(docs, 30, 10**6)
    assert len(row_limited_sample) == 30
    assert (
        sample_texts(docs.repartition(5), 30, 10 * (44 + ROW_BYTES))
        == row_limited_sample[:10]
    )
