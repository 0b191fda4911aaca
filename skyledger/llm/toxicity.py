"""Toxicity classifier: a factorization machine over hashed terms (Rendle, 2010).

Each term has a weight and a small latent vector, and each pair of terms contributes the dot product of
their vectors. Unlike a linear model, it can therefore learn that two terms are toxic together but
harmless on their own. Features are binary term presence, so an insult is not diluted in a long text.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, log, when

from skyledger.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flat_values,
    to_list_array,
    mix64,
    sizes_to_offsets,
    offsets_to_row_indices,
    row_sums,
)
from skyledger.llm.tasks import (
    map_batches,
    split_batches,
    apply_text_udf,
    sanitise_text,
)
from skyledger.llm.training import draw_sample, collect_features, minimise, sigmoid
from skyledger.llm.words import TokenizedTexts, byte_class, hash_strings, split_words
from skyledger.runtime import cached

# Stem length varies by word, so supervised feature selection chooses among these prefix lengths.
STEM_LENGTHS = range(3, 9)
# Critical value of the G-test at p = 0.001.
MIN_G_STATISTIC = 10.83
_PUNCTUATION_TO_SPACE = np.where(
    byte_class(string.punctuation), ord(" "), np.arange(256)
).astype(np.uint8)


@dataclass(frozen=True)
class ToxicityModel:
    """Factorization machine over sorted hashed `terms`, each with an entry in `weights` and a row in `factors`."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return a column with the probability that each text is toxic.

        A null or empty text scores the same as any text with no known terms. Rows are scored
        independently, so identical texts get identical scores. Texts are never truncated, no other column
        is read or modified, and empty input produces empty output.
        """

        def score_texts(texts: pa.Array) -> pa.Array:
            margins, _ = self.margins(
                *_find_term_indices(self.terms, *_hash_terms(texts))
            )
            return pa.array(sigmoid(margins))

        return apply_text_udf(score_texts, "double", text)

    def margins(
        self, term_indices: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute each text's log-odds and summed factor vector from its term indices.

        Pairwise interactions are computed in linear time as 0.5 * (square of the sum - sum of the squares).
        """
        factor_sums = row_sums(self.factors[term_indices], offsets)
        term_scores = self.weights - 0.5 * (self.factors**2).sum(axis=1)
        return (
            self.bias
            + row_sums(term_scores[term_indices], offsets)
            + 0.5 * (factor_sums**2).sum(axis=1),
            factor_sums,
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    most_rows: int = 20_000,
    most_bytes: int = 64 * 1024 * 1024,
    most_terms: int = 16_384,
    rank: int = 4,
) -> ToxicityModel:
    """Fit a toxicity model on a sample of at most `most_rows` documents and `most_bytes` of text.

    See `draw_sample` for how `labels` is interpreted. The model keeps up to `most_terms` terms that are
    significantly more frequent in toxic texts, each with `rank` factors. With no labels, every text scores 0.5.
    """
    with cached(draw_sample(docs, labels, most_rows, most_bytes)) as sample:
        terms, g_statistics = _select_predictive_terms(sample, most_terms)
        features_col = apply_text_udf(
            lambda texts: to_list_array(
                *_find_term_indices(terms, *_hash_terms(texts))
            ),
            "array<int>",
            "text",
        )
        features, targets = collect_features(sample, features_col)
    return train(terms, g_statistics, *flat_values(features), targets, rank)


def train(
    terms: np.ndarray,
    g_statistics: np.ndarray,
    term_indices: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    rank: int,
    weight_penalty: float = 0.1,
    factor_penalty: float = 1.0,
) -> ToxicityModel:
    """Minimise the logistic loss with an L1 penalty on the weights and an L2 penalty on the factors.

    `term_indices` and `offsets` give each text's indices into `terms`. `g_statistics` has one value per term.
    """
    rows_by_term = offsets_to_row_indices(offsets)[
        np.argsort(term_indices, kind="stable")
    ]
    term_offsets = sizes_to_offsets(np.bincount(term_indices, minlength=len(terms)))
    # Penalise low G statistics more, so the more significant term is preferred when two explain the same text.
    penalty_scale = np.sqrt(g_statistics.max(initial=1) / g_statistics)[:, None]

    def build_model(params: np.ndarray) -> ToxicityModel:
        term_params = params[1:].reshape(-1, rank + 1)
        return ToxicityModel(
            terms, float(params[0]), term_params[:, 0], term_params[:, 1:]
        )

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        model = build_model(params)
        margins, factor_sums = model.margins(term_indices, offsets)
        errors = (sigmoid(margins) - labels)[:, None]
        weight_grad = row_sums(errors[rows_by_term], term_offsets)
        factor_grad = (
            row_sums((errors * factor_sums)[rows_by_term], term_offsets)
            - weight_grad * model.factors
        )
        weight_grad += weight_penalty * penalty_scale * np.sign(model.weights)[:, None]
        factor_grad += factor_penalty * penalty_scale * model.factors
        return np.append(
            errors.sum() + 0.01 * model.bias, np.hstack([weight_grad, factor_grad])
        )

    initial_params = np.append(
        0, np.random.default_rng(0).normal(0, 0.01, len(terms) * (rank + 1))
    )
    learning_rates = np.append(0.5, np.array([0.5] + [0.1] * rank) / penalty_scale)
    return build_model(
        minimise(compute_gradient, initial_params, steps=300, rate=learning_rates)
    )


def _select_predictive_terms(
    sample: DataFrame, most_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most significant terms that at least double the odds of toxicity, sorted, and their G statistics."""
    n_toxic, n_clean = sample.selectExpr(
        "double(count_if(label))", "double(count_if(NOT label))"
    ).first()
    toxic, clean = col("toxic"), col("clean")
    alt_log_likelihood = _log_likelihood(toxic, clean) + _log_likelihood(
        n_toxic - toxic, n_clean - clean
    )
    top_terms = (
        map_batches(
            sample.withColumn("text", sanitise_text()),
            _count_terms,
            "term int, toxic long, clean long",
        )
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .filter(toxic * (n_clean - clean) >= 2 * clean * (n_toxic - toxic))
        .select(
            "term",
            (
                2 * (alt_log_likelihood - _log_likelihood(lit(n_toxic), lit(n_clean)))
            ).alias("evidence"),
        )
        .filter(col("evidence") > MIN_G_STATISTIC)
        .orderBy(desc("evidence"), "term")
        .limit(most_terms)
        .toArrow()
        .sort_by("term")
    )
    return top_terms["term"].to_numpy(), top_terms["evidence"].to_numpy()


def _log_likelihood(toxic: Column, clean: Column) -> Column:
    """Compute the Bernoulli log-likelihood of the toxic and clean counts at the maximum-likelihood rate."""
    return sum(
        when(count > 0, count * log(count / (toxic + clean))).otherwise(0)
        for count in (toxic, clean)
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's toxic and clean document frequencies for each slice of labelled texts."""
    for batch in split_batches(batches):
        words, hashes = _hash_terms(batch["text"])
        terms = np.sort(pc.unique(hashes.ravel()))
        term_indices, offsets = _find_term_indices(terms, words, hashes)
        is_toxic = np.repeat(np.asarray(batch["label"]), np.diff(offsets))
        toxic, clean = (
            np.bincount(term_indices[mask], minlength=len(terms))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch({"term": terms, "toxic": toxic, "clean": clean})


def _hash_terms(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the tokenized texts and 32-bit hashes of each distinct word's lower-case form and stems.

    Prefixes approximate stems, which lets inflected forms share parameters. If a word is too short for a
    given stem length, its full-word hash is reused so that short words are not counted multiple times.
    """
    data, offsets = flatten_bytes(texts)
    words = split_words(
        to_binary_array(_PUNCTUATION_TO_SPACE[data], offsets).view(pa.string())
    )
    lowered = pc.utf8_lower(words.vocabulary)
    lengths = pc.utf8_length(lowered).to_numpy()
    hashes = np.repeat(hash_strings(lowered)[:, None], 1 + len(STEM_LENGTHS), axis=1)
    for column, stem_length in enumerate(STEM_LENGTHS, 1):
        stems = pc.utf8_slice_codeunits(
            lowered.filter(lengths > stem_length), 0, stem_length
        ).dictionary_encode()
        hashes[lengths > stem_length, column] = mix64(hash_strings(stems.dictionary))[
            stems.indices.to_numpy()
        ]
    return words, (hashes >> 32).astype(np.int32)


def _find_term_indices(
    terms: np.ndarray, words: TokenizedTexts, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct indices into `terms` as a flat array with row offsets."""
    indices = (
        pc.index_in(hashes.ravel(), pa.array(terms))
        .fill_null(-1)
        .to_numpy()
        .reshape(hashes.shape)
    )
    match_positions = np.flatnonzero((indices >= 0).any(axis=1)[words.codes])
    matches = indices[words.codes[match_positions]]
    keys, _ = np.unique(
        (offsets_to_row_indices(words.offsets)[match_positions, None] << 32 | matches)[
            matches >= 0
        ],
        return_counts=True,
    )
    return keys.astype(np.int32), np.searchsorted(
        keys, np.arange(len(words.offsets)) << 32
    )
