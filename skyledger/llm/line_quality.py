"""Quality filtering: label each line as content or boilerplate, and keep documents that are mostly content.

The lines of a document are modelled as a two-state linear-chain conditional random field (CRF). A
line's features give its log-odds of being content, and adjacent lines get a transition bonus for
sharing a label. This keeps a short heading surrounded by prose and drops a prose-like line inside a
navigation menu. The Viterbi algorithm finds the most likely label sequence.
"""

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, get, split

from skyledger.llm.arrays import (
    flatten_bytes,
    flat_values,
    to_list_array,
    mix64,
    sizes_to_offsets,
    offsets_to_row_indices,
    positions_in_row,
    row_sums,
)
from skyledger.llm.tasks import to_struct_array, apply_text_udf, sanitise_text
from skyledger.llm.training import build_training_set, minimise, sigmoid
from skyledger.llm.words import TokenizedTexts, byte_class, lag_within_rows, split_words

# Default weight of each line feature in the log-odds of content, before any training. Feature values
# range from 0 to 1; a `*_share` feature is a fraction of the line's characters or words.
RULE_WEIGHTS = {
    "always": 0.0,
    "length": 4.0,
    "ends_sentence": 1.0,
    "punctuation_share": -10.0,
    "digit_share": -6.0,
    "symbol_word_share": -14.0,
    "capital_word_share": -8.0,
    "stutter_share": -14.0,
    "repeat_word_share": -2.0,
    "first_or_last": -0.5,
    "duplicate": -12.0,
    "site_notice": -12.0,
}
FEATURES = list(RULE_WEIGHTS)
# Phrases that flag a short line as website boilerplate.
SITE_NOTICE_PATTERN = (
    r"(?i)all rights reserved|©|(licensed|released) under|privacy policy|terms of (use|service)|"
    r"(uses?|accept( all)?) cookies|cookie (policy|settings)|skip to (main )?content|click here|"
    r"(subscribe to|sign up for) our|follow us on|share (this|on) |back to top|enable javascript"
)
MAX_NOTICE_WORDS = 30
FULL_LENGTH_WORDS = 40
TRAINING_PASSAGE_LINES = 3
TRAINING_CHAIN_LINES = 16

ASSESSMENT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_share double, content_lines array<boolean>"
)
_SYMBOLS = byte_class("#*$%&|<>")
_PUNCTUATION = byte_class(string.punctuation)
_DIGITS = byte_class(string.digits)


@dataclass(frozen=True)
class LineModel:
    """A CRF with one weight per entry in `FEATURES` and a `cohesion` bonus for equal adjacent labels."""

    weights: tuple[float, ...] = tuple(RULE_WEIGHTS.values())
    cohesion: float = 1.5

    def assess(
        self,
        text: Column | str = "text",
        min_words: int = 50,
        max_repeat_percent: int = 50,
        min_content_share: float = 0.5,
    ) -> Column:
        """Return a struct column with the quality metrics and filter decision for each text.

        - `n_words`: number of words, split on ASCII whitespace.
        - `word_chars`: number of code points in those words.
        - `n_symbols`: number of occurrences of the characters `#*$%&|<>`.
        - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
        - `n_repeat_words`: number of words covered by a trigram that occurs more than once in the text.
        - `base_failed`: whether the text has too few words or too many repeated words.
        - `content_lines`: one label per line; blank lines are never content.
        - `content_share`: fraction of `word_chars` in content lines, or 0 if there are no words.
        - `kept`: whether the text passes the base checks and meets `min_content_share`.

        Null text is treated as empty: its counts are 0 and it is not kept. Rows are scored
        independently, including duplicates, and ties between label sequences are broken in favour of
        content. Texts are never truncated, no other column is read or modified, and empty input gives
        empty output.
        """

        def assess_texts(texts: pa.Array) -> pa.Array:
            lines = _extract_line_features(texts)
            is_content = np.zeros(len(lines.chars), bool)
            is_content[lines.chars > 0] = viterbi(
                lines.features @ self.weights, lines.chains, self.cohesion
            )
            counts = lines.counts
            content_share = row_sums(
                lines.chars * is_content, lines.offsets
            ) / np.maximum(counts["word_chars"], 1)
            is_repetitive = (
                100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]
            )
            base_failed = (counts["n_words"] < min_words) | is_repetitive
            return to_struct_array(
                **counts,
                base_failed=base_failed,
                kept=~base_failed & (content_share >= min_content_share),
                content_share=content_share,
                content_lines=to_list_array(is_content, lines.offsets),
            )

        return apply_text_udf(assess_texts, ASSESSMENT_SCHEMA, text)


def extract_content_text(
    content_lines: Column | str, text: Column | str = "text"
) -> Column:
    """Return the text with only the lines that `LineModel.assess` labelled as content."""
    lines = split(sanitise_text(text), "\n")
    return array_join(F.filter(lines, lambda _, index: get(content_lines, index)), "\n")


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 2000,
    max_bytes: int = 8 * 1024 * 1024,
    prior_strength: float = 20.0,
) -> LineModel:
    """Fit the line model to a corpus using document-level quality labels.

    Lines of a good document are labelled as content, except for duplicates and site notices; lines of
    a bad document are labelled as boilerplate. Training maximises the conditional likelihood of these
    labels under a Gaussian prior centred on the rule weights, so it returns the rule weights if there
    are no labels. It samples at most `max_rows` documents and `max_bytes` of text; see
    `build_training_set`.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        lines = _extract_line_features(texts)
        return to_list_array(
            lines.features.astype(np.float32).ravel(), lines.chains * len(FEATURES)
        )

    features_col = apply_text_udf(extract_features, "array<float>", "text")
    sample, doc_labels = build_training_set(
        docs, labels, features_col, max_rows, max_bytes
    )
    values, offsets = flat_values(sample)
    features, chain_offsets = values.reshape(-1, len(FEATURES)).astype(
        float
    ), offsets // len(FEATURES)
    is_flagged = features[
        :, [FEATURES.index("duplicate"), FEATURES.index("site_notice")]
    ].any(axis=1)
    is_content = doc_labels[offsets_to_row_indices(chain_offsets)] & ~is_flagged
    # Labels rarely change within a document, which would teach the CRF to ignore a bad line between
    # good ones. To avoid this, shuffle passages from all documents into fixed-length chains.
    passage_ids = np.cumsum(
        positions_in_row(chain_offsets) % TRAINING_PASSAGE_LINES == 0, dtype=np.uint64
    )
    order = np.argsort(mix64(passage_ids), kind="stable")
    features, is_content, positions = (
        features[order],
        is_content[order],
        np.arange(len(order)) % TRAINING_CHAIN_LINES,
    )
    prior = np.array([*LineModel.weights, LineModel.cohesion])

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        return likelihood_gradient(
            params, features, is_content, positions
        ) + prior_strength * (params - prior)

    *weights, cohesion = minimise(compute_gradient, prior, steps=100, rate=0.2).tolist()
    return LineModel(tuple(weights), cohesion)


def viterbi(
    log_odds: np.ndarray, chain_offsets: np.ndarray, cohesion: float
) -> np.ndarray:
    """Return the highest-scoring label sequence for each chain, where True means content.

    With two states, the forward pass only needs the score margin of the best path ending in content
    over the best path ending in boilerplate.
    """
    has_prev = (positions_in_row(chain_offsets) > 0).tolist()
    margins = log_odds.tolist()
    for i in range(len(margins)):
        if has_prev[i]:
            prev_margin = margins[i - 1]
            margins[i] += max(prev_margin + cohesion, 0) - max(prev_margin, cohesion)
    is_content = [margin >= 0 for margin in margins]
    for i in reversed(range(len(margins))):
        if has_prev[i]:
            is_content[i - 1] = (
                margins[i - 1] + (cohesion if is_content[i] else -cohesion) >= 0
            )
    return np.array(is_content, bool)


def likelihood_gradient(
    params: np.ndarray,
    features: np.ndarray,
    is_content: np.ndarray,
    positions: np.ndarray,
) -> np.ndarray:
    """Compute the gradient of the negative log-likelihood using the forward-backward algorithm.

    `params` holds the weights followed by the cohesion. `positions` is each line's zero-based index
    within its chain.
    """
    log_odds = features @ params[:-1]
    cohesion = params[-1]

    def compute_message(belief: np.ndarray) -> np.ndarray:
        return np.logaddexp(belief + cohesion, 0) - np.logaddexp(belief, cohesion)

    lines_by_position = [
        np.flatnonzero(positions == pos)
        for pos in range(1, positions.max(initial=0) + 1)
    ]
    forward = log_odds.copy()
    backward = log_odds.copy()
    for lines in lines_by_position:
        forward[lines] += compute_message(forward[lines - 1])
    for lines in reversed(lines_by_position):
        backward[lines - 1] += compute_message(backward[lines])

    pair_ends = np.flatnonzero(positions)
    left = forward[pair_ends - 1]
    right = backward[pair_ends]
    same_label_prob = sigmoid(
        cohesion + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
    )
    weight_gradient = (sigmoid(forward + backward - log_odds) - is_content) @ features
    return np.append(
        weight_gradient,
        (same_label_prob - (is_content[pair_ends] == is_content[pair_ends - 1])).sum(),
    )


@dataclass(frozen=True)
class _LineFeatures:
    """Per-text `counts`, per-line `chars`, and the `features` of non-blank lines.

    `offsets` marks the text boundaries among all lines, and `chains` among non-blank lines.
    """

    counts: dict[str, np.ndarray]
    chars: np.ndarray
    offsets: np.ndarray
    features: np.ndarray
    chains: np.ndarray


def _extract_line_features(texts: pa.Array) -> _LineFeatures:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    offsets = sizes_to_offsets(lines_by_text.value_lengths().to_numpy())
    words = split_words(lines)
    line_counts = _compute_line_counts(words, words.offsets[offsets])
    n_words = np.diff(words.offsets)
    has_words = n_words > 0
    chain_offsets = sizes_to_offsets(row_sums(has_words, offsets))
    line_keys = (
        offsets_to_row_indices(offsets) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = pd.Index(line_keys).duplicated() & has_words

    short_lines = pc.if_else(n_words <= MAX_NOTICE_WORDS, lines, "").filter(has_words)
    last_words = words.vocabulary.take(words.codes[words.offsets[1:][has_words] - 1])
    positions = positions_in_row(chain_offsets)
    word_counts = n_words[has_words]
    chars = line_counts["chars"][has_words]
    features = {
        "always": np.ones(len(word_counts)),
        "length": np.minimum(np.log1p(word_counts) / np.log1p(FULL_LENGTH_WORDS), 1),
        "ends_sentence": pc.match_substring_regex(last_words, r"[.?!。？！][\"”’')]?$"),
        "punctuation_share": line_counts["punctuation"][has_words] / chars,
        "digit_share": line_counts["digits"][has_words] / chars,
        "symbol_word_share": line_counts["symbol_words"][has_words] / word_counts,
        "capital_word_share": line_counts["capital_words"][has_words] / word_counts,
        "stutter_share": line_counts["stutters"][has_words] / word_counts,
        "repeat_word_share": line_counts["repeat_words"][has_words] / word_counts,
        "first_or_last": (positions == 0) | (np.roll(positions, -1) == 0),
        "duplicate": is_duplicate[has_words],
        "site_notice": pc.match_substring_regex(short_lines, SITE_NOTICE_PATTERN),
    }
    counts = {
        "n_words": n_words,
        "word_chars": line_counts["chars"],
        "n_symbols": line_counts["symbols"],
        "n_dup_lines": is_duplicate,
        "n_repeat_words": line_counts["repeat_words"],
    }
    return _LineFeatures(
        counts={name: row_sums(values, offsets) for name, values in counts.items()},
        chars=line_counts["chars"],
        offsets=offsets,
        features=np.column_stack(
            [np.asarray(features[name], float) for name in FEATURES]
        ),
        chains=chain_offsets,
    )


def _compute_line_counts(
    words: TokenizedTexts, text_offsets: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute per-line character and word counts. `text_offsets` marks the text boundaries among the words."""
    vocab_bytes, offsets = flatten_bytes(words.vocabulary)
    chars = pc.utf8_length(words.vocabulary).to_numpy()
    symbols = row_sums(_SYMBOLS[vocab_bytes], offsets)
    counts_by_code = {
        "chars": chars,
        "symbols": symbols,
        "punctuation": row_sums(_PUNCTUATION[vocab_bytes], offsets),
        "digits": row_sums(_DIGITS[vocab_bytes], offsets),
        "symbol_words": symbols > 0,
        "capital_words": np.asarray(pc.utf8_is_upper(words.vocabulary)) & (chars > 1),
    }
    counts_by_word = {
        name: values[words.codes] for name, values in counts_by_code.items()
    } | {
        "stutters": words.codes == lag_within_rows(words.codes, words.offsets, -1),
        "repeat_words": _in_repeated_window(
            words.codes, text_offsets, len(words.vocabulary)
        ),
    }
    return {
        name: row_sums(values, words.offsets) for name, values in counts_by_word.items()
    }


def _in_repeated_window(
    codes: np.ndarray, offsets: np.ndarray, vocab_size: int, ngram_size: int = 3
) -> np.ndarray:
    """Flag words covered by an n-gram that repeats within their text, using exact n-gram ids, not hashes."""
    ends = np.flatnonzero(positions_in_row(offsets) >= ngram_size - 1)
    ngram_ids = offsets_to_row_indices(offsets)[ends]
    for lag in range(ngram_size):
        ngram_ids, _ = pd.factorize(ngram_ids * vocab_size + codes[ends - lag])
    repeated_ends = ends[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(codes), bool)
    for lag in range(ngram_size):
        is_covered[repeated_ends - lag] = True
    return is_covered
