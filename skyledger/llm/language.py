"""Language identification using one interpolated Kneser-Ney character model per language.

Letters are lower-cased and each run of other characters collapses to a single space. An n-gram of up
to four symbols is packed into 64 bits, with the last symbol in the lowest bits. No symbol is zero, so
the packed value also encodes the n-gram's length. Counts are aggregated over all training texts and
stored in a DataFrame; tasks look them up in arrays sorted by hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    log,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from skyledger.llm.arrays import find_key_indices, mix64, sizes_to_offsets, row_sums
from skyledger.llm.tasks import (
    ROW_BYTES,
    SLICE_BYTES,
    map_batches,
    repartition_if_small,
    split_batches,
    sanitise_text,
)
from skyledger.llm.words import lag_within_rows
from skyledger.runtime import broadcast_if_small, ship_package, materialize

NGRAM_ORDER = 4
DISCOUNT = 0.75
UNDETERMINED = "und"
# Each entry uses 20 bytes of task memory.
MAX_BROADCAST_ENTRIES = 2_000_000

_SYMBOL_BITS = 16
_SPACE_SYMBOL = ord(" ")
_PREDICTION_SCHEMA = (
    "doc_id long, lang_pred string, score double, cross_entropy double, n_symbols long"
)


@dataclass(frozen=True)
class LanguageModels:
    """Fitted models: the sorted `languages` and a table with one row per language and n-gram.

    Each row holds the `language` index, the `gram` and its Kneser-Ney `count`. If the n-gram is also a
    context, `followers` is the number of distinct symbols seen after it and `total` sums their counts.
    """

    languages: list[str]
    entries: DataFrame

    def identify(
        self, docs: DataFrame, most_broadcast_entries: int = MAX_BROADCAST_ENTRIES
    ) -> DataFrame:
        """Return `doc_id` and the predicted language for each row of `docs`, including duplicates.

        `lang_pred` is the language with the lowest `cross_entropy`, in bits per symbol over the text's
        `n_symbols`; ties are broken alphabetically. `score` is that language's posterior probability,
        with the evidence scaled by the square root of the length because neighbouring n-grams are
        highly correlated. If the text is null or has no letters, or no language was trained, the result
        is "und" with a score of 0 and null cross-entropy. Texts are never truncated, null ids are
        preserved, other columns are ignored, and empty input returns no rows.

        Models with at most `most_broadcast_entries` entries are broadcast. For larger models, documents
        are hashed into blocks and each block is joined to only the entries it needs, with the same result.
        """
        texts = repartition_if_small(
            docs.select(col("doc_id").cast("long"), sanitise_text().alias("text"))
        )
        if self.entries.count() > most_broadcast_entries:
            return _identify_in_blocks(texts, self.languages, self.entries)
        bc_models = docs.sparkSession.sparkContext.broadcast(
            HashedModels(self.languages, self.entries.toArrow())
        )
        return map_batches(
            texts,
            lambda batches: map(bc_models.value.identify, split_batches(batches)),
            _PREDICTION_SCHEMA,
        )


def fit_language_models(docs: DataFrame) -> LanguageModels:
    """Fit n-gram models on every `text` with a non-null `lang`. Rows are not deduplicated."""
    labelled = docs.where(col("lang").isNotNull()).select(
        "lang", sanitise_text().alias("text")
    )
    counts = map_batches(
        repartition_if_small(labelled),
        _count_ngrams,
        "lang string, gram long, count long",
    )
    levels = [
        materialize(counts.groupBy("lang", "gram").agg(F.sum("count").alias("count")))
    ]
    # Lower orders use continuation counts (distinct preceding symbols) instead of raw frequencies.
    for order in reversed(range(1, NGRAM_ORDER)):
        levels.append(
            levels[-1]
            .groupBy("lang", col("gram").bitwiseAND(_ngram_mask(order)).alias("gram"))
            .count()
        )
    languages = sorted(
        row.lang for row in levels[0].select("lang").distinct().collect()
    )
    entries = (
        reduce(DataFrame.unionByName, levels)
        .selectExpr(
            "lang",
            f"stack(2, gram, count, 0L, 0L, gram >>> {_SYMBOL_BITS}, 0L, count, 1L)"
            " AS (gram, count, total, followers)",
        )
        .withColumn(
            "language",
            array_position(lit(languages).cast("array<string>"), col("lang")) - 1,
        )
        .groupBy("language", "gram")
        .agg(*(F.sum(name).alias(name) for name in ("count", "total", "followers")))
    )
    return LanguageModels(languages, materialize(entries))


def with_rejection_flag(
    predictions: DataFrame, labelled: DataFrame, false_rejection_rate: float = 0.01
) -> DataFrame:
    """Add a `rejected` flag for texts whose cross-entropy is too high even for the predicted language.

    Thresholds are calibrated on the predictions that match the `lang` of the same `doc_id` in `labelled`,
    rejecting at most `false_rejection_rate` of them. Short texts have higher variance, so each base-4
    logarithmic length bucket has its own threshold. Texts in a bucket without calibration data are
    accepted, but undetermined texts are always rejected.
    """
    bucketed = materialize(predictions).withColumns(
        {
            "band": floor(log(4.0, col("n_symbols") + 1)),
            "centibits": ceil(100 * col("cross_entropy")),
        }
    )
    thresholds = materialize(
        bucketed.join(
            labelled.select("doc_id", col("lang").alias("lang_pred")),
            ["doc_id", "lang_pred"],
            "semi",
        )
        .groupBy("lang_pred", "band")
        .agg(
            expr(
                f"percentile_disc({1 - false_rejection_rate}) WITHIN GROUP (ORDER BY centibits) AS most"
            )
        )
    )
    rejected = coalesce(col("centibits") > col("most"), col("centibits").isNull())
    return bucketed.join(
        broadcast_if_small(thresholds), ["lang_pred", "band"], "left"
    ).select(*predictions.columns, rejected.alias("rejected"))


class HashedModels:
    """In-memory models used by tasks: sorted n-gram hashes and their statistics for each language."""

    def __init__(self, languages: list[str], entries: pa.Table):
        self.languages = languages
        hashes = mix64(entries["gram"].to_numpy().view(np.uint64))
        lang_ids = entries["language"].to_numpy()
        stats = np.column_stack(
            [entries[name].to_numpy() for name in ("count", "total", "followers")]
        )
        order = np.lexsort((hashes, lang_ids))
        indices_by_lang = np.split(
            order, np.searchsorted(lang_ids[order], np.arange(len(languages)) + 1)
        )[:-1]
        self.hashes = [hashes[indices] for indices in indices_by_lang]
        # Append a sentinel row of zeros for n-grams that are not found.
        self.figures = [
            np.vstack([stats[indices], [0, 0, 0]]).astype(np.float32)
            for indices in indices_by_lang
        ]

    def probabilities(self, ngrams: np.ndarray, order: int = NGRAM_ORDER) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given its context, for each language."""
        if order == 0:
            return np.full((len(self.languages), len(ngrams)), 0.5**_SYMBOL_BITS)
        codes, suffixes = pd.factorize(ngrams & _ngram_mask(order - 1))
        backoff_probs = self.probabilities(suffixes, order - 1)[:, codes]
        count, _, _ = self._look_up(ngrams)
        _, total, followers = self._look_up(ngrams >> _SYMBOL_BITS)
        interpolated = (
            np.maximum(count - DISCOUNT, 0) + DISCOUNT * followers * backoff_probs
        ) / np.maximum(total, 1)
        return np.where(total > 0, interpolated, backoff_probs)

    def identify(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Predict the language of each document in a batch."""
        ngrams, offsets = extract_ngrams(docs["text"])
        lengths = np.diff(offsets)
        is_scorable = (lengths > 0) & bool(self.languages)
        entropies = np.zeros((1, len(docs)))
        if self.languages:
            codes, unique_ngrams = pd.factorize(ngrams)
            bits = [
                row_sums(surprisals[codes], offsets)
                for surprisals in -np.log2(self.probabilities(unique_ngrams))
            ]
            entropies = np.array(bits) / np.maximum(lengths, 1)
        min_entropy = entropies.min(axis=0)
        labels = pa.array([UNDETERMINED, *self.languages])
        return pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "lang_pred": labels.take(is_scorable * (entropies.argmin(axis=0) + 1)),
                "score": is_scorable
                / np.exp2((min_entropy - entropies) * np.sqrt(lengths)).sum(axis=0),
                "cross_entropy": pa.array(min_entropy, mask=~is_scorable),
                "n_symbols": lengths,
            }
        )

    def _look_up(self, ngrams: np.ndarray) -> np.ndarray:
        """Return `count`, `total` and `followers` for each n-gram in each language."""
        query_hashes, inverse = np.unique(mix64(ngrams), return_inverse=True)
        lang_stats = [
            stats[find_key_indices(hashes, query_hashes)]
            for hashes, stats in zip(self.hashes, self.figures)
        ]
        return np.array(lang_stats)[:, inverse].transpose(2, 0, 1)


def extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram ending at each symbol and per-text offsets. Texts are left-padded with spaces."""
    strings = texts.to_pylist()
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<i4")
    offsets = sizes_to_offsets(np.array([len(text) for text in strings]))
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    symbol_lookup = np.zeros(unique_code_points.max(initial=0) + 1, np.uint16)
    symbol_lookup[unique_code_points] = [
        _encode_symbol(chr(code_point)) for code_point in unique_code_points
    ]
    symbols = symbol_lookup.take(code_points)
    keep_mask = (symbols != _SPACE_SYMBOL) | (
        lag_within_rows(symbols, offsets, _SPACE_SYMBOL) != _SPACE_SYMBOL
    )
    offsets -= np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    columns = [symbols[keep_mask]]
    while len(columns) < NGRAM_ORDER:
        columns.append(lag_within_rows(columns[-1], offsets, _SPACE_SYMBOL))
    return (
        np.column_stack(columns).astype("<u2", copy=False).view("<u8").ravel(),
        offsets,
    )


def _encode_symbol(character: str) -> int:
    """Return a letter's lower-case code point. Rare letters beyond 16 bits share the unused surrogate range."""
    if not character.isalpha():
        return _SPACE_SYMBOL
    code_point = ord(character.lower()[0])
    return (
        code_point if code_point >> _SYMBOL_BITS == 0 else 0xD800 + code_point % 0x800
    )


def _ngram_mask(order: int) -> int:
    return (1 << _SYMBOL_BITS * order) - 1


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in split_batches(batches):
        langs = docs["lang"].dictionary_encode()
        for code, lang in enumerate(langs.dictionary):
            ngrams, _ = extract_ngrams(
                docs["text"].filter(langs.indices.to_numpy() == code)
            )
            ngrams, counts = np.unique(ngrams.view(np.int64), return_counts=True)
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "count": counts}
            )


def _identify_in_blocks(
    texts: DataFrame, languages: list[str], entries: DataFrame
) -> DataFrame:
    """Score documents in blocks, joining each block to only the model entries for its n-grams."""

    def get_required_ngrams(docs: pa.Table) -> pa.Table:
        ngrams = np.concatenate(
            [
                np.unique(extract_ngrams(batch["text"])[0])
                for batch in split_batches(docs.to_batches())
            ]
        )
        suffixes = np.concatenate(
            [ngrams & _ngram_mask(order + 1) for order in range(NGRAM_ORDER)]
        )
        required_ngrams = np.union1d(suffixes, suffixes >> _SYMBOL_BITS).view(np.int64)
        return pa.table(
            {
                "block": pa.repeat(docs["block"][0], len(required_ngrams)),
                "gram": required_ngrams,
            }
        )

    def identify_block(docs: pa.Table, block_entries: pa.Table) -> pa.Table:
        models = HashedModels(languages, block_entries)
        predictions = pa.Table.from_batches(
            map(models.identify, split_batches(docs.to_batches()))
        )
        return predictions.append_column("count", docs["count"])

    ship_package(texts.sparkSession)
    total_bytes = texts.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 0
    block_id = pmod(
        xxhash64("doc_id", "text"), lit(total_bytes // (8 * SLICE_BYTES) + 1)
    )
    blocks = (
        texts.groupBy("doc_id", "text")
        .count()
        .withColumn("block", block_id)
        .groupBy("block")
    )
    matched_entries = blocks.applyInArrow(
        get_required_ngrams, "block long, gram long"
    ).join(entries, "gram")
    scored = blocks.cogroup(matched_entries.groupBy("block")).applyInArrow(
        identify_block, f"{_PREDICTION_SCHEMA}, count long"
    )
    return scored.withColumn("count", explode(sequence(lit(1), "count"))).drop("count")
