"""Job entry points that run each corpus operator on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from skyledger.llm import bpe, packing, token_files
from skyledger.llm.corpus import Corpus, in_fold
from skyledger.llm.language import fit_language_models, with_rejection_flag
from skyledger.llm.licenses import scan_licenses
from skyledger.llm.line_quality import LineModel, fit_line_model
from skyledger.llm.near_duplicates import NearDuplicateDetector
from skyledger.llm.quality_classifier import fit_quality_model
from skyledger.llm.tasks import repartition_if_small
from skyledger.llm.tokenizer import Vocabulary
from skyledger.llm.top_k import quantise, top_k
from skyledger.llm.toxicity import fit_toxicity_model
from skyledger.runtime import new_run_folder

# (held-out fold index, number of folds) for each model.
QUALITY_FOLD = (0, 5)
TOXICITY_FOLD = (1, 3)
LANGUAGE_FOLD = (2, 4)
LEAST_QUALITY = 0.3
LEAST_TOXICITY = 0.7


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics, content/boilerplate line labels and a keep flag for each document.

    If the corpus has quality labels, the rule weights are fitted to them first.
    """
    corpus = Corpus(spark, data_dir)
    model = LineModel()
    if corpus.has_labels:
        model = fit_line_model(
            corpus.documents, corpus.training_labels("quality", in_fold(*QUALITY_FOLD))
        )
    assessed = repartition_if_small(corpus.documents).select(
        "doc_id", model.assess().alias("assessment")
    )
    return assessed.select("doc_id", "assessment.*").drop("content_lines")


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = LEAST_TOXICITY
) -> DataFrame:
    """Score every document for toxicity. Rows marked `held_out` are excluded from training."""
    corpus = Corpus(spark, data_dir)
    held_out = in_fold(*TOXICITY_FOLD)
    model = fit_toxicity_model(
        corpus.documents, corpus.training_labels("toxic", held_out)
    )
    return _build_predictions(corpus.documents, held_out, model.score(), threshold)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document. Rows marked `held_out` are excluded from training."""
    docs = Corpus(spark, data_dir).documents
    held_out = in_fold(*LANGUAGE_FOLD)
    train_docs = docs.filter(~held_out)
    predictions = with_rejection_flag(
        fit_language_models(train_docs).identify(docs), train_docs
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str | None = None,
    length: int = packing.SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack all documents into sequences and return each piece's position and the CRC-32 of its token ids."""
    pieces = packing.split_into_pieces(
        Corpus(spark, data_dir).documents, Vocabulary.load(spark, tokenizer), length
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), length
    )


def duplicate_classes(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = NearDuplicateDetector.threshold,
) -> DataFrame:
    """Cluster exact and near duplicates, using each cluster's minimum document id as `class_id`."""
    return NearDuplicateDetector(threshold).classes(Corpus(spark, data_dir).documents)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses mentioned or quoted in each document."""
    return scan_licenses(Corpus(spark, data_dir).documents)


def token_export(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write Arrow token files, then read them back and return each document's location and CRC-32."""
    tokens_dir = f"{out_dir or new_run_folder(spark)}/tokens"
    token_files.write_token_files(
        Corpus(spark, data_dir).documents, Vocabulary.load(spark, tokenizer), tokens_dir
    )
    return (
        token_files.read_token_files(spark, tokens_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def quality_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = LEAST_QUALITY
) -> DataFrame:
    """Score every document for quality. Rows marked `held_out` are excluded from training."""
    corpus = Corpus(spark, data_dir)
    held_out = in_fold(*QUALITY_FOLD)
    model = fit_quality_model(
        corpus.documents, corpus.training_labels("quality", held_out)
    )
    return _build_predictions(corpus.documents, held_out, model.score(), threshold)


def nearest_vectors(
    spark: SparkSession, data_dir: str, *, k: int = 10, query_step: int = 100
) -> DataFrame:
    """Find the top `k` neighbours by inner product for each vector whose id is a multiple of `query_step`."""
    vectors = Corpus(spark, data_dir).embeddings.select(
        "vec_id", quantise("embedding").alias("vector")
    )
    return top_k(vectors.filter(col("vec_id") % query_step == 0), vectors, k)


def token_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document and return SHA-256 hashes of its token ids and decoded text."""
    encoded = bpe.encode(
        Corpus(spark, data_dir).documents,
        Vocabulary.load(spark, tokenizer),
        with_decoded=True,
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "n_chunks",
        "n_shared_chunks",
    )


def _build_predictions(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = repartition_if_small(docs).select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
