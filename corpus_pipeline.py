"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory,
which provides training data for the two quality stages. Every stage but the last returns a subset of
`docs` with its columns unchanged, regardless of their names. Texts are never truncated, nulls in
other columns have no effect, and empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import packing
from skyledger.llm.corpus import Corpus, in_fold
from skyledger.llm.jobs import LEAST_QUALITY, QUALITY_FOLD
from skyledger.llm.line_quality import fit_line_model
from skyledger.llm.near_duplicates import NearDuplicateDetector
from skyledger.llm.quality_classifier import fit_quality_model
from skyledger.llm.tasks import repartition_if_small
from skyledger.llm.tokenizer import Vocabulary
from skyledger.runtime import new_run_folder
from skyledger.session import build_session


def keep_well_scored(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents whose quality classifier score is below the threshold.

    Null text is scored as empty, the threshold is inclusive, and duplicate rows are kept or dropped together.
    """
    model = fit_quality_model(*_load_quality_training_data(spark, sf_dir))
    return repartition_if_small(docs).filter(model.score() >= LEAST_QUALITY)


def keep_mostly_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short, too repetitive or mostly boilerplate.

    Null and empty texts count as too short. A document with exactly 50% content passes, and duplicate
    rows are kept or dropped together.
    """
    model = fit_line_model(*_load_quality_training_data(spark, sf_dir))
    return repartition_if_small(docs).filter(model.assess()["kept"])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates.

    Null and empty texts are duplicates of each other. Identical rows are kept once, except that all
    rows with a null id are retained.
    """
    return NearDuplicateDetector().drop(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence.

    Null or empty text yields only the end-of-text token. Every row is packed, including duplicates.
    """
    return packing.pack_pieces(packing.split_into_pieces(docs, Vocabulary.load(spark)))


STAGES = [
    ("quality_classifier", keep_well_scored),
    ("quality_rules", keep_mostly_content),
    ("near_dedup", keep_one_of_each),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materialising each result as Parquet in the shared run directory."""
    docs = Corpus(spark, sf_dir).documents
    run_dir = new_run_folder(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs


def _load_quality_training_data(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the unfiltered documents and their labels, since training also needs negative examples."""
    corpus = Corpus(spark, sf_dir)
    return corpus.documents, corpus.training_labels("quality", in_fold(*QUALITY_FOLD))


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit("usage: corpus_pipeline.py TABLES NEW_DIR")
    run_pipeline(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
