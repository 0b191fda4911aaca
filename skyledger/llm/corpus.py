"""Input tables for the corpus jobs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from skyledger.sources import files


@dataclass(frozen=True)
class Corpus:
    """Reader for a directory of tables, each stored as a `<name>.parquet` file or directory."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """One row per document, with at least `doc_id`, `text` and `lang`."""
        return self._read("documents")

    @property
    def embeddings(self) -> DataFrame:
        """One row per vector, with `vec_id` and `embedding`."""
        return self._read("embeddings")

    @property
    def has_labels(self) -> bool:
        """Whether the labels table exists."""
        return files.exists(self.spark, f"{self.folder}/labels.parquet")

    def training_labels(self, label_col: str, is_holdout: Column) -> DataFrame:
        """Return `doc_id` and `label_col` (aliased to `label`), excluding holdout rows."""
        return (
            self._read("labels")
            .filter(~is_holdout)
            .select("doc_id", col(label_col).alias("label"))
        )

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table_name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, is `fold`. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
