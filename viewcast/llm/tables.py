"""Read corpus tables from a data directory and assign documents to holdout folds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` table without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id``, cast to string, equals ``fold`` modulo ``n_folds``.

    The result is null for a null id, so such a document is in neither the fold nor its complement.
    """
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold
