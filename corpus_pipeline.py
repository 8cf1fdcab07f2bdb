"""Convert raw documents to token ids: quality filtering, near-deduplication, PII redaction, source mixing, encoding.

Each stage takes a session, the previous stage's output, and the data directory. All but the last preserve their input
columns. Handling of nulls, duplicate rows, extra columns and empty tables is defined by each stage's operator.

Stages that pass text to Python workers cap the session's Arrow batch size at 4 MB, unless a limit is already set.
``run`` removes that cap when it finishes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.llm import bpe, cli, mixing, pii
from viewcast.llm.minhash_dedup import drop_near_duplicates
from viewcast.llm.quality_classifier import drop_low_quality, fit_quality_classifier
from viewcast.llm.queries import SOURCE_WEIGHTS
from viewcast.llm.scratch import set_session_arrow_batch_limit, limit_arrow_batches
from viewcast.llm.tables import read_corpus_table
from viewcast.sources.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labelled documents and drop all documents it rejects."""
    set_session_arrow_batch_limit(spark)
    return drop_low_quality(
        docs, fit_quality_classifier(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents linked by 80% overlap in five-word shingles, keeping the lowest id in each group."""
    set_session_arrow_batch_limit(spark)
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if the column exists. No documents are dropped."""
    redacted = pii.redact(docs)
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample (up to three times) documents to match the source weights. Copies share an id."""
    return mixing.mix(docs, mixing.cycling_weights(*SOURCE_WEIGHTS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``lang``, ``source``, ``n_tokens`` and the token ``ids``."""
    set_session_arrow_batch_limit(spark)
    encoded = bpe.encode(
        docs.select("doc_id", "lang", "source", "text"), bpe.load_vocabulary()
    )
    return encoded.select(
        "doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("pii", redact_personal_data),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage's output is materialized in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with limit_arrow_batches(spark):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    cli.run_job(run)
