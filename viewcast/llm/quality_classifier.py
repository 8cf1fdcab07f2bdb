"""Supervised quality classifier: an additive model over text statistics with pairwise interactions."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcast.llm.batches import matrix_to_list_array, with_kernel_columns
from viewcast.llm.kernels.additive_model import AdditiveModel, fit_additive_model
from viewcast.llm.text_statistics import text_statistics

# (numerator, denominator) pairs of text counts; None means the raw count. Model terms reference features by index.
FEATURES = (
    ("n_words", None),
    ("word_chars", "n_words"),
    ("n_words", "n_lines"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_short_words", "n_words"),
    ("n_pauses", "n_words"),
    ("n_symbols", "word_chars"),
    ("n_marks", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
)


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    n_pairs: int = 8,
    n_cycles: int = 100,
    learning_rate: float = 0.05,
) -> AdditiveModel:
    """Train a model to predict ``labels.quality`` (0 or 1) from document ``text``, joined on ``doc_id``.

    At most ``max_examples`` labelled documents are sampled by a hash of the id. Only their ids and labels are broadcast,
    and their text is never collected. Labels with nulls or no matching document are ignored, multiple labels for a
    document are averaged, and duplicate documents count once. With no training examples, every text scores 0.5.
    """

    def compute_features(texts: pa.Array) -> dict:
        return {"features": matrix_to_list_array(_extract_features(texts))}

    mean_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
    )
    id_hash = F.xxhash64("doc_id")
    sampled_labels = (
        mean_labels.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(id_hash)
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    examples = (
        with_kernel_columns(
            labelled, compute_features, "features array<double>", "text"
        )
        .drop("text")
        .distinct()
    )
    sample = examples.orderBy(id_hash, "features").limit(max_examples).toArrow()
    feature_matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(
        feature_matrix, sample["quality"].to_numpy(), n_pairs, n_cycles, learning_rate
    )


def with_quality_score(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is high quality, and ``predicted`` (1 if score >= 0.5).

    Null text is scored as empty text, with all counts 0. Each row is scored independently, including duplicates.
    Existing ``score`` and ``predicted`` columns are overwritten. Empty input returns an empty result.
    """

    def score_batch(texts: pa.Array) -> dict:
        return {"score": model.probabilities(_extract_features(texts))}

    return with_kernel_columns(docs, score_batch, "score double", "text").withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def drop_low_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Keep the rows that :func:`with_quality_score` classifies as high quality, with their columns unchanged."""
    packed = docs.select("text", F.struct("*").alias("row"))
    return with_quality_score(packed, model).filter("predicted = 1").select("row.*")


def _extract_features(texts: pa.Array) -> np.ndarray:
    counts = text_statistics(texts)
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts.get(denominator, 1), 1)
            for numerator, denominator in FEATURES
        ]
    )
