"""Reject documents that are too short, too repetitive, or outliers for their language and source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcast.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_estimates,
    shrink_estimates,
    squared_mahalanobis_distance,
)
from viewcast.llm.text_statistics import COUNTS, with_text_statistics
from viewcast.sources.workspace import materialize

# Maps each statistic, transformed to be roughly normal, to its minimum standard deviation. Most good texts have no
# digits, symbols or duplicate lines, so without this floor a single occurrence would give an infinite distance.
STATISTICS = {
    "ln(n_words)": 0.5,
    "ln(word_chars / n_words)": 0.03,
    "asin(sqrt(n_short_words / n_words))": 0.03,
    "asin(sqrt(n_distinct_words / n_words))": 0.05,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
    "asin(sqrt(n_dup_lines / n_lines))": 0.2,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    "asin(sqrt(n_digits / word_chars))": 0.08,
    "asin(sqrt((n_symbols + n_marks) / word_chars))": 0.04,
}


def evaluate_quality(
    docs: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    min_words: int = 50,
    max_repeat_percent: int = 50,
    support: float = 0.75,
    confidence: float = 0.9999,
    half_weight_rows: float = 20,
) -> DataFrame:
    """Return ``doc_id``, counts over the full ``text``, ``base_failed``, ``distance``, ``weight`` and ``kept`` per row.

    ``base_failed`` flags texts with fewer than ``min_words`` words, or with more than ``max_repeat_percent`` of their
    words in repeated trigrams. The remaining texts are used to fit a minimum covariance determinant estimate of the
    ``STATISTICS`` per group. The estimate uses only the ``support`` fraction of the group, making it robust to outliers.
    A text is ``kept`` if its Mahalanobis ``distance`` is within the ``confidence`` quantile, assuming normality.

    To handle groups of any size, each estimate is shrunk towards that of its parent group, obtained by dropping the
    last of ``group_cols``, and so on up to the whole corpus. The ``weight`` of a group's own estimate increases
    smoothly with its row count and is 0.5 at ``half_weight_rows``.

    A null language or source is a valid group key. Null or blank text has zero counts and fails the base rule; texts
    that fail it have a null distance. Duplicate rows are each counted and returned, and equal distances give the same
    result. Other columns are ignored. Empty input returns an empty result.
    """
    if not 0.5 <= support < 1:
        raise ValueError(f"support must be at least 0.5 and below 1, not {support}")
    level_keys = [
        F.to_json(F.struct(F.lit(depth), *group_cols[:depth]))
        for depth in range(len(group_cols) + 1)
    ]
    doc_stats = with_text_statistics(
        docs.select("doc_id", "text", F.array(*level_keys).alias("groups"))
    ).drop("text")
    is_short = F.col("n_words") < max(min_words, 1)
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    doc_stats = doc_stats.withColumn("base_failed", is_short | is_repetitive)
    doc_stats = doc_stats.withColumn(
        "point", F.when(~F.col("base_failed"), F.array(*map(F.expr, STATISTICS)))
    )
    doc_stats = materialize(doc_stats, "quality-statistics")

    points = doc_stats.filter("NOT base_failed").select(
        "doc_id", F.explode("groups").alias("group"), "point"
    )
    estimates = fit_robust_estimates(
        points, list(STATISTICS.values()), support, spread_by="doc_id"
    )
    estimates = shrink_estimates(
        doc_stats.select("groups").distinct(), estimates, half_weight_rows
    )

    scored = doc_stats.join(
        materialize(estimates, "quality-estimates"), "groups", "left"
    )
    distance = F.sqrt(squared_mahalanobis_distance(len(STATISTICS)))
    scored = scored.select(
        "doc_id", *COUNTS, "base_failed", distance.alias("distance"), "weight"
    )
    is_inlier = (
        F.col("distance") <= chi_square_quantile(confidence, len(STATISTICS)) ** 0.5
    )
    return scored.withColumn("kept", ~F.col("base_failed") & is_inlier)
