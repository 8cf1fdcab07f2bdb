"""Time series diagnostics: stationarity, autocorrelation, residual white noise tests and cross-correlation."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcast.functions import scores, vectors
from viewcast.functions.batched import apply_batched_kernel
from viewcast.kernels import correlation, unit_root

MAX_LAG = 30
# A correlogram needs more than twice as many differences as it has lags.
MIN_CORRELOGRAM_DAYS = 2 * MAX_LAG + 2


def stationarity(
    series: DataFrame,
    keys: Sequence[str],
    significance_pct: int = 1,
    max_lag: int | None = None,
) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each ``y`` at the ``significance_pct`` level (1, 5 or 10 percent).

    The results are null if the series has a missing value, or if a regression is singular or fits perfectly.
    """
    field_names = ("used_lag", "n_obs", "adf_stat", "p_value")

    def dickey_fuller(values):
        return dict(
            zip(
                field_names,
                np.transpose([unit_root.dickey_fuller(x, max_lag) for x in values]),
            )
        )

    adf_test = apply_batched_kernel(
        dickey_fuller, "used_lag int, n_obs int, adf_stat double, p_value double", "y"
    )
    results = series.withColumn("test", adf_test).select(*keys, "test.*")
    critical_values = {
        f"crit_{level}pct": F.expr(scores.dickey_fuller_critical_value(level, "n_obs"))
        for level in scores.DICKEY_FULLER_SURFACES
    }
    return results.withColumns(critical_values).withColumn(
        "is_stationary", F.col("adf_stat") <= F.col(f"crit_{significance_pct}pct")
    )


def correlogram(
    validated: DataFrame, keys: Sequence[str], max_lag: int = MAX_LAG
) -> DataFrame:
    """Compute the ``acf`` and ``pacf`` of differenced ``x`` at each ``lag``; null if the differences are constant."""

    def compute_correlogram(x):
        return correlation.correlogram([np.diff(values) for values in x], max_lag)

    results = validated.withColumn(
        "found",
        apply_batched_kernel(
            compute_correlogram, "acf array<double>, pacf array<double>", "x"
        ),
    )
    lags = results.select(*keys, "found", F.posexplode("found.acf").alias("lag", "acf"))
    return lags.select(*keys, "lag", "acf", F.get("found.pacf", "lag").alias("pacf"))


def ljung_box(
    df: DataFrame, acf: str, fitted_terms: int, max_lag: int = MAX_LAG
) -> DataFrame:
    """Test ``n_obs`` residuals with autocorrelations ``acf`` for white noise, adding ``q_stat`` and ``p_value``."""
    weighted_sum = f"aggregate(sequence(1, {max_lag}), 0D, (sum, k) -> sum + {acf}[k] * {acf}[k] / (n_obs - k))"
    with_q_stat = df.selectExpr("*", f"n_obs * (n_obs + 2D) * {weighted_sum} AS q_stat")
    return with_q_stat.selectExpr(
        "*", f"{scores.chi_square_tail('q_stat', max_lag - fitted_terms)} AS p_value"
    )


def cross_correlation(
    validated: DataFrame, key: str, series_ids: Sequence[str], max_lag: int = 7
) -> DataFrame:
    """Compute pairwise cross-correlations of differenced ``x`` for the small set of series in ``series_ids``.

    The series must cover the same days. A peak at a positive ``lag`` means that ``<key>_a`` leads ``<key>_b``.
    """
    drift = "(element_at(x, -1) - x[0]) / (size(x) - 1)"
    centred = validated.filter("status = 'ok'").selectExpr(
        key,
        f"transform({vectors.differences('x')}, d -> d - {drift}) AS z",
        "sqrt(aggregate(z, 0D, (sum, value) -> sum + value * value)) AS norm",
    )
    left, right = (
        centred.toDF(*(f"{name}_{side}" for name in centred.columns)) for side in "ab"
    )
    candidate_pairs = left.withColumn(
        f"{key}_b", F.explode(F.lit(list(series_ids)))
    ).filter(f"{key}_a < {key}_b")
    pairs = candidate_pairs.join(right, f"{key}_b")
    dot_product = vectors.total(
        "transform(z_a, (value, t) -> value * get(z_b, t + lag))"
    )
    lags = pairs.selectExpr("*", f"explode(sequence({-max_lag}, {max_lag})) AS lag")
    return lags.selectExpr(
        f"{key}_a",
        f"{key}_b",
        "lag",
        f"try_divide({dot_product}, norm_a * norm_b) AS correlation",
    )
