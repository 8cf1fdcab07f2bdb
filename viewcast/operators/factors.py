"""Principal components of daily page views, and their use in imputing missing values."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcast.functions import scores, vectors
from viewcast.functions.batched import apply_batched_kernel, to_arrow, to_numpy
from viewcast.kernels import curves
from viewcast.kernels.curves import MATMUL_BLOCK_ROWS
from viewcast.operators.grouping import aggregate_vectors
from viewcast.sources.wide import WideTable


class PrincipalComponents(NamedTuple):
    """PCA result: unit eigenvectors (rows of ``loadings``) by descending eigenvalue (``strengths``).

    ``trace`` is the sum of all eigenvalues.
    """

    loadings: np.ndarray
    strengths: np.ndarray
    trace: float
    n_curves: int
    mean_curve: np.ndarray


def fit_principal_components(
    wide: WideTable, count: int, to_curves: Callable[[np.ndarray], np.ndarray]
) -> PrincipalComponents:
    """Compute the top ``count`` eigenvectors of the Gram matrix of the curves, each centred on its own mean.

    Each task computes a partial Gram matrix and Spark sums the results. The size of the matrix collected to
    the driver depends only on the number of days, not the number of pages.
    """
    n_days = len(wide.days)

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Two extra rows after the Gram matrix hold the sum and the count of the curves.
        sums = np.zeros((n_days + 2, n_days))
        for batch in batches:
            views = to_numpy(batch["views"])
            for start in range(0, len(views), MATMUL_BLOCK_ROWS):
                block = to_curves(np.array(views[start : start + MATMUL_BLOCK_ROWS]))
                centred = curves.centre_curves(block)
                sums[:-2] += centred.T @ centred
                sums[-2] += block.sum(axis=0)
                sums[-1] += len(block)
        if sums.any():
            yield pa.record_batch(
                {
                    "row": np.arange(len(sums)),
                    "sums": to_arrow(sums, pa.list_(pa.float64())),
                }
            )

    partial_sums = wide.rows.select("views").mapInArrow(
        compute_partial_gram, "row bigint, sums array<double>"
    )
    totals = (
        aggregate_vectors(
            partial_sums, ["row"], "sums", n_days, {"sums": "sum({cell})"}
        )
        .toArrow()
        .sort_by("row")
    )
    sums = (
        np.array(to_numpy(totals["sums"].combine_chunks()))
        if totals.num_rows
        else np.zeros((n_days + 2, n_days))
    )
    gram = sums[:-2]
    curve_sum = sums[-2]
    n_curves = int(sums[-1, 0])
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    n_components = count if gram.trace() > 0 else 0
    loadings = eigenvectors.T[::-1][:n_components]
    eigenvalues = eigenvalues[::-1][:n_components].clip(min=0)
    dominant_loadings = np.take_along_axis(
        loadings, np.abs(loadings).argmax(axis=1)[:, None], axis=1
    )
    return PrincipalComponents(
        loadings * np.sign(dominant_loadings),
        eigenvalues,
        gram.trace(),
        n_curves,
        curve_sum / max(n_curves, 1),
    )


def daily_factors(wide: WideTable, count: int = 3) -> DataFrame:
    """Return the daily ``loading`` and the explained variance ratio of each ``factor`` of ln(1 + views)."""
    pca = fit_principal_components(
        wide, count, lambda views: np.nan_to_num(curves.log_transform(views))
    )
    table = pa.table(
        {
            "factor": np.arange(1, len(pca.strengths) + 1, dtype=np.int32).repeat(
                len(wide.days)
            ),
            "ds": pa.array(wide.days * len(pca.strengths), pa.date32()),
            "loading": pca.loadings.ravel(),
            "explained_share": (pca.strengths / pca.trace).repeat(len(wide.days)),
        }
    )
    return wide.rows.sparkSession.createDataFrame(table)


def impute_missing(wide: WideTable, n_components: int = 16) -> DataFrame:
    """Return imputed ``views`` for every missing value, with the imputation method in ``basis``.

    Principal components of ln(1 + views) are fitted on all rows. A row with observations (basis ``page``) uses
    the linear combination of components that fits them, adjusted towards its own values near each gap. A row
    with no observations (basis ``all_pages``) uses the mean curve of the other rows.
    """
    pca = fit_principal_components(
        wide,
        n_components,
        lambda views: curves.interpolate_gaps(curves.log_transform(views)),
    )
    basis = pca.loadings * np.sqrt(pca.strengths / max(pca.n_curves, 1))[:, None]
    mean_curve = pca.mean_curve

    def impute_batch(views):
        log_views = curves.log_transform(np.array(views))
        is_missing = np.isnan(log_views)
        filled = np.where(
            is_missing.all(axis=1, keepdims=True),
            mean_curve,
            curves.impute_from_basis(log_views, basis),
        )
        return {
            "t": [np.flatnonzero(mask) for mask in is_missing],
            "x": [values[mask] for values, mask in zip(filled, is_missing)],
        }

    incomplete_views = F.expr(
        f"IF(exists(views, cell -> {vectors.nan_to_null('cell')} IS NULL), views, NULL)"
    )
    imputed = wide.rows.select(
        "page",
        apply_batched_kernel(
            impute_batch, "t array<int>, x array<double>", incomplete_views
        ).alias("gaps"),
    )
    return imputed.selectExpr("*", "posexplode(gaps.t) AS (i, t)").selectExpr(
        "page",
        f"{vectors.date_at(wide.days, 't')} AS ds",
        f"{scores.from_log1p('gaps.x[i]')} AS views",
        f"IF(size(gaps.t) < {len(wide.days)}, 'page', 'all_pages') AS basis",
    )
