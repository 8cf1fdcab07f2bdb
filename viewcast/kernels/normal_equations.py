"""Least squares via the normal equations."""

import numpy as np

# Relative cutoff below which singular values of the scaled system are treated as zero.
RANK_TOLERANCE = 1e-11


def solve(products: np.ndarray, n_columns: int) -> tuple[np.ndarray, float, bool]:
    """Return the coefficients, the residual sum of squares and whether the solution is unique.

    ``products`` is the row-major upper triangle of the Gram matrix of ``n_columns`` columns; the last is the target.
    """
    gram = np.empty((n_columns, n_columns))
    upper = np.triu_indices(n_columns)
    gram[upper] = gram.T[upper] = products
    xtx, xty = gram[:-1, :-1], gram[-1, :-1]
    scale = np.sqrt(xtx.diagonal()).clip(min=1e-12)
    scaled_coefs, _, rank, _ = np.linalg.lstsq(
        xtx / np.outer(scale, scale), xty / scale, RANK_TOLERANCE
    )
    coefs = scaled_coefs / scale
    return coefs, max(gram[-1, -1] - xty @ coefs, 0.0), rank == len(coefs)
