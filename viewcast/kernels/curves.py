"""Operations on traffic curves stored as matrix rows, with NaN for missing days."""

import math
import zlib
from collections.abc import Sequence

import numpy as np

# Exponential kernel bandwidths for smoothing residuals: the number of days over which weights decay to 1/e.
BANDWIDTHS = (0.7, 2.0, 6.0, 20.0)
MATMUL_BLOCK_ROWS = 512


def log_transform(views: np.ndarray) -> np.ndarray:
    """Return ln(1 + views), clipping negative views to 0."""
    return np.log1p(views.clip(min=0))


def centre_curves(curves: np.ndarray) -> np.ndarray:
    """Subtract each curve's mean. Constant curves become exactly 0."""
    shifted = curves - curves[:, :1]
    return shifted - shifted.mean(axis=1, keepdims=True)


def standardise_curves(views: np.ndarray) -> np.ndarray:
    """Log-transform, centre and L2-normalise the curves so that their inner products are correlations."""
    curves = centre_curves(log_transform(views))
    return curves / np.linalg.norm(curves, axis=1, keepdims=True)


def packed(views: np.ndarray) -> list[bytes]:
    """Serialise and compress each row so that its standardised curve can be restored losslessly.

    Integer counts use one to three bytes per day; any other row is stored as its four-byte standardised curve.
    Bytes of equal significance are grouped into byte planes to improve compression.
    """
    rows = []
    for counts in views.clip(min=0):
        if counts.max() < 2**24 and (counts == np.floor(counts)).all():
            values = counts.astype("<u4")
            width = math.ceil(int(counts.max()).bit_length() / 8)
        else:
            values = standardise_curves(counts[None]).astype("<f4")
            width = 4
        rows.append(
            bytes([width])
            + zlib.compress(values.view(np.uint8).reshape(-1, 4).T[:width].tobytes(), 1)
        )
    return rows


def unpack_curves(rows: Sequence[bytes]) -> np.ndarray:
    """Decode the output of :func:`packed` into single-precision standardised curves."""
    planes = [
        np.frombuffer(zlib.decompress(row[1:]), np.uint8).reshape(row[0], -1)
        for row in rows
    ]
    buffer = np.zeros((len(rows), planes[0].shape[1], 4), np.uint8)
    for row, row_planes in zip(buffer, planes):
        row.T[: len(row_planes)] = row_planes
    curves = buffer.view("<f4")[:, :, 0]
    integer_rows = np.flatnonzero([len(row_planes) < 4 for row_planes in planes])
    for start in range(0, len(integer_rows), MATMUL_BLOCK_ROWS):
        batch = integer_rows[start : start + MATMUL_BLOCK_ROWS]
        curves[batch] = standardise_curves(curves[batch].view("<u4").astype(float))
    return curves


def interpolate_gaps(curves: np.ndarray, half_window: int = 7) -> np.ndarray:
    """Drop all-NaN curves and fill each gap by linear interpolation between the local means at its ends."""
    curves = curves[~np.isnan(curves).all(axis=1)]
    days = np.arange(curves.shape[1])
    window = np.ones(2 * half_window + 1)
    for row, gaps in zip(curves, np.isnan(curves)):
        if gaps.any():
            sums, counts = (
                np.convolve(v, window)[days[~gaps] + half_window]
                for v in (np.nan_to_num(row), ~gaps)
            )
            row[gaps] = np.interp(days[gaps], days[~gaps], sums / counts)
    return curves


def impute_from_basis(curves: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Return expected values for all days, assuming the weights on the rows of ``basis`` have unit variance."""
    observed = ~np.isnan(curves)
    days = np.arange(curves.shape[1])
    values = np.nan_to_num(curves)
    design = np.vstack([np.ones(len(days)), basis])
    half_sq_diffs = np.diff(curves) ** 2 / 2
    noise_variance = (np.nansum(half_sq_diffs, axis=1) + 1e-6) / (
        np.isfinite(half_sq_diffs).sum(axis=1) + 1e-3
    )
    penalty = 10 * noise_variance[:, None, None] * np.diag([1e-6] + [1.0] * len(basis))
    weights = np.linalg.solve(
        (observed[:, None] * design) @ design.T + penalty,
        (values @ design.T)[:, :, None],
    )
    fitted = weights[:, :, 0] @ design
    residuals = (values - fitted) * observed
    # Select each row's bandwidth by leave-one-out error on its observed days.
    best = np.zeros_like(values)
    min_error = (residuals**2).sum(axis=1)
    for bandwidth in BANDWIDTHS:
        kernel = np.exp(
            -np.abs(days[:, None] - days).clip(max=30 * bandwidth) / bandwidth
        ) - np.eye(len(days))
        smoothed = (residuals @ kernel) / (observed @ kernel + 0.1 * bandwidth)
        error = ((residuals - smoothed) ** 2 * observed).sum(axis=1)
        best = np.where((error < min_error)[:, None], smoothed, best)
        min_error = np.minimum(error, min_error)
    return fitted + best


def find_top_correlated(
    unit_curves: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and correlations of up to ``count`` nearest neighbours of each standardised curve."""
    neighbours = np.empty(
        (len(unit_curves), min(count, len(unit_curves) - 1)), dtype=int
    )
    for start in range(0, len(unit_curves), MATMUL_BLOCK_ROWS):
        rows = np.arange(start, min(start + MATMUL_BLOCK_ROWS, len(unit_curves)))
        correlations = unit_curves[rows] @ unit_curves.T
        excluded = rows
        for rank in range(neighbours.shape[1]):
            correlations[rows - start, excluded] = -np.inf
            neighbours[rows, rank] = excluded = correlations.argmax(axis=1)
    return neighbours, np.einsum(
        "it,ipt->ip", unit_curves, unit_curves[neighbours], dtype=float
    ).clip(-1, 1)


def assign_lsh_cells(unit_curves: np.ndarray, n_cells: int, seed: int) -> np.ndarray:
    """Hash each curve to one of at least ``n_cells`` LSH cells.

    Each digit of the cell id is the index of the nearest of up to 256 random directions.
    """
    n_digits = max(math.ceil(math.log(n_cells, 256)), 1)
    base = math.ceil(n_cells ** (1 / n_digits))
    directions = np.random.default_rng(seed).standard_normal(
        (n_digits, unit_curves.shape[1], base), np.float32
    )
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    return base ** np.arange(n_digits) @ (unit_curves @ directions).argmax(axis=2)
