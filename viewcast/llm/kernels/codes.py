"""Int8 quantisation of vector directions, and cosine similarity bounds derived from the quantised codes."""

import math

import numpy as np

from viewcast.llm.kernels.hashing import run_starts

MAX_INT8 = 127
# float32 represents every integer below this limit, so dot products of codes that stay below it are exact.
MAX_EXACT_FLOAT32_INT = 2**24
PAIR_BATCH_SIZE = 4096
# Batch small tiles into one matmul of about this many rows; a call per tile would cost more than the unused entries.
MATMUL_BLOCK_ROWS = 64


def quantise_to_int8(vectors: np.ndarray) -> np.ndarray:
    return np.rint(MAX_INT8 * _scale_by_max_abs(vectors)).astype(np.int8)


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors.astype(np.float64)
    unit_vectors /= np.sqrt(np.vecdot(unit_vectors, unit_vectors))[:, None]
    return unit_vectors


def cosine_similarities(
    vectors: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the double-precision cosine similarity of each pair of rows indexed by ``a`` and ``b``."""
    unit_vectors = normalise_rows(_scale_by_max_abs(vectors))
    splits = range(PAIR_BATCH_SIZE, len(a), PAIR_BATCH_SIZE)
    return np.concatenate(
        [
            np.vecdot(unit_vectors[i], unit_vectors[j])
            for i, j in zip(np.split(a, splits), np.split(b, splits))
        ]
    )


def find_candidate_pairs(
    codes: np.ndarray,
    tile_ids: np.ndarray,
    is_query: np.ndarray,
    is_target: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the pairs of distinct query and target rows in each tile whose cosine similarity may reach ``threshold``.

    Rows must be sorted by tile. Returns the query indices, the target indices and a mask of the definite matches.

    Rounding changes each component by at most 0.5, which bounds the angle between a code and its vector. Dot products
    of codes are exact, so a pair gets the same result in any batch.
    """
    dimension = codes.shape[1]
    max_angle = math.acos(threshold)
    codes = codes.astype(
        np.float32 if dimension * MAX_INT8**2 < MAX_EXACT_FLOAT32_INT else np.float64
    )
    norms = np.sqrt(np.vecdot(codes, codes).astype(np.float64))
    angle_errors = np.arcsin(np.minimum(math.sqrt(dimension) / 2 / norms, 1)) + 1e-6
    bounds = norms * (
        np.cos(np.minimum(max_angle + angle_errors + angle_errors.max(), np.pi)) - 1e-6
    )
    approx_bounds = bounds.astype(codes.dtype)[:, None]
    approx_norms = norms.astype(codes.dtype)

    queries = np.flatnonzero(is_query)
    targets = np.flatnonzero(is_target)
    tile_starts = np.flatnonzero(run_starts(tile_ids))
    splits = tile_starts[run_starts(tile_starts // MATMUL_BLOCK_ROWS)]
    candidates = []
    for rows, columns in zip(
        *(
            np.split(indices, np.searchsorted(indices, splits))
            for indices in (queries, targets)
        )
    ):
        products = codes[rows] @ codes[columns].T
        row, column = np.divmod(
            np.flatnonzero(products >= approx_bounds[rows] * approx_norms[columns]),
            len(columns),
        )
        candidates.append((rows[row], columns[column], products[row, column]))

    a, b, products = map(np.concatenate, zip(*candidates))
    excess_angle = (
        np.arccos(np.clip(products / (norms[a] * norms[b]), -1, 1)) - max_angle
    )
    max_error = angle_errors[a] + angle_errors[b]
    is_candidate = (a != b) & (tile_ids[a] == tile_ids[b]) & (excess_angle <= max_error)
    return a[is_candidate], b[is_candidate], (excess_angle < -max_error)[is_candidate]


def _scale_by_max_abs(vectors: np.ndarray) -> np.ndarray:
    return vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
