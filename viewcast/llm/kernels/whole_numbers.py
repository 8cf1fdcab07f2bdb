"""Exact sums and squared distances for arbitrary-precision integers."""

import numpy as np

# Doubles represent every integer below this bound exactly, so matrix products that stay below it are exact.
MAX_EXACT_DOUBLE_INT = 2**53


def downcast_signed(values: np.ndarray) -> np.ndarray:
    """Downcast integers to the narrowest signed dtype, or return them unchanged if none is wide enough."""
    min_dtype = np.min_scalar_type(-_max_abs(values) - 1)
    return values if min_dtype == object else values.astype(min_dtype)


def to_python_ints(values: np.ndarray) -> np.ndarray:
    """Convert integer values to Python ints, which cannot overflow."""
    return np.frompyfunc(int, 1, 1)(values)


def add(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return downcast_signed(
        np.add(*_cast_to_exact_dtype(_max_abs(first) + _max_abs(second), first, second))
    )


def squared_distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from each row to each centre."""
    rows, centres = _cast_to_exact_dtype(
        rows.shape[1] * (_max_abs(rows) + _max_abs(centres)) ** 2, rows, centres
    )
    return downcast_signed(
        (rows * rows).sum(axis=1)[:, None]
        - 2 * (rows @ centres.T)
        + (centres * centres).sum(axis=1)
    )


def sums_by_label(rows: np.ndarray, labels: np.ndarray, n_labels: int) -> np.ndarray:
    """Sum the rows by label, appending each label's row count as the last column."""
    (rows,) = _cast_to_exact_dtype(len(rows) * _max_abs(rows), rows)
    sums = np.zeros((n_labels, rows.shape[1]), rows.dtype)
    np.add.at(sums, labels, rows)
    return to_python_ints(
        np.column_stack([sums, np.bincount(labels, minlength=n_labels)])
    )


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max()), -int(values.min()))


def _cast_to_exact_dtype(bound: int, *arrays: np.ndarray) -> list[np.ndarray]:
    """Cast the arrays to the fastest dtype that is exact up to ``bound``."""
    return [
        array.astype(float) if bound < MAX_EXACT_DOUBLE_INT else to_python_ints(array)
        for array in arrays
    ]
