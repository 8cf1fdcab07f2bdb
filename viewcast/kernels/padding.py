"""Pad variable-length series into a matrix so that loops over time can be vectorised across series."""

from collections.abc import Sequence

import numpy as np

Series = Sequence[np.ndarray]


def get_lengths(series: Series) -> np.ndarray:
    return np.array([len(values) for values in series])


def split_into_batches(series: Series, max_cells: int) -> list[slice]:
    """Return batch slices of at most ``max_cells`` cells after padding, with at least one series per batch."""
    batch_size = max(max_cells // max(map(len, series)), 1)
    return [
        slice(start, start + batch_size) for start in range(0, len(series), batch_size)
    ]


def pad_to_matrix(series: Series, align_ends: bool = False) -> np.ndarray:
    """Return a (time, series) matrix, zero-padded at the end of each series, or at the start if ``align_ends``."""
    max_length = max(map(len, series))
    matrix = np.zeros((max_length, len(series)))
    for column, values in enumerate(series):
        start = max_length - len(values) if align_ends else 0
        matrix[start : start + len(values), column] = values
    return matrix
