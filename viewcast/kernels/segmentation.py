"""Detect change points in the mean of a series by binary segmentation."""

import numpy as np

from viewcast.kernels.padding import Series

# Splits whose gains are within this relative tolerance differ only by rounding error and count as tied.
TIE_TOLERANCE = 1e-11


def detect_change_points(
    series: Series, min_days: int, min_shift: float
) -> dict[str, list[np.ndarray]]:
    change_points = [
        np.reshape(list(_segment_series(x, min_days, min_shift)), (-1, 4)).T
        for x in series
    ]
    return dict(zip(("t", "depth", "mean_before", "mean_after"), zip(*change_points)))


def _segment_series(x: np.ndarray, min_days: int, min_shift: float):
    segments = [(0, len(x), 1)]
    while segments:
        start, end, depth = segments.pop()
        left_sizes = np.arange(min_days, end - start - min_days + 1)
        if not len(left_sizes):
            continue
        cusum = np.cumsum(x[start:end] - x[start:end].mean())[left_sizes - 1]
        gain = cusum**2 / (left_sizes * (end - start - left_sizes))
        split = start + left_sizes[np.argmax(gain >= gain.max() * (1 - TIE_TOLERANCE))]
        mean_before = x[start:split].mean()
        mean_after = x[split:end].mean()
        if abs(mean_after - mean_before) >= min_shift:
            yield split, depth, mean_before, mean_after
            segments += [(start, split, depth + 1), (split, end, depth + 1)]
