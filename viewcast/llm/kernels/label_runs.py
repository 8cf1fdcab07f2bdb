"""Smooth noisy per-position labels into contiguous runs."""

import numpy as np

from viewcast.llm.kernels.hashing import run_starts


def majority_runs(labels: np.ndarray, radius: int) -> list[tuple[int, int, int, float]]:
    """Assign each position the most frequent label within ``radius`` (the smallest on ties) and return the runs.

    Each run is (label, start, exclusive end, fraction of its positions that originally had that label).
    """
    smoothed = np.zeros_like(labels)
    max_votes = np.zeros(len(labels), np.int64)
    window_size = 2 * radius + 1
    for label in np.unique(labels):
        prefix_sums = np.pad(labels == label, (radius + 1, radius)).cumsum()
        votes = prefix_sums[window_size:] - prefix_sums[:-window_size]
        smoothed[votes > max_votes] = label
        np.maximum(max_votes, votes, out=max_votes)
    starts = np.flatnonzero(run_starts(smoothed))
    ends = np.append(starts[1:], len(labels))
    agreement = np.add.reduceat(labels == smoothed, starts, dtype=np.int64) / (
        ends - starts
    )
    return list(
        zip(
            smoothed[starts].tolist(),
            starts.tolist(),
            ends.tolist(),
            agreement.tolist(),
        )
    )
