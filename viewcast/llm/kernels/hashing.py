"""Vectorised 64-bit hashing of integers, integer tuples and byte spans."""

from collections.abc import Iterable

import numpy as np

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
INCREMENT = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Sized so that a block of values stays in the CPU cache through all mixing steps.
CACHE_BLOCK_SIZE = 16_384
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to each integer."""
    mixed = values.astype(np.uint64, order="C")
    for block in np.split(
        mixed.ravel(), range(CACHE_BLOCK_SIZE, mixed.size, CACHE_BLOCK_SIZE)
    ):
        block += INCREMENT
        for shift, multiplier in zip((30, 27), MULTIPLIERS):
            block ^= block >> shift
            block *= multiplier
        block ^= block >> 31
    return mixed


def hash_tuples(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine equally shaped integer arrays into one hash per position. The order of the arrays matters."""
    combined = np.zeros(1, np.uint64)
    for column in columns:
        combined = np.add(combined, column, dtype=np.uint64, casting="unsafe")
        combined *= MULTIPLIERS[0]
    return mix_bits(combined)


def sliding_windows(values: np.ndarray, width: int) -> list[np.ndarray]:
    """Return all windows of ``width`` consecutive values as ``width`` columns."""
    n_windows = max(len(values) - width + 1, 0)
    return [values[start : start + n_windows] for start in range(width)]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each non-empty byte span in full, reading it in eight-byte chunks."""
    chunk_counts = (ends - starts + 7) >> 3
    span_offsets = np.cumsum(chunk_counts) - chunk_counts
    positions = np.repeat(starts - 8 * span_offsets, chunk_counts) + 8 * np.arange(
        chunk_counts.sum()
    )
    remaining = np.repeat(ends, chunk_counts) - positions
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    chunks = uint64_view[positions] & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    return np.add.reduceat(hash_tuples([chunks, remaining]), span_offsets)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start
