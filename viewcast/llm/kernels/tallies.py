"""Aggregate, compress and decompress key counts: lists of equal-length unsigned arrays, key columns then counts."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import zstandard

from viewcast.llm.kernels.hashing import run_starts

KeyCounts = list[np.ndarray]
# Number of leading key columns to XOR-delta encode. Once sorted, they change little between consecutive rows.
N_XOR_ENCODED_COLUMNS = 2


def summed(tallies: Iterable[KeyCounts]) -> KeyCounts:
    """Sum the counts by key and return them sorted by key.

    NumPy's sort is several times faster than its argsort, so the keys that fit are packed into 64 bits. Most keys fit
    because frequent words have small ids.
    """
    key_counts = _concat_counts(tallies)
    bit_widths = [_max_bit_length(column) for column in key_counts[1:-1]]
    fits = key_counts[0] < (1 << 64 >> sum(bit_widths))
    if fits.all():
        return _sum_by_packed_sort(key_counts, bit_widths)
    return _concat_counts(
        [
            _sum_by_packed_sort(taken(key_counts, fits), bit_widths),
            _sum_by_radix_sort(taken(key_counts, ~fits)),
        ]
    )


def taken(key_counts: KeyCounts, mask: np.ndarray) -> KeyCounts:
    return [column.compress(mask) for column in key_counts]


def key_start_mask(keys: list[np.ndarray]) -> np.ndarray:
    """Return a mask marking the start of each run of equal composite keys."""
    return np.logical_or.reduce([run_starts(column) for column in keys])


def compress_blocks(key_counts: KeyCounts, starts: np.ndarray) -> Iterator[bytes]:
    """Yield a compressed block per offset in ``starts``. Values are split into byte planes, as most high bytes are 0."""
    deltas = [column.copy() for column in key_counts[:N_XOR_ENCODED_COLUMNS]]
    for delta, column in zip(deltas, key_counts):
        delta[1:] ^= column[:-1]
        delta[starts] = column[starts]
    byte_widths = [max(-(-_max_bit_length(column) // 8), 1) for column in key_counts]
    planes = np.array(
        [
            plane
            for column, width in zip(
                deltas + key_counts[N_XOR_ENCODED_COLUMNS:], byte_widths
            )
            for plane in _byte_planes(column)[:width]
        ]
    )
    compressor = zstandard.ZstdCompressor(level=1)
    for start, end in pairwise([*starts, len(key_counts[0])]):
        yield bytes([len(byte_widths), *byte_widths]) + compressor.compress(
            np.ascontiguousarray(planes[:, start:end])
        )


def decompress_block(block: bytes) -> KeyCounts:
    byte_widths = block[1 : 1 + block[0]]
    planes = np.frombuffer(
        zstandard.decompress(block[1 + block[0] :]), np.uint8
    ).reshape(sum(byte_widths), -1)
    key_counts = [
        np.zeros(planes.shape[1], np.min_scalar_type(256**width - 1))
        for width in byte_widths
    ]
    for target, plane in zip(
        (
            row
            for column, width in zip(key_counts, byte_widths)
            for row in _byte_planes(column)[:width]
        ),
        planes,
    ):
        target[:] = plane
    return [
        np.bitwise_xor.accumulate(column)
        for column in key_counts[:N_XOR_ENCODED_COLUMNS]
    ] + key_counts[N_XOR_ENCODED_COLUMNS:]


def downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)


def _sum_by_packed_sort(key_counts: KeyCounts, bit_widths: list[int]) -> KeyCounts:
    """Sum by sorting the packed keys alone. Most counts are 1, so count rows per key, then correct for the others."""
    packed = key_counts[0].astype(np.uint64)
    counts = key_counts[-1]
    for column, width in zip(key_counts[1:], bit_widths):
        packed <<= width
        packed |= column
    non_unit_keys, non_unit_counts = taken([packed, counts], counts != 1)
    packed.sort()
    starts = np.flatnonzero(run_starts(packed))
    sums = np.diff(starts, append=len(packed))
    packed = packed.take(starts)
    np.add.at(
        sums,
        np.searchsorted(packed, non_unit_keys),
        non_unit_counts.astype(np.int64) - 1,
    )
    columns = [downcast(sums)]
    for width in reversed(bit_widths):
        columns.insert(0, downcast(packed & (1 << width) - 1))
        packed >>= width
    return [downcast(packed), *columns]


def _sum_by_radix_sort(key_counts: KeyCounts) -> KeyCounts:
    """Sum the counts by key, using a radix sort on 16-bit digits."""
    digits = [
        (column >> shift).astype(np.uint16)
        for column in key_counts[-2::-1]
        for shift in range(0, _max_bit_length(column), 16)
    ]
    order = np.lexsort(digits)
    *keys, counts = (column.take(order) for column in key_counts)
    is_first = key_start_mask(keys)
    return [
        *taken(keys, is_first),
        downcast(np.add.reduceat(counts, np.flatnonzero(is_first), dtype=np.uint64)),
    ]


def _concat_counts(tallies: Iterable[KeyCounts]) -> KeyCounts:
    return [np.concatenate(chunks) for chunks in zip(*tallies)]


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()


def _byte_planes(values: np.ndarray) -> np.ndarray:
    """Return a view with one row per byte position, least significant first."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T
