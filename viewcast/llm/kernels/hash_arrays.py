"""Read-only lookup tables from 64-bit hashes to rows of counts, stored as sorted arrays in memory-mapped files.

A table is sharded by hash prefix. Few rows of counts are distinct, so each shard dictionary-encodes them. An entry is
eight bytes: the hash without its shard prefix, with the lowest bits replaced by the row's dictionary code.

A shard file is a sequence of 64-bit words: a :class:`Header`, a directory, the sorted entries plus a sentinel, and the
distinct rows plus an all-zero row. The directory splits the hash space into equal ranges and stores the 16-bit offset
of each range's first entry from its expected position under a uniform distribution, so a lookup reads about two entries.
"""

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import as_strided

from viewcast.llm.kernels.hashing import hash_tuples

ENTRIES_PER_RANGE = 2
RANGES_PER_WORD = 4
# Sized so that the cache lines touched by one batch of lookups stay in the CPU cache.
KEY_BATCH_SIZE = 8192


class Header(NamedTuple):
    """Shard metadata. ``total`` is the sum of the entries' first counts; ``n_1`` to ``n_more`` are their histogram."""

    table: int
    shard: int
    n_ranges: int
    n_entries: int
    n_rows: int
    width: int
    total: int
    n_1: int
    n_2: int
    n_3: int
    n_4: int
    n_more: int


HEADER_WORDS = len(Header._fields)


def get_shard_ids(keys: np.ndarray, shard_bits: int) -> np.ndarray:
    return (keys >> (64 - shard_bits)).astype(np.min_scalar_type(1 << shard_bits))


def serialize_shard(
    table_id: int, keys: np.ndarray, columns: np.ndarray, shard_bits: int
) -> bytes:
    """Serialize one shard's distinct ``keys`` and their count ``columns`` to the shard file format."""
    encoded = pa.array(hash_tuples(columns)).dictionary_encode()
    codes = encoded.indices.to_numpy()
    n_rows = len(encoded.dictionary)
    row_indices = np.empty(n_rows, np.int64)
    row_indices[codes] = np.arange(len(keys))
    rows = columns[:, row_indices].T.astype(np.int64)
    row_freqs = np.bincount(codes, minlength=n_rows)
    entries = np.sort(
        (keys << shard_bits) & ~_code_mask(n_rows) | codes.view(np.uint32)
    )
    directory = _build_directory(entries)
    shape = len(directory), len(keys), n_rows, len(columns)
    histogram = (
        row_freqs[np.minimum(rows[:, 0], 5) == count].sum() for count in range(1, 6)
    )
    header = Header(
        table_id,
        get_shard_ids(keys, shard_bits).max(initial=0),
        *shape,
        rows[:, 0] @ row_freqs,
        *histogram,
    )
    sections = (
        header,
        directory.view("<u8"),
        entries,
        [2**64 - 1],
        rows,
        [0] * len(columns),
    )
    return b"".join(np.asarray(section, "<u8").tobytes() for section in sections)


def open_tables(
    folder: str, file_sizes: Mapping[str, int], shard_bits: int
) -> dict[int, "HashTable"]:
    """Open the tables in ``folder``. Every file in ``file_sizes`` must exist and have the expected size.

    The files are memory-mapped, so workers on the same machine share one copy in the page cache.
    """
    shards_by_table = defaultdict(dict)
    for name, size in file_sizes.items():
        with pa.memory_map(f"{folder}/{name}") as file:
            if file.size() != size:
                raise OSError(
                    f"{folder}/{name} has {file.size()} bytes, but was written with {size}"
                )
            words = np.frombuffer(file.read_buffer(), "<i8", size // 8)
        header = Header(*words[:HEADER_WORDS].tolist())
        shards_by_table[header.table][header.shard] = words
    return {
        table_id: HashTable(shards, shard_bits)
        for table_id, shards in shards_by_table.items()
    }


class HashTable:
    """A table with vectorised lookups across all its shards, each given as an array of 64-bit words.

    ``by_count`` is the histogram of the entries' first counts (1, 2, 3, 4, 5+), and ``total`` sums those counts.
    """

    def __init__(self, shards: Mapping[int, np.ndarray], shard_bits: int):
        width = max(
            (int(Header(*words[:HEADER_WORDS]).width) for words in shards.values()),
            default=1,
        )
        empty_shard = np.frombuffer(
            serialize_shard(0, np.empty(0, np.uint64), np.empty((width, 0), int), 0),
            "<i8",
        ).copy()
        self.shard_bits, self.width = shard_bits, width
        self.shards = [
            shards.get(shard_id, empty_shard) for shard_id in range(1 << shard_bits)
        ]
        self.headers = Header(
            *np.array([words[:HEADER_WORDS] for words in self.shards]).T.copy()
        )
        self.total, self.by_count = int(self.headers.total.sum()), np.sum(
            self.headers[-5:], axis=1
        )
        self.hash_masks = ~np.array(
            [_code_mask(n_rows) for n_rows in self.headers.n_rows.tolist()]
        )
        addresses = np.array([words.ctypes.data for words in self.shards])
        self.lowest = self.shards[addresses.argmin()]
        self.directories = (
            (addresses - addresses.min()) // 8 + HEADER_WORDS
        ) * RANGES_PER_WORD
        self.first_entries = (
            self.directories + self.headers.n_ranges
        ) // RANGES_PER_WORD
        self.first_rows = self.first_entries + self.headers.n_entries + 1
        self.extent = int((self.first_rows + (self.headers.n_rows + 1) * width).max())

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return a column of counts for each key, or zeros for a missing key.

        Offsets are in words from the lowest mapped address, so the cost does not grow with the number of files. The
        strided view spans gaps between the files, but it is never retained and every offset lies within its own file.
        """
        words = as_strided(self.lowest, (self.extent,), writeable=False)
        counts = np.empty((self.width, len(keys)), np.int64)
        for start in range(0, len(keys), KEY_BATCH_SIZE):
            row_offsets = self._rows(words, keys[start : start + KEY_BATCH_SIZE])
            for column in range(self.width):
                words[column:].take(
                    row_offsets,
                    out=counts[column, start : start + KEY_BATCH_SIZE],
                    mode="clip",
                )
        return counts

    def _rows(self, words: np.ndarray, keys: np.ndarray) -> np.ndarray:
        shard_ids = (keys >> (64 - self.shard_bits)).view(np.int64)
        entries = words.view(np.uint64)
        targets = (keys << self.shard_bits) & self.hash_masks[shard_ids]
        ranges = _range_indices(targets, self.headers.n_ranges[shard_ids])
        offsets = self.first_entries[shard_ids] + ENTRIES_PER_RANGE * ranges
        offsets += words.view(np.int16)[self.directories[shard_ids] + ranges]
        candidates = entries[offsets]
        pending = np.flatnonzero(candidates < targets)
        step = 1
        while len(pending):
            candidates[pending] = next_entries = entries[step:][offsets[pending]]
            pending = pending.compress(next_entries < targets[pending])
            step = step + 1
        codes = np.minimum(
            candidates ^ targets, self.headers.n_rows.view(np.uint64)[shard_ids]
        )
        return self.first_rows[shard_ids] + codes.view(np.int64) * self.width


def _build_directory(entries: np.ndarray) -> np.ndarray:
    n_ranges = (
        len(entries) // (ENTRIES_PER_RANGE * RANGES_PER_WORD) + 1
    ) * RANGES_PER_WORD
    surplus = (
        np.bincount(_range_indices(entries, n_ranges), minlength=n_ranges)
        - ENTRIES_PER_RANGE
    )
    offsets = np.cumsum(surplus) - surplus
    if np.abs(offsets).max() >= 2**15:
        raise ValueError(f"a shard of {len(entries)} entries is too large")
    return offsets.astype("<i2")


def _code_mask(n_rows: int) -> np.uint64:
    return np.uint64((1 << n_rows.bit_length()) - 1)


def _range_indices(entries: np.ndarray, n_ranges: np.ndarray | int) -> np.ndarray:
    return (entries >> 33).view(np.int64) * n_ranges >> 31
