"""Shingle sets and their one-permutation MinHash signatures."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from viewcast.llm.kernels.hashing import hash_tuples, mix_bits, run_starts
from viewcast.llm.kernels.words import TokenizedTexts

PROBE_BATCH_SIZE = 100_000
# Probability that a same-bucket pair at the threshold shares no sub-bucket, however often the bucket is split.
BUCKET_SPLIT_LOSS = 0.03


@dataclass(frozen=True)
class Banding:
    """LSH bands of ``rows`` values each, enough for a false negative rate of ``miss_rate`` at ``percent`` similarity."""

    percent: int
    rows: int
    miss_rate: float

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        return self._keys(sets, self.miss_rate)

    def parts(self, sets: list[np.ndarray], buckets: np.ndarray) -> np.ndarray:
        """Return each set's sub-bucket keys, using additional bands under a bucket-specific permutation."""
        permuted = [
            np.sort(mix_bits(shingles ^ bucket))
            for shingles, bucket in zip(sets, buckets)
        ]
        return self._keys(permuted, BUCKET_SPLIT_LOSS)

    def _keys(self, sets: list[np.ndarray], miss_rate: float) -> np.ndarray:
        collision_prob = (self.percent / 100) ** self.rows * (1 - BUCKET_SPLIT_LOSS)
        n_bands = math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
        return band_keys(signatures(sets, self.rows * n_bands), n_bands)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes: one if it has under ``width`` words, none if it has none."""
    words = TokenizedTexts(texts, fold_case=True)
    hashes, _ = words.shingles(width)
    sets = np.split(hashes, np.cumsum(np.maximum(words.counts - width + 1, 0))[:-1])
    text_offsets = np.cumsum(words.counts) - words.counts
    for n_words in range(1, width):
        short_indices = np.flatnonzero(words.counts == n_words)
        text_hashes = hash_tuples(
            words.hashes[text_offsets[short_indices] + i] for i in range(n_words)
        )
        for index, text_hash in zip(short_indices, text_hashes[:, None]):
            sets[index] = text_hash
    return [
        sorted_hashes[run_starts(sorted_hashes)] for sorted_hashes in map(np.sort, sets)
    ]


def signatures(sets: list[np.ndarray], n_bins: int) -> np.ndarray:
    """Return densified signatures: each set's minimum hash in each of ``n_bins`` equal bins (Li, Owen and Zhang, 2012)."""
    sizes = np.array([len(shingles) for shingles in sets])
    hashes = np.concatenate(sets)
    flat_indices = np.repeat(np.arange(len(sets)) * n_bins, sizes) + (
        (hashes >> 32) * n_bins >> 32
    ).astype(np.int64)
    is_min = run_starts(flat_indices)
    signature = np.zeros((len(sets), n_bins), np.uint64)
    filled = np.zeros((len(sets), n_bins), bool)
    signature.put(flat_indices[is_min], hashes[is_min])
    filled.put(flat_indices[is_min], True)
    _densify(signature, filled)
    return signature


def _densify(signature: np.ndarray, filled: np.ndarray) -> None:
    """Apply optimal densification (Shrivastava, 2017) in place: each empty bin copies the first filled bin in its own
    random probe sequence, which is the same for all sets."""
    n_bins = signature.shape[1]
    rows, bins = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    n_attempts = 0
    while len(rows):
        attempts = n_attempts + np.arange(
            np.clip(PROBE_BATCH_SIZE // len(rows), 1, n_bins)
        )
        probe_sequences = hash_tuples([np.arange(n_bins)[:, None], attempts]) % n_bins
        source_bins = probe_sequences.astype(np.int64)[bins]
        hits = filled[rows[:, None], source_bins]
        found = hits.any(axis=1)
        signature[rows[found], bins[found]] = signature[
            rows[found], source_bins[found, hits[found].argmax(axis=1)]
        ]
        rows = rows[~found]
        bins = bins[~found]
        n_attempts = n_attempts + len(attempts)


def band_keys(signature: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each band of a signature to a bucket key. Equal values in different bands give different keys."""
    band_rows = signature.reshape(len(signature), -1, n_bands).swapaxes(0, 1)
    return hash_tuples([np.arange(n_bands), *band_rows]).view(np.int64)
