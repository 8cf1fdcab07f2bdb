"""Cluster the shingle sets of one tile by exact Jaccard similarity, in bounded memory."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from viewcast.llm.kernels.forests import merge_components
from viewcast.llm.kernels.hashing import run_starts

CELLS_AT_ONCE = 1 << 20
# For shingles that occur in at least 1/N of the sets, a dense matrix product is cheaper than an inverted index.
COMMON_SHINGLE_DIVISOR = 16


def is_similar(overlap, size, other_size, percent: int):
    """Check the Jaccard threshold, 100 * intersection >= percent * union, on arrays or columns of longs."""
    return overlap * (100 + percent) >= (size + other_size) * percent


def merge_similar_sets(
    shingles: np.ndarray, sizes: np.ndarray, roots: np.ndarray, percent: int
) -> np.ndarray:
    """Merge similar sets into the connected components in ``roots`` and return each set's lowest-index root.

    ``shingles`` holds the concatenated sets, each sorted and non-empty. All are compared with the first, the star
    centre, which usually connects them all. Any left outside the largest component are compared with the rest.
    """
    centre = shingles[: sizes[0]]
    in_centre = centre.take(np.searchsorted(centre, shingles), mode="clip") == shingles
    overlaps = np.add.reduceat(in_centre, np.cumsum(sizes) - sizes, dtype=np.int64)
    centre_matches = np.flatnonzero(is_similar(overlaps, sizes, sizes[0], percent))
    roots = merge_components(roots, centre_matches, np.zeros_like(centre_matches))
    if len(sizes) > 2 and roots.any():
        for src, dst in _find_similar_pairs(
            shingles, sizes, roots != np.bincount(roots).argmax(), percent
        ):
            roots = merge_components(roots, src, dst)
    return roots


def _find_similar_pairs(
    shingles: np.ndarray, sizes: np.ndarray, is_query: np.ndarray, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the similar pairs that include a query set, pruning sets with too many unshared shingles to match."""
    ids = pa.array(shingles).dictionary_encode().indices.to_numpy()
    set_ids = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    is_shared = (np.bincount(ids) > 1)[ids]
    n_shared = np.bincount(set_ids[is_shared], minlength=len(sizes))
    is_candidate = is_similar(n_shared, n_shared, sizes, percent)
    queries = np.flatnonzero(is_candidate & is_query)
    if len(queries):
        candidates = np.append(queries, np.flatnonzero(is_candidate & ~is_query))
        positions = np.empty(len(sizes), np.int32)
        positions[candidates] = np.arange(len(candidates))
        mask = is_shared & is_candidate[set_ids]
        for start, overlaps in _count_overlaps(
            positions[set_ids[mask]], ids[mask], len(queries), len(candidates)
        ):
            rows = candidates[start : start + len(overlaps)]
            columns = candidates[start:]
            src, dst = np.nonzero(
                is_similar(overlaps, sizes[rows, None], sizes[columns], percent)
            )
            yield rows[src], columns[dst]


def _count_overlaps(
    set_ids: np.ndarray, ids: np.ndarray, n_queries: int, n_sets: int
) -> Iterator[tuple[int, np.ndarray]]:
    """For each block of the first ``n_queries`` sets, yield (start, intersection sizes with sets at index >= start)."""
    doc_freqs = np.bincount(ids)
    is_common = doc_freqs * COMMON_SHINGLE_DIVISOR >= n_sets
    dense = np.zeros((is_common.sum(), n_sets), np.uint8)
    in_dense = is_common[ids]
    dense[(np.cumsum(is_common) - 1)[ids[in_dense]], set_ids[in_dense]] = 1
    dense_chunks = np.array_split(dense, dense.size // (4 * CELLS_AT_ONCE) + 1)

    set_ids = set_ids[~in_dense]
    ids = ids[~in_dense]
    doc_freqs = doc_freqs * ~is_common
    postings = set_ids[np.argsort(ids)]
    posting_ends = np.cumsum(doc_freqs)
    cumulative_cost = np.cumsum(
        np.bincount(set_ids, doc_freqs[ids], n_sets)[:n_queries] + n_sets
    )
    for start, end in pairwise(
        [*np.flatnonzero(run_starts(cumulative_cost // CELLS_AT_ONCE)), n_queries]
    ):
        in_block = (start <= set_ids) & (set_ids < end)
        lengths = doc_freqs[ids[in_block]]
        matches = postings[
            np.repeat(posting_ends[ids[in_block]] - np.cumsum(lengths), lengths)
            + np.arange(lengths.sum())
        ]
        flat_indices = (
            np.repeat((set_ids[in_block] - start) * n_sets, lengths) + matches
        )
        overlaps = np.bincount(flat_indices, minlength=(end - start) * n_sets).reshape(
            -1, n_sets
        )[:, start:]
        for chunk in dense_chunks:
            submatrix = chunk[:, start:].astype(np.float32)
            overlaps += (submatrix[:, : end - start].T @ submatrix).astype(np.int32)
        yield start, overlaps
