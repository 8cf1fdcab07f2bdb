"""Tokenize and hash a batch of texts without creating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewcast.llm.kernels.hashing import hash_spans, hash_tuples, sliding_windows


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their n + 1 boundary offsets. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace.

    ``data`` and ``offsets`` hold the texts, each with a newline appended. ``starts``, ``ends``, ``hashes`` and
    ``owners`` (the index of the source text) have one entry per word, and ``counts`` has one per text.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.data, self.offsets = utf8_bytes(
            pc.ascii_lower(terminated) if fold_case else terminated
        )
        is_whitespace = (self.data == 0x20) | (
            (self.data >= 0x09) & (self.data <= 0x0D)
        )
        self.starts, self.ends = (
            np.flatnonzero(np.diff(is_whitespace, prepend=True)).reshape(-1, 2).T.copy()
        )
        self.counts = np.diff(np.searchsorted(self.starts, self.offsets))
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = hash_spans(self.data, self.starts, self.ends)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and first word index of every ``width``-word shingle. Shingles never span texts."""
        text_indices = sliding_windows(self.owners, width)
        start_indices = np.flatnonzero(text_indices[0] == text_indices[-1])
        return (
            hash_tuples(sliding_windows(self.hashes, width))[start_indices],
            start_indices,
        )
