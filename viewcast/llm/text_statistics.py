"""Document-level text statistics shared by the quality rules and the quality classifier."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from viewcast.llm.batches import with_kernel_columns
from viewcast.llm.kernels.hashing import hash_spans, mix_bits, run_starts
from viewcast.llm.kernels.words import TokenizedTexts

# Byte values for each character count. If classes overlap, the last one takes precedence.
BYTE_CLASSES = {
    "n_other": bytes(range(256)),
    "n_continuations": bytes(range(0x80, 0xC0)),
    "n_blanks": string.whitespace.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_marks": string.punctuation.encode(),
    "n_pauses": b".,",
    "n_symbols": b"#*$%&|<>",
}
SHORT_WORD_BYTES = 3
COUNTS = (
    *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"),
    *(
        "n_distinct_words",
        "n_short_words",
        "n_capitals",
        "n_digits",
        "n_marks",
        "n_pauses",
    ),
)


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the :func:`text_statistics` columns computed from ``text``."""
    return with_kernel_columns(
        docs, text_statistics, ", ".join(f"{name} long" for name in COUNTS), "text"
    )


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``COUNTS`` for each text. All counts are 0 for a null or blank text.

    ``word_chars`` counts the code points in words. ``n_lines`` counts the lines with at least one word, and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts the words covered by a
    trigram that occurs more than once in the text. All comparisons are case-sensitive.
    """
    words = TokenizedTexts(texts)

    def count_per_text(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(texts))

    counts = _character_counts(words)
    line_hashes, line_text_indices = _hash_lines(words)
    trigrams, trigram_starts = words.shingles(3)
    repeat_starts = trigram_starts[
        _find_distinct_and_repeated(trigrams, words.owners[trigram_starts])[1]
    ]
    is_repeated = np.zeros(len(words.hashes), bool)
    is_repeated[repeat_starts] = is_repeated[repeat_starts + 1] = is_repeated[
        repeat_starts + 2
    ] = True
    return counts | {
        "n_words": words.counts,
        "word_chars": np.diff(words.offsets)
        - counts["n_blanks"]
        - counts["n_continuations"],
        "n_lines": count_per_text(line_text_indices),
        "n_dup_lines": count_per_text(line_text_indices)
        - count_per_text(
            line_text_indices[
                _find_distinct_and_repeated(line_hashes, line_text_indices)[0]
            ]
        ),
        "n_repeat_words": count_per_text(words.owners[is_repeated]),
        "n_distinct_words": count_per_text(
            words.owners[_find_distinct_and_repeated(words.hashes, words.owners)[0]]
        ),
        "n_short_words": count_per_text(
            words.owners[words.ends - words.starts <= SHORT_WORD_BYTES]
        ),
    }


def _character_counts(words: TokenizedTexts) -> dict[str, np.ndarray]:
    class_by_byte = np.zeros(256, int)
    for index, byte_values in enumerate(BYTE_CLASSES.values()):
        class_by_byte[list(byte_values)] = index
    byte_counts = np.array(
        [
            np.bincount(text, minlength=256)
            for text in np.split(words.data, words.offsets[1:-1])
        ]
    )
    return {
        name: byte_counts[:, class_by_byte == index].sum(axis=1)
        for index, name in enumerate(BYTE_CLASSES)
    }


def _hash_lines(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each line that contains a word."""
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_word = np.diff(np.searchsorted(words.starts, ends), prepend=0) > 0
    starts, ends = starts[has_word], ends[has_word]
    return (
        hash_spans(words.data, starts, ends),
        np.searchsorted(words.offsets, starts, side="right") - 1,
    )


def _find_distinct_and_repeated(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct hash and the indices of all repeated hashes, comparing within each text."""
    keys = hashes + mix_bits(text_indices)
    order = np.argsort(keys)
    is_first = run_starts(keys[order])
    return order[is_first], order[~(is_first & np.roll(is_first, -1))]
