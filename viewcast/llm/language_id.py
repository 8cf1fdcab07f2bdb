"""Language identification using a byte-level bidirectional GRU, with probabilities pooled per document."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewcast.llm.batches import iter_chunks, with_kernel_columns
from viewcast.llm.kernels.gru import (
    BOUNDARY_SYMBOL,
    Network,
    label_probabilities,
    init_network,
    train,
)
from viewcast.llm.kernels.label_runs import majority_runs
from viewcast.llm.kernels.words import utf8_bytes
from viewcast.llm.salting import Salting
from viewcast.sources.workspace import materialize

UNDETERMINED = "und"
PROBABILITIES_PER_BATCH = 8_000_000
TRAINING_WINDOWS = 48
LEARNING_RATE = 0.03
SPANS_SCHEMA = (
    "lang_spans array<struct<lang: string, start: long, end: long, share: double>>"
)


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: tuple[str, ...]
    network: Network


def fit_language_identifier(
    docs: DataFrame,
    per_language: int = 1000,
    max_excerpts: int = 50_000,
    excerpt_chars: int = 512,
    hidden_size: int = 16,
    steps: int = 300,
    window_bytes: int = 80,
) -> LanguageIdentifier:
    """Train a language identifier on ``text`` and ``lang``, ignoring rows with a null ``lang`` or no letters.

    The training sample is capped at ``per_language`` distinct texts per language and ``max_excerpts`` in total. Each
    text contributes one excerpt of ``excerpt_chars`` characters at a pseudorandom offset. Sampling is based on a hash
    of the text, so the model is independent of row order, partitioning and duplicates. Languages are weighted equally.
    Increase ``hidden_size`` and ``steps`` when there are many languages. With no training examples, the returned
    identifier has no languages.

    Backpropagation is truncated to windows of ``window_bytes``. Half of the windows switch excerpts partway through,
    so the network learns to handle the language changes that occur in long texts.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    hashed = labelled.select("lang", "text", F.xxhash64("text").alias("draw"))
    sampled = hashed.join(
        F.broadcast(_sample_per_language(hashed, per_language).limit(max_excerpts)),
        ["lang", "draw"],
        "semi",
    )
    start = 1 + F.pmod(
        F.hash("text"), F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))
    )
    excerpts = sampled.select(
        "lang", F.substring("text", start, F.lit(excerpt_chars)).alias("excerpt")
    )
    examples = sorted(excerpts.distinct().collect())

    languages, label_counts = np.unique(
        [example.lang for example in examples], return_counts=True
    )
    rng = np.random.default_rng(0)
    network = init_network(len(languages), hidden_size, rng)
    if examples:
        batches = _training_batches(
            pa.array([example.excerpt for example in examples]),
            label_counts,
            window_bytes,
            rng,
        )
        train(network, batches, steps, LEARNING_RATE)
    return LanguageIdentifier(tuple(languages.tolist()), network)


def with_language(
    docs: DataFrame, identifier: LanguageIdentifier, tolerance: float = 1e-3
) -> DataFrame:
    """Add the predicted language (``lang_pred``), its mean probability over all bytes of ``text`` (``score``) and the
    fraction of bytes labelled with it (``lang_share``), which is low for mixed-language texts.

    Texts are processed in both directions without truncation. Hidden states match a sequential byte-by-byte pass to
    within about ``tolerance``, so the last digit of a score may depend on batching. Ties go to the first language in
    code point order. Null texts and texts with no letters get ``und`` with both metrics set to 0, as do all texts if
    the identifier has no languages. Rows are scored independently, including duplicates. Existing output columns are
    overwritten, and empty input gives empty output.
    """
    lang_codes = np.array([*identifier.languages, UNDETERMINED], object)

    def predict_languages(texts: pa.Array) -> dict:
        labels = np.full(len(texts), -1)
        metrics = np.zeros((2, len(texts)))
        valid_indices = _indices_with_letters(texts)
        if identifier.languages and len(valid_indices):
            pooled = np.vstack(
                list(
                    _pool_predictions(
                        identifier.network, texts.take(valid_indices), tolerance
                    )
                )
            )
            labels[valid_indices] = pooled[:, 0].argmax(axis=1)
            metrics[:, valid_indices] = (
                pooled[np.arange(len(valid_indices)), :, labels[valid_indices]]
                .T.clip(0, 1)
                .round(5)
            )
        return {
            "lang_pred": lang_codes[labels],
            "score": metrics[0],
            "lang_share": metrics[1],
        }

    return with_kernel_columns(
        docs,
        predict_languages,
        "lang_pred string, score double, lang_share double",
        "text",
    )


def with_language_spans(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    radius: int = 100,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Add ``lang_spans``, which segments all of ``text`` into spans of a single ``lang`` from ``start`` to ``end``.

    Offsets are in code points and ``end`` is exclusive. Each character takes the label of its first byte. Labels are
    then smoothed by majority vote within ``radius`` characters, with ties going to the first language in code point
    order. A passage shorter than ``radius`` is therefore merged into the surrounding span and lowers its ``share``,
    the fraction of character labels that match the span's language.

    Null texts and texts with no letters get no spans, as do all texts if the identifier has no languages. Rows are
    segmented independently, including duplicates. An existing ``lang_spans`` column is overwritten, and empty input
    gives empty output.
    """

    def predict_spans(texts: pa.Array) -> dict:
        spans = [[] for _ in range(len(texts))]
        valid_indices = _indices_with_letters(texts)
        if identifier.languages and len(valid_indices):
            for index, labels in zip(
                valid_indices,
                _predict_character_labels(
                    identifier.network, texts.take(valid_indices), tolerance
                ),
            ):
                spans[index] = [
                    (identifier.languages[label], *run)
                    for label, *run in majority_runs(labels, radius)
                ]
        return {"lang_spans": spans}

    return with_kernel_columns(docs, predict_spans, SPANS_SCHEMA, "text")


def _sample_per_language(hashed_docs: DataFrame, per_language: int) -> DataFrame:
    """Return the smallest distinct hashes per language in round-robin order. Duplicates are combined map-side."""
    hashes = materialize(
        hashed_docs.select("lang", "draw").distinct(), "language-draws"
    )
    lang_counts = materialize(hashes.groupBy("lang").count(), "language-sizes")
    # Rank only hashes small enough to plausibly be sampled, so large languages don't skew the window partitions.
    is_candidate = (F.col("draw") / 2.0**64 + 0.5) * F.col(
        "count"
    ) <= 2 * per_language + 50
    candidates = (
        Salting.from_sizes(lang_counts, "lang", "count")
        .join(hashes, lang_counts, "draw")
        .filter(is_candidate)
    )
    ranked = candidates.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    return ranked.filter(F.col("rank") <= per_language).orderBy("rank", "lang")


def _indices_with_letters(texts: pa.Array) -> np.ndarray:
    return np.flatnonzero(pc.match_substring_regex(texts, r"\p{L}").fill_null(False))


def _predict_byte_probabilities(
    network: Network, texts: pa.Array, tolerance: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each chunk's bytes (with a boundary symbol after each text), text start offsets and label probabilities."""
    for chunk in iter_chunks(texts, PROBABILITIES_PER_BATCH // len(network.bias)):
        data, offsets = utf8_bytes(chunk)
        symbols = np.insert(data.astype(np.uint16), offsets[1:], BOUNDARY_SYMBOL)
        yield symbols, offsets[:-1] + np.arange(len(chunk)), label_probabilities(
            network, symbols, tolerance
        )


def _pool_predictions(
    network: Network, texts: pa.Array, tolerance: float
) -> Iterator[np.ndarray]:
    """Compute two rows per non-empty text: each language's mean probability and its fraction of the byte labels."""
    for symbols, starts, probabilities in _predict_byte_probabilities(
        network, texts, tolerance
    ):
        is_top_label = (probabilities == probabilities.max(axis=0)) & (
            symbols != BOUNDARY_SYMBOL
        )
        sums = [
            np.add.reduceat(values, starts, axis=1, dtype=np.float32).T
            for values in (probabilities, is_top_label)
        ]
        yield np.stack(sums, axis=1) / (np.diff(starts, append=len(symbols)) - 1)[
            :, None, None
        ]


def _predict_character_labels(
    network: Network, texts: pa.Array, tolerance: float
) -> Iterator[np.ndarray]:
    """For each non-empty text, yield the most likely language at the first byte of every character."""
    for symbols, starts, probabilities in _predict_byte_probabilities(
        network, texts, tolerance
    ):
        is_char_start = (symbols & 0xC0 != 0x80) & (symbols != BOUNDARY_SYMBOL)
        labels = probabilities.argmax(axis=0)[is_char_start]
        yield from np.split(labels, np.cumsum(is_char_start)[starts[1:] - 1])


def _training_batches(
    excerpts: pa.Array,
    label_counts: np.ndarray,
    window_bytes: int,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows with per-byte labels.

    ``excerpts`` must be sorted by label, and ``label_counts`` gives the number of excerpts per label.
    """
    data, offsets = utf8_bytes(excerpts)
    window_offsets = np.arange(window_bytes)[:, None]
    while True:
        labels = rng.integers(len(label_counts), size=2 * TRAINING_WINDOWS)
        excerpt_indices = (np.cumsum(label_counts) - label_counts)[
            labels
        ] + rng.integers(label_counts[labels])
        excerpt_starts = offsets[excerpt_indices]
        excerpt_ends = offsets[excerpt_indices + 1]
        window_starts = rng.integers(
            excerpt_starts, np.maximum(excerpt_ends - window_bytes, excerpt_starts) + 1
        )
        sources = 2 * np.arange(TRAINING_WINDOWS) + (
            window_offsets >= rng.integers(2 * window_bytes, size=TRAINING_WINDOWS)
        )
        positions = window_starts[sources] + window_offsets
        windows = np.where(
            positions < excerpt_ends[sources],
            data.take(positions, mode="clip"),
            np.int64(BOUNDARY_SYMBOL),
        )
        yield windows, labels[sources]
