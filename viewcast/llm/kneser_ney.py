"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), trained and applied on Spark.

Tokens are the words of a text, with A-Z lower-cased, plus an end token. Start symbols pad the context of the first
words. The model stores every n-gram of its corpus in sorted hash arrays, at eight bytes per entry:

* table 0 maps each token to its count and id;
* table n maps each n-gram to its count. Below the highest order this is the continuation count (the number of distinct
  preceding words), and the table also stores the n-gram's statistics as a context: how many of its extensions have a
  count of 1, 2 and 3+, and the total count of the 3+ group.
"""

import math
import uuid
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.llm.batches import iter_chunks, with_kernel_columns
from viewcast.llm.gram_counts import GramCounter, TallyFunction, read_blocks
from viewcast.llm.kernels.hash_arrays import (
    HashTable,
    open_tables,
    serialize_shard,
    get_shard_ids,
)
from viewcast.llm.kernels.hashing import hash_tuples, sliding_windows
from viewcast.llm.kernels.tallies import KeyCounts, key_start_mask, downcast, taken
from viewcast.llm.kernels.words import TokenizedTexts
from viewcast.llm.scratch import (
    as_uri,
    eager_shuffle_cleanup,
    stored,
    qualify_path,
    list_output_files,
)
from viewcast.sources.workspace import new_temp_path

VOCABULARY_TABLE = 0
END_HASH = 0
# Id 0 is reserved for out-of-vocabulary tokens.
START_ID, FIRST_TOKEN_ID = 1, 2
# Below the highest order, the last key column identifies the table column that the count belongs to.
COLUMNS = COUNT, SEEN_ONCE, SEEN_TWICE, SEEN_MORE, SUM_OF_MORE = range(5)
# Discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0, 0.5, 1, 1.5)
SCORES_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


@dataclass(frozen=True)
class MappedTables:
    """A folder of hash arrays on shared storage, lazily memory-mapped by each worker.

    A mounted folder is mapped in place. For other storage, Spark first copies the files to each executor. ``files``
    maps each written file's name to its size, and a worker raises an error if a file is missing or truncated.
    """

    folder: str
    files: dict[str, int]
    shard_bits: int

    @classmethod
    def write(
        cls, shards_df: DataFrame, parent: str, shard_bits: int
    ) -> "MappedTables":
        """Write one file per shard. The text writer preserves raw bytes and commits each file once despite task retries."""
        spark = shards_df.sparkSession
        folder = qualify_path(spark, f"{parent}/hash-arrays-{uuid.uuid4().hex}")
        with eager_shuffle_cleanup(spark):
            writer = shards_df.select(F.col("content").cast("string")).write.option(
                "maxRecordsPerFile", 1
            )
            writer.text(folder, compression="none")
        return cls(folder, list_output_files(spark, folder), shard_bits).shared_with(
            spark
        )

    def shared_with(self, spark: SparkSession) -> "MappedTables":
        """Make the folder available to the session's workers. Its path must include the URI scheme."""
        if not self.is_mounted:
            spark.sparkContext.addFile(as_uri(spark, self.folder), recursive=True)
        return self

    @property
    def is_mounted(self) -> bool:
        return self.folder.startswith("file:")

    @cached_property
    def tables(self) -> dict[int, HashTable]:
        local_path = (
            self.folder.removeprefix("file:")
            if self.is_mounted
            else SparkFiles.get(self.folder.rpartition("/")[2])
        )
        return {VOCABULARY_TABLE: HashTable({}, 0)} | open_tables(
            local_path, self.files, self.shard_bits
        )

    def __reduce__(self) -> tuple:
        """Pickle only the metadata, excluding this process's memory-mapped tables."""
        return type(self), astuple(self)


@dataclass(frozen=True)
class KneserNeyModel:
    order: int
    vocabulary: MappedTables
    grams: MappedTables

    def probabilities(self, ids: np.ndarray) -> np.ndarray:
        """Return each token's probability given its context, for concatenated texts left-padded with start symbols."""
        is_token = ids[self.order - 1 :] != START_ID
        if not self.grams.files:
            return np.ones(is_token.sum())
        unigrams = self.grams.tables[1]
        probabilities = np.full(len(is_token), 1 / (unigrams.by_count.sum() + 1))
        total, counts_of_counts = unigrams.total, (
            *unigrams.by_count[:2],
            unigrams.by_count[2:].sum(),
        )
        for width in range(1, self.order + 1):
            table = self.grams.tables[width]
            columns, discounts = table.look_up(
                hash_tuples(sliding_windows(ids, width))
            ), _estimate_discounts(table.by_count)
            counts = columns[COUNT, self.order - width :]
            backoff_mass = sum(
                discount * n for discount, n in zip(discounts[1:], counts_of_counts)
            )
            smoothed_counts = (
                counts
                - discounts.take(counts, mode="clip")
                + backoff_mass * probabilities
            )
            np.divide(smoothed_counts, total, out=probabilities, where=total > 0)
            if width < self.order:
                *counts_of_counts, sum_3_plus = columns[
                    SEEN_ONCE:, self.order - width - 1 : -1
                ]
                total = counts_of_counts[0] + 2 * counts_of_counts[1] + sum_3_plus
        return probabilities[is_token]


def fit_kneser_ney(
    docs: DataFrame,
    order: int = 3,
    shard_bytes: int = 16 << 20,
    folder: str | None = None,
) -> KneserNeyModel:
    """Fit an unpruned model on each full ``text`` and write it under ``folder``, by default in the shared workspace.

    One pass over the texts counts the tokens and another the highest-order n-grams. Each order is shuffled and merged
    once, then stored compressed as the input for both the next lower order and the hash arrays. A task holds the
    n-grams of about ``shard_bytes`` of text, and no counts are collected to the driver.

    Null texts are treated as empty and contribute only an end token. Duplicate rows are each counted. Empty input
    produces a model that assigns probability 1 to the unknown token.
    """
    if order < 1:
        raise ValueError(f"order must be at least 1, not {order}")
    texts = docs.select("text")
    corpus_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = max(
        corpus_bytes / shard_bytes, docs.sparkSession.sparkContext.defaultParallelism
    )
    shard_bits = math.ceil(math.log2(n_shards))

    folder = folder or new_temp_path(docs.sparkSession, "kneser-ney")
    token_counts_df = GramCounter(1, shard_bits).count(texts, _emit_token_counts)
    vocabulary = MappedTables.write(
        _serialize_shards(token_counts_df, VOCABULARY_TABLE, shard_bits),
        folder,
        shard_bits,
    )
    current_df = texts
    count_fn = _make_ngram_counter(vocabulary, order)
    shard_dfs = []
    for width in range(order, 0, -1):
        current_df = stored(
            GramCounter(width, shard_bits).count(current_df, count_fn), "gram-counts"
        )
        shard_dfs.append(_serialize_shards(current_df, width, shard_bits))
        count_fn = _make_lower_order_counter(width)
    return KneserNeyModel(
        order,
        vocabulary,
        MappedTables.write(reduce(DataFrame.union, shard_dfs), folder, shard_bits),
    )


def with_perplexity(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Add ``score``, the model's log10 probability of the whole ``text``, and its per-token ``perplexity``.

    Also add ``n_tokens``, ``n_known`` (in-vocabulary tokens), the model's ``train_tokens``, and the baseline
    ``base_score``, the log10 probability under a unigram model with add-one smoothing. No shuffle is required.

    Null texts are treated as empty and have only an end token. Rows are scored independently, including duplicates.
    Existing columns with these six names are overwritten. Empty input produces empty output.
    """

    def score_batch(texts: pa.Array) -> dict:
        hashes, lengths = _hash_tokens(texts)
        counts, ids = _lookup_tokens(model.vocabulary, hashes)
        vocab_table = model.vocabulary.tables[VOCABULARY_TABLE]
        offsets = np.cumsum(lengths) - lengths
        unigram_probs = (counts + 1) / (
            vocab_table.total + vocab_table.by_count.sum() + 1
        )
        return {
            "n_tokens": lengths,
            "n_known": np.add.reduceat(counts > 0, offsets, dtype=np.int64),
            "train_tokens": np.full(len(texts), vocab_table.total),
            "base_score": np.add.reduceat(np.log10(unigram_probs), offsets),
            "score": np.add.reduceat(
                np.log10(
                    model.probabilities(_pad_with_start_ids(ids, lengths, model.order))
                ),
                offsets,
            ),
        }

    return with_kernel_columns(docs, score_batch, SCORES_SCHEMA, "text").withColumn(
        "perplexity", F.expr("pow(10, -score / n_tokens)")
    )


def _estimate_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate discounts from the numbers of n-grams with counts 1 to 4, or fall back to the defaults."""
    n, k = counts_of_counts, np.arange(1, 4)
    if (
        n[:3].all()
        and (
            (estimated := k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[k] / n[k - 1]) > 0
        ).all()
    ):
        return np.append(0, estimated)
    return np.array(FALLBACK_DISCOUNTS)


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token hashes of all texts and the number of tokens per text."""
    words = TokenizedTexts(texts, fold_case=True)
    return np.insert(words.hashes, np.cumsum(words.counts), END_HASH), words.counts + 1


def _lookup_tokens(
    vocabulary: MappedTables, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and id of each token."""
    columns = vocabulary.tables[VOCABULARY_TABLE].look_up(hash_tuples([hashes]))
    return columns[0], columns[-1]


def _pad_with_start_ids(ids: np.ndarray, lengths: np.ndarray, order: int) -> np.ndarray:
    return np.insert(ids, np.repeat(np.cumsum(lengths) - lengths, order - 1), START_ID)


def _emit_token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[KeyCounts]:
    for batch in batches:
        for hashes, _ in map(_hash_tokens, iter_chunks(batch["text"])):
            yield [hashes, np.ones(len(hashes), np.uint8)]


def _make_ngram_counter(vocabulary: MappedTables, order: int) -> TallyFunction:
    def emit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[KeyCounts]:
        for batch in batches:
            for hashes, lengths in map(_hash_tokens, iter_chunks(batch["text"])):
                ngrams = sliding_windows(
                    _pad_with_start_ids(
                        downcast(_lookup_tokens(vocabulary, hashes)[1]), lengths, order
                    ),
                    order,
                )
                yield [
                    *(words[ngrams[-1] != START_ID] for words in ngrams),
                    np.ones(len(hashes), np.uint8),
                ]

    return emit_counts


def _make_lower_order_counter(width: int) -> TallyFunction:
    """Return a function emitting a continuation count for each distinct n-gram's suffix and context stats for its prefix."""

    def emit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[KeyCounts]:
        for key_counts in read_blocks(batches):
            key_counts = (
                key_counts
                if len(key_counts) == width + 1
                else taken(key_counts, key_counts[width] == COUNT)
            )
            words, counts = key_counts[:width], key_counts[-1]
            ones = np.ones(len(counts), np.uint8)
            yield [*words[1:], ones * COUNT, ones]
            yield taken([*words[:-1], ones * SUM_OF_MORE, counts], counts > 2)
            yield [*words[:-1], np.minimum(counts, SEEN_MORE).astype(np.uint8), ones]

    return emit_counts


def _serialize_shards(
    counts_df: DataFrame, table_id: int, shard_bits: int
) -> DataFrame:
    """Return one row per shard, with its serialized file in the binary ``content`` column."""
    width = max(table_id, 1)

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key_counts in read_blocks(batches):
            words, columns = (
                _pivot_counts(key_counts)
                if len(key_counts) > width + 1
                else (key_counts[:-1], key_counts[-1][None])
            )
            keys = hash_tuples(words)
            if table_id == VOCABULARY_TABLE:
                columns = np.array(
                    [columns[0], _assign_token_ids(keys, columns[0], shard_bits)],
                    np.int64,
                )
            yield pa.record_batch(
                {"content": [serialize_shard(table_id, keys, columns, shard_bits)]}
            )

    return counts_df.mapInArrow(serialize_partition, "content binary")


def _pivot_counts(key_counts: KeyCounts) -> tuple[list[np.ndarray], np.ndarray]:
    """Pivot the counts to wide format, returning the distinct n-grams and their ``COLUMNS``."""
    *words, column_ids, counts = key_counts
    is_first = key_start_mask(words)
    columns = np.zeros((len(COLUMNS), is_first.sum()), counts.dtype)
    columns[column_ids, np.cumsum(is_first) - 1] = counts
    return taken(words, is_first), columns


def _assign_token_ids(
    keys: np.ndarray, counts: np.ndarray, shard_bits: int
) -> np.ndarray:
    """Assign ids by interleaving per-shard frequency ranks, so frequent tokens get small ids without a global sort."""
    ranks = np.argsort(np.argsort(counts, kind="stable")[::-1])
    return FIRST_TOKEN_ID + (ranks << shard_bits) + get_shard_ids(keys, shard_bits)
