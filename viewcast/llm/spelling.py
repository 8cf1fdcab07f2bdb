"""Map rare spelling variants to frequent forms by composing the vocabulary's acceptor with a single-edit transducer."""

import math
from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcast.llm.batches import iter_rows
from viewcast.llm.expressions import ascii_lower
from viewcast.llm.kernels.automata import Acceptor, one_edit_pairs
from viewcast.llm.scratch import stored
from viewcast.operators.grouping import aggregate_by, repartition_by_keys

LETTERS = r"[A-Za-zÀ-ÿ]+"
# End-of-word sentinel: a lone surrogate, which cannot occur in a word.
END_MARK = "\ud800"
PARTITION_KEYS = ["length", "prefix", "suffix"]
PAIRS_PER_BATCH = 10_000


def word_occurrences(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every run of Latin-1 letters in the full ``text``, with A-Z lowercased.

    Null or empty text produces no rows. Duplicate rows are each tokenized, and other columns are ignored.
    """
    tokens = docs.select(
        "doc_id",
        F.explode(F.regexp_extract_all("text", F.lit(LETTERS), 0)).alias("run"),
    )
    # Spark's lower() is much faster but also changes non-ASCII letters, so use it only for ASCII tokens.
    word = F.when(F.octet_length("run") == F.length("run"), F.lower("run")).otherwise(
        ascii_lower(F.col("run"))
    )
    return tokens.select("doc_id", word.alias("word"))


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    ratio: float = 5,
    partition_letters: int = 16_000,
) -> DataFrame:
    """Return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``, given one row per ``word`` occurrence.

    The vocabulary contains words of at least ``min_length`` code points that occur ``n`` >= ``min_count`` times.
    ``n_near`` counts a word's neighbours at edit distance 1 (see :func:`find_single_edit_pairs`). The most frequent
    neighbour, with ties broken by code point order, becomes its ``form`` if it is at least ``ratio`` times as frequent,
    and ``form_n`` is that neighbour's count; otherwise both are null. ``root`` is the last word in the chain of forms,
    or the word itself if it has no form.

    Null words are ignored, duplicate rows each count, and words are compared without truncation. Other columns are
    ignored. Empty input returns an empty result. Counts are aggregated map-side, so frequent words do not cause skew.
    """
    if ratio <= 1:
        raise ValueError(f"ratio must be above 1, not {ratio}")
    counts = aggregate_by(
        occurrences.select("word"),
        ["word"],
        "count(*) AS n",
        "first(length(word)) AS length",
    )
    words = stored(
        counts.filter(f"n >= {min_count} AND length >= {min_length}").drop("length"),
        "spelling-words",
    )
    symmetric_pairs = find_single_edit_pairs(words, partition_letters).selectExpr(
        "stack(2, word, n, other, other_n, other, other_n, word, n) AS (word, n, other, other_n)"
    )
    candidates = symmetric_pairs.unionByName(words, allowMissingColumns=True)
    best_form_expr = (
        f"min(IF(other_n >= {ratio} * n, (-other_n AS rank, other), NULL)) AS best"
    )
    word_forms = aggregate_by(
        candidates, ["word", "n"], "count(other) AS n_near", best_form_expr
    )
    word_forms = word_forms.selectExpr(
        "word", "best.other AS form", "n", "n_near", "-best.rank AS form_n"
    )
    word_forms = stored(word_forms, "spelling-forms")
    resolved = word_forms.join(_resolve_roots(word_forms, ratio), "word", "left")
    return resolved.selectExpr(
        "word", "form", "nvl(root, word) AS root", "n", "n_near", "form_n"
    )


def find_single_edit_pairs(
    words: DataFrame, partition_letters: int = 16_000
) -> DataFrame:
    """Find word pairs that differ by the insertion, deletion or substitution of one code point.

    Takes distinct ``word`` and ``n`` rows and returns each pair once as ``word``, ``n``, ``other`` and ``other_n``. A
    word has at most two such neighbours per alphabet letter and position.

    The full acceptor is never held in one process. Each partition covers the part that reads words of a given
    ``length``, or one longer, from the state after a ``prefix`` to the state before a ``suffix``. A task minimises and
    composes one partition at a time, and finds the pairs that first differ within it. See :func:`_partition_words`.
    """

    def find_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in batched(
            _find_pairs_in_partition(iter_rows(batches)), PAIRS_PER_BATCH
        ):
            yield pa.record_batch(list(zip(*pairs)), ["word", "n", "other", "other_n"])

    entries = _partition_words(words, partition_letters).select(
        *PARTITION_KEYS, "middle", "word", "n"
    )
    sorted_entries = repartition_by_keys(entries, *PARTITION_KEYS).sortWithinPartitions(
        PARTITION_KEYS
    )
    return sorted_entries.mapInArrow(
        find_pairs, "word string, n long, other string, other_n long"
    )


def _partition_words(words: DataFrame, partition_letters: int) -> DataFrame:
    """Assign each word to its partitions, splitting it into ``prefix``, ``middle`` and ``suffix``.

    ``width`` is the length of ``middle`` for a partition's shorter words. Two words at edit distance 1 match in either
    the first or the second half of their middles (Mihov and Schulz, 2004). A partition whose middles total more than
    ``partition_letters`` letters is therefore split recursively, once on each half. Splitting always stops at a single
    word or at width 1, where the alphabet bounds the partition size.
    """
    entries = words.filter("word IS NOT NULL").selectExpr(
        "word", "n", "explode(array(length(word) - 1, length(word))) AS length"
    )
    entries = entries.selectExpr(
        "*", "'' AS prefix", "word AS middle", "'' AS suffix", "length AS width"
    )
    completed = entries.limit(0)
    while True:
        sizes = aggregate_by(
            entries.filter("width > 1"),
            PARTITION_KEYS,
            "count(*) AS count",
            "sum(length(middle)) AS size",
        )
        oversized = stored(
            sizes.filter(f"count > 1 AND size > {partition_letters}").drop("size"),
            "spelling-crowded",
        )
        if oversized.isEmpty():
            return completed.unionByName(entries)
        flagged = stored(
            entries.join(oversized, PARTITION_KEYS, "left"), "spelling-partitions"
        )
        completed = completed.unionByName(flagged.filter("count IS NULL").drop("count"))
        entries = _split_partitions(flagged.filter("count IS NOT NULL"))


def _split_partitions(entries: DataFrame) -> DataFrame:
    prefix_split = (
        "prefix || left(middle, half), substr(middle, half + 1), suffix, rest"
    )
    suffix_split = "prefix, left(middle, length(middle) - rest), right(middle, rest) || suffix, half"
    return entries.selectExpr(
        "*", "int(width / 2) AS half", "width - half AS rest"
    ).selectExpr(
        "word",
        "n",
        "length",
        f"stack(2, {prefix_split}, {suffix_split}) AS (prefix, middle, suffix, width)",
    )


def _find_pairs_in_partition(entries: Iterator[tuple]) -> Iterator[tuple]:
    """Yield the single-edit pairs within each partition.

    Pairs of two longer words, and pairs that first differ at the start of the suffix, are found in other partitions.
    """
    for (length, _, suffix), members in groupby(
        entries, lambda entry: entry[: len(PARTITION_KEYS)]
    ):
        words_by_middle = {
            middle if suffix else middle + END_MARK: (word, n)
            for *_, middle, word, n in members
        }
        if len(words_by_middle) > 1:
            for middle, other_middle in one_edit_pairs(
                Acceptor(sorted(words_by_middle))
            ):
                if len(words_by_middle[middle][0]) == length:
                    yield words_by_middle[middle] + words_by_middle[other_middle]


def _resolve_roots(word_forms: DataFrame, ratio: float) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a form, using pointer jumping.

    Counts grow by a factor of at least ``ratio`` per link, which bounds the chain length and the number of iterations.
    """
    variants = word_forms.filter("form IS NOT NULL")
    max_count_ratio = variants.agg(F.max("form_n") / F.min("n")).first()[0] or ratio
    roots = variants.selectExpr("word", "form AS root")
    for _ in range((round(math.log(max_count_ratio, ratio)) - 1).bit_length()):
        next_hops = roots.join(roots.toDF("root", "further"), "root", "left")
        roots = stored(
            next_hops.selectExpr("word", "nvl(further, root) AS root"), "spelling-roots"
        )
    return roots
