import random
import re
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    read_rows,
    with_conflicting_columns,
)
from viewcast.llm import queries, spelling
from viewcast.llm.kernels.automata import Acceptor, one_edit_pairs
from viewcast.llm.spelling import (
    find_single_edit_pairs,
    group_spelling_variants,
    word_occurrences,
)

SMALL_VOCABULARIES = st.sets(st.text("abé", max_size=5), max_size=40).map(sorted)


def extract_words(text):
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def is_one_edit_apart(word, other):
    shorter, longer = sorted((word, other), key=len)
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        shorter != longer
        and shorter[prefix_len + (len(shorter) == len(longer)) :]
        == longer[prefix_len + 1 :]
    )


def reference_groups(occurrences, min_length=6, min_count=5, ratio=5):
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= min_count
    }
    neighbors, corrections = defaultdict(list), {}
    for word, other in combinations(counts, 2):
        if abs(len(word) - len(other)) < 2 and is_one_edit_apart(word, other):
            neighbors[word].append(other)
            neighbors[other].append(word)
    for word, candidates in neighbors.items():
        best = min(candidates, key=lambda candidate: (-counts[candidate], candidate))
        if counts[best] >= ratio * counts[word]:
            corrections[word] = best

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in sorted(counts.items())
    ]


@settings(deadline=None, derandomize=True)
@given(SMALL_VOCABULARIES)
def test_acceptor_is_minimal_and_accepts_exactly_the_vocabulary(words):
    acceptor = Acceptor(words)

    def get_accepted_suffixes(state):
        suffixes = {
            letter + rest
            for letter, target in acceptor.arcs[state].items()
            for rest in get_accepted_suffixes(target)
        }
        return frozenset(suffixes | {""} if acceptor.is_final[state] else suffixes)

    assert get_accepted_suffixes(acceptor.start) == set(words)
    assert len(
        {get_accepted_suffixes(state) for state in range(len(acceptor.arcs))}
    ) == len(acceptor.arcs)


@settings(deadline=None, derandomize=True)
@given(SMALL_VOCABULARIES)
def test_one_edit_pairs_returns_each_pair_once(words):
    terminated_words = sorted(word + "$" for word in words)
    actual = sorted(
        tuple(sorted(pair)) for pair in one_edit_pairs(Acceptor(terminated_words))
    )
    assert actual == [
        pair for pair in combinations(terminated_words, 2) if is_one_edit_apart(*pair)
    ]


@pytest.mark.parametrize("partition_letters", [24, 10_000])
def test_partitions_are_bounded_without_missing_or_duplicate_pairs(
    spark, partition_letters
):
    infixes = [
        "".join(letters)
        for length in range(5)
        for letters in product("a$😀", repeat=length)
    ]
    words = sorted(
        {
            template.format(infix)
            for infix in infixes
            for template in ("{}", "common{}", "{}common", "in{}side")
        }
    )
    words_df = spark.createDataFrame(
        [(word, 1) for word in [*words, None]], "word string, n long"
    )
    actual = sorted(
        tuple(sorted((row.word, row.other)))
        for row in find_single_edit_pairs(words_df, partition_letters).collect()
    )
    assert actual == [
        pair for pair in combinations(words, 2) if is_one_edit_apart(*pair)
    ]
    partition_sizes = (
        spelling._partition_words(words_df, partition_letters)
        .groupBy(spelling.PARTITION_KEYS)
        .agg(F.sum(F.length("middle")))
    )
    assert max(row[-1] for row in partition_sizes.collect()) <= partition_letters


def test_handles_correction_chains_ties_and_edge_case_texts(spark):
    # The misspellings are synthetic.
    chain_counts = {"x" * (7 - step) + "y" * step: 2 * 2**step for step in range(7)}
    tied_counts = {
        "carton": 2,
        "canton": 4,
        "cartón": 4,
        "cartons": 3,
        "ÉCLAIR": 2,
        "Éclair": 2,
        "éclair": 8,
        "single": 1,
    }
    long_word = "".join(random.Random(0).choices("abc", k=30_000))
    counts = (
        chain_counts
        | tied_counts
        | {
            long_word: 4,
            long_word[:9000] + long_word[9001:]: 2,
            "short": 9,
            "shorts": 2,
        }
    )
    rows = [(None, f"{word}1 " * n) for word, n in counts.items()] + list(
        enumerate(EDGE_CASE_TEXTS)
    ) * 2
    docs = with_conflicting_columns(create_dataframe(spark, rows), "word", "run")
    occurrences = with_conflicting_columns(
        word_occurrences(docs), "n", "form", "length"
    )
    result = sorted(
        group_spelling_variants(occurrences, min_count=2, ratio=2).collect()
    )
    assert result == reference_groups(
        [word for _, text in rows for word in extract_words(text)], min_count=2, ratio=2
    )
    assert ("carton", "canton", "canton", 2, 3, 4) in result and (
        "Éclair",
        "éclair",
        "éclair",
        4,
        1,
        8,
    ) in result
    assert ("xxxxxxx", "xxxxxxy", "xyyyyyy", 2, 1, 4) in result


def test_spelling_variants_match_brute_force_on_sample_data(spark, sample_dir):
    occurrences = [
        word
        for _, text, *_ in read_rows(sample_dir, "documents")
        for word in extract_words(text)
    ]
    result = sorted(queries.spelling_variants(spark, sample_dir).collect())
    assert result == reference_groups(occurrences) and any(row.form for row in result)
