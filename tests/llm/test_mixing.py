import math
import random
import struct
from collections import Counter, defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F
from pytest import approx

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    read_rows,
    with_conflicting_columns,
    split_words,
)
from viewcast.llm import queries
from viewcast.llm.mixing import cycling_weights, mix, plan_mix


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + rank % 3 for rank, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * size_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def spark_hash(formats, *values):
    digest = 42
    for format_char, value in zip(formats, values):
        digest = xxhash.xxh64_intdigest(struct.pack(f"<{format_char}", value), digest)
    return digest


def reference_pivotal_sampling(candidates, level, selected):
    """Merge (fingerprint, size, mass) in order, add rounded-up fingerprints to ``selected`` and return the residual."""
    residual = None, 0, 0
    for candidate in candidates:
        total_mass = residual[2] + candidate[2]
        upper = min(residual[1], total_mass)
        lower = max(total_mass - candidate[1], 0)
        uniform = (spark_hash("qi", candidate[0], level) >> 11) / 2**53
        recipient, donor = (
            (residual, candidate)
            if lower + uniform * (upper - lower) < residual[2]
            else (candidate, residual)
        )
        if total_mass >= recipient[1]:
            selected.add(recipient[0])
        residual = (
            (*donor[:2], total_mass - recipient[1])
            if total_mass >= recipient[1]
            else (*recipient[:2], total_mass)
        )
    return residual


def assert_valid_plan(plan, docs):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, _, source, *_ in docs:
        sizes[source] += len(split_words(text))
    assert sorted((row.doc_id, row.size) for row in plan) == [
        (doc[0], len(split_words(doc[1]))) for doc in docs
    ]
    for row in plan:
        rows_by_source[row.source].append(row)
    for source, target in reference_targets(sizes).items():
        rows, sampling_rate = rows_by_source[source], target / max(sizes[source], 1)
        assert all(
            (row.source_size, row.target) == (sizes[source], approx(target))
            for row in rows
        )
        assert {row.copies for row in rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert abs(sum(row.size * row.copies for row in rows) - target) <= max(
            row.size for row in rows
        )


def test_deep_tree_plan_meets_source_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sources = (
        ["hot"] * 3000 + ["Z", "a", "é", "😀", "\uffff", "", None] * 150 + ["tiny"]
    )
    texts = [("w " * rng.randrange(40), source) for source in sources]
    texts += [(text, "a") for text in EDGE_CASE_TEXTS] + [
        (None, "blank"),
        ("", "blank"),
    ]
    docs = [(doc_id, text, None, source) for doc_id, (text, source) in enumerate(texts)]
    plan = plan_mix(
        create_dataframe(spark, docs), cycling_weights(1, 2, 3), fan_in=8
    ).collect()
    assert_valid_plan(plan, docs)
    repartitioned_plan = plan_mix(
        create_dataframe(spark, docs[::-1]).repartition(3),
        cycling_weights(1, 2, 3),
        fan_in=8,
    ).collect()
    assert sorted(repartitioned_plan) == sorted(plan)


def test_copy_counts_match_reference_pivotal_sampling(spark):
    rng = random.Random(1)
    sampling_rate = math.sqrt(2)
    docs = [(doc_id, "w " * rng.randrange(1, 60)) for doc_id in range(200)]
    plan = plan_mix(
        create_dataframe(spark, docs), F.lit(1), share=sampling_rate, fan_in=6
    ).collect()
    residuals, selected = [
        (row.fingerprint, row.size, row.size * (sampling_rate - 1)) for row in plan
    ], set()
    for level, n_nodes in enumerate([34, 6, 1]):
        nodes = defaultdict(list)
        for residual in sorted(residuals):
            nodes[
                np.uint64(spark_hash("iq", level, residual[0])).view(np.int64) % n_nodes
            ].append(residual)
        residuals = [
            reference_pivotal_sampling(candidates, level, selected)
            for candidates in nodes.values()
        ]
    selected |= {
        fingerprint
        for fingerprint, size, mass in residuals
        if spark_hash("qi", fingerprint, 3) < 2**64 * mass / size
    }
    assert [row.copies for row in plan] == [
        1 + (row.fingerprint in selected) for row in plan
    ]


def test_sampling_is_unbiased_across_document_sizes(spark):
    docs = [
        (n, "w " * size, None, f"s{n // 6}")
        for n, size in enumerate([1, 1, 5, 5, 20, 100] * 2000)
    ]
    plan = plan_mix(
        create_dataframe(spark, docs), F.lit(1), share=1.3, fan_in=3
    ).collect()
    for size in (1, 5, 20, 100):
        assert np.mean([row.copies for row in plan if row.size == size]) == approx(
            1.3, abs=0.035
        )


def test_mix_upsamples_rows_and_preserves_columns(spark):
    docs = [(1, "w " * 100_000, "aa", "big"), (None, "a b", None, None)] + [
        (2, "c d", None, "twice")
    ] * 2
    docs += [(3, None, None, "twice"), (4, "e f", None, "unwanted")]
    input_df = with_conflicting_columns(
        create_dataframe(spark, docs), "copies", "size", "origin", "row"
    )
    result = mix(
        input_df, F.expr("CASE source WHEN 'unwanted' THEN NULL ELSE 1 END"), share=5
    )
    assert result.columns == input_df.columns
    assert Counter(
        row.doc_id for row in result.filter("copies = 'extra'").collect()
    ) == {1: 3, None: 3, 2: 6, 3: 3}


def test_source_mix_plan_is_valid_on_sample_corpus(spark, larger_dir):
    plan = queries.source_mix(spark, larger_dir).collect()
    assert_valid_plan(plan, sorted(read_rows(larger_dir, "documents")))
    assert all(row.taken == row.size * row.copies <= 3 * row.size for row in plan)
