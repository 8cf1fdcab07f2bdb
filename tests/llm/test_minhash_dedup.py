import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    reference_connected_components,
    generate_text,
    read_rows,
    with_conflicting_columns,
    split_words,
)
from viewcast.llm import minhash_dedup, minhash_tiles, queries, screening
from viewcast.llm.kernels import overlaps
from viewcast.llm.kernels.hashing import hash_tuples
from viewcast.llm.kernels.minhash import (
    BUCKET_SPLIT_LOSS,
    Banding,
    shingle_sets,
    signatures,
)
from viewcast.llm.kernels.overlaps import merge_similar_sets


def brute_force_dedup(rows, shingle_size, threshold_percent):
    sets = {}
    for doc_id, text, *_ in rows:
        words = split_words(text, lower=True)
        sets[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
    pair_overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2))
    edges = [
        (a, b)
        for a, b, n in pair_overlaps
        if n and 100 * n >= threshold_percent * len(sets[a] | sets[b])
    ]
    components = sorted(reference_connected_components(sets, edges).items())
    return [
        (doc_id, len(sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in components
    ]


def numbered_words(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def generate_catalogue_pages(rng, n_pages, n_near_duplicates):
    """Generate 300-word pages where every tenth word takes one of four values, plus near-duplicates of some pages."""
    slot_values = [rng.choices("abcd", k=30) for _ in range(n_pages)]
    for original in rng.sample(slot_values, n_near_duplicates):
        changed_slots = rng.sample(range(30), rng.randrange(1, 13))
        slot_values.append(
            [
                rng.choice("abcd") if slot in changed_slots else value
                for slot, value in enumerate(original)
            ]
        )
    return [
        " ".join(f"w{pos}{values[pos // 10] * (pos % 10 == 5)}" for pos in range(300))
        for values in slot_values
    ]


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record the number of documents per tile for each pass over the tiles."""
    sizes, original_edges = [], minhash_tiles._edges

    def spy_edges(tiles, *args):
        sizes.append([size for _, size in tiles.groupBy("tile").count().collect()])
        return original_edges(tiles, *args)

    monkeypatch.setattr(minhash_tiles, "_edges", spy_edges)
    return sizes


def test_signatures_match_reference():
    sets = shingle_sets(pa.array([numbered_words(0, n) for n in (1, 5, 40, 2000)]), 1)
    for shingles, signature in zip(sets, signatures(sets, 64)):
        min_by_bin = {int(value) >> 58: value for value in shingles[::-1]}
        for bin_index, value in enumerate(signature):
            probes = [
                bin_index,
                *hash_tuples([np.array([bin_index]), np.arange(2000)]) % 64,
            ]
            assert value == next(
                min_by_bin[probe] for probe in probes if probe in min_by_bin
            )


def test_signatures_estimate_jaccard_similarity_for_small_and_large_sets():
    for size in (10, 1000):
        starts = range(0, 400 * size, 2 * size)
        texts = [
            numbered_words(start + shift, start + shift + size)
            for start in starts
            for shift in (0, size // 5)
        ]
        signature_matrix = signatures(shingle_sets(pa.array(texts), 1), 180)
        assert np.mean(signature_matrix[::2] == signature_matrix[1::2]) == approx(
            2 / 3, abs=0.015
        )


def test_pair_at_threshold_shares_sub_bucket_with_high_probability():
    left, right = shingle_sets(
        pa.array([numbered_words(0, 90), numbered_words(10, 100)]), 1
    )
    buckets = np.arange(3000, dtype=np.uint64)
    banding = Banding(80, 6, 1e-6)
    left_sub_buckets, right_sub_buckets = (
        banding.parts([shingles] * len(buckets), buckets) for shingles in (left, right)
    )
    assert (left_sub_buckets == right_sub_buckets).mean() == approx(0.8**6, abs=0.015)
    assert (left_sub_buckets != right_sub_buckets).all(
        axis=1
    ).mean() < BUCKET_SPLIT_LOSS + 0.01


@pytest.mark.parametrize("seed", range(4))
def test_tile_with_rare_and_common_shingles_matches_brute_force(monkeypatch, seed):
    monkeypatch.setattr(overlaps, "CELLS_AT_ONCE", 700)
    rng = random.Random(seed)
    base_sets = [
        {*range(30), *rng.sample(range(30, 900), rng.randrange(1, 40))}
        for _ in range(50)
    ]
    sets = [
        {shingle for shingle in rng.choice(base_sets) if rng.random() < 0.93}
        for _ in range(200)
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if 10 * len(a & b) >= 8 * len(a | b)
    ]
    initial_roots = np.array([0 if i % 20 == 0 else i for i in range(200)])
    roots = merge_similar_sets(
        np.concatenate([sorted(shingles) for shingles in sets]),
        np.array(list(map(len, sets))),
        initial_roots,
        80,
    )
    assert dict(enumerate(roots)) == reference_connected_components(
        range(200), edges + list(enumerate(initial_roots))
    )


@pytest.mark.parametrize("chunk_shingles", [2_000_000, 15_000])
def test_components_near_threshold_match_brute_force(spark, chunk_shingles):
    rng = random.Random(0)
    original = generate_text(rng, 300)
    passage = generate_text(rng, 200)
    long_text = generate_text(rng, 50_000)
    texts = [
        apply_random_edits(rng, original, rng.randrange(1, 14)) for _ in range(120)
    ]
    texts += [
        f"{passage} {generate_text(rng, rng.randrange(5, 90))}" for _ in range(80)
    ]
    texts += [numbered_words(shift, shift + 200) for shift in range(0, 150, 15)]
    texts += [numbered_words(1000, end) for end in (1022, 1019)] + [
        numbered_words(2000, end) for end in (2021, 2018)
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 50),
        long_text.upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ] + [generate_text(rng, 30)] * 120
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = with_conflicting_columns(
        create_dataframe(spark, rows), "component", "digest", "kept"
    )
    result = minhash_dedup.find_near_duplicates(
        docs, 3, 85, chunk_shingles=chunk_shingles
    )
    assert sorted(result.collect()) == brute_force_dedup(rows, 3, 85)


def test_finds_edges_missed_by_star_pass_without_all_pairs_comparison(
    spark, monkeypatch, tile_sizes
):
    passage = numbered_words(0, 100)
    near_duplicates = [
        f"{passage} {numbered_words(500, 520)} {suffix}" for suffix in ("left", "right")
    ]
    overlapping_texts = [
        f"{passage} {numbered_words(n, n + 40)}" for n in range(1000, 9000, 40)
    ]
    rows = list(enumerate([passage] * 3 + overlapping_texts + near_duplicates))
    original_sketches = minhash_dedup._sketches

    def sketch_into_single_bucket(*args):
        return original_sketches(*args).selectExpr(
            "* EXCEPT (buckets)", "array(1L) AS buckets"
        )

    monkeypatch.setattr(minhash_dedup, "_sketches", sketch_into_single_bucket)
    result = sorted(
        minhash_dedup.find_near_duplicates(
            create_dataframe(spark, rows), 3, 85, chunk_shingles=1000
        ).collect()
    )
    assert result == brute_force_dedup(rows, 3, 85) and not result[-1].kept
    star_tile_sizes, cross_chunk_tile_sizes = tile_sizes
    assert sum(star_tile_sizes) < 1.5 * len(rows) and cross_chunk_tile_sizes == [3]


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_deduplicates_templated_pages_with_bounded_row_replication(
    spark, tile_sizes, width, percent
):
    rows = list(enumerate(generate_catalogue_pages(random.Random(1), 350, 100)))
    result = sorted(
        minhash_dedup.find_near_duplicates(
            create_dataframe(spark, rows), width, percent
        ).collect()
    )
    assert (
        result == brute_force_dedup(rows, width, percent)
        and 50 < sum(not row.kept for row in result) < 100
    )
    assert sum(map(sum, tile_sizes)) < 25 * len(rows)


def test_splits_oversized_buckets_into_small_tiles_without_losing_edges(
    spark, monkeypatch, tile_sizes
):
    rows = list(enumerate(generate_catalogue_pages(random.Random(2), 300, 60)))
    written_tables = []
    original_stored = minhash_tiles.stored

    def spy_stored(df, purpose):
        written_tables.append((purpose, original_stored(df, purpose)))
        return written_tables[-1][1]

    monkeypatch.setattr(minhash_tiles, "stored", spy_stored)
    result = minhash_dedup.find_near_duplicates(
        create_dataframe(spark, rows), 3, 85, chunk_shingles=1500
    )
    assert sorted(result.collect()) == brute_force_dedup(rows, 3, 85)
    assert max(map(max, tile_sizes)) < 40
    assert (
        sum(
            not table.isEmpty()
            for purpose, table in written_tables
            if purpose == "minhash-divided"
        )
        >= 2
    )


@pytest.mark.parametrize("most_words", [1, screening.MOST_WORDS])
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, most_words
):
    monkeypatch.setattr(screening, "MOST_WORDS", most_words)
    df = spark.range(20_000).selectExpr("nullif(id, 7) AS key")
    matched_keys = {
        key
        for (key,) in df.filter(
            screening.bloom_might_contain(df.filter("key % 10 = 0"), "key")
        ).collect()
    }
    assert matched_keys >= set(range(0, 20_000, 10))
    assert len(matched_keys) == 20_000 if most_words == 1 else len(matched_keys) < 2200


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = numbered_words(0, 100)
    rows = [(5, text), (8, ""), (None, text), (9, "x"), (9, "y")] + [
        (2, text + " more"),
        (7, None),
    ] * 2
    docs = with_conflicting_columns(
        create_dataframe(spark, rows), "row", "version", "kept"
    )
    result = minhash_dedup.drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert sorted((row.doc_id for row in result.collect()), key=str) == [
        2,
        7,
        8,
        9,
        None,
    ]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = brute_force_dedup(read_rows(sample_dir, "documents"), 3, 85)
    assert (
        sorted(queries.minhash_near_duplicates(spark, sample_dir).collect()) == expected
    )
