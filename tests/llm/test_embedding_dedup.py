from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    create_dataframe,
    reference_connected_components,
    with_conflicting_columns,
    write_tables,
)
from viewcast.llm import queries
from viewcast.llm.embedding_dedup import near_duplicate_vectors
from viewcast.llm.kernels import codes
from viewcast.llm.kernels.lattice import (
    ROOTS,
    LatticeHash,
    has_collision,
    nearest_points,
)


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(rng, unit_vectors, cosines):
    """Return random unit vectors with exactly the given cosine similarities to ``unit_vectors``."""
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * orthogonal


def brute_force_dedup(vectors, labels):
    unit_vectors = normalize_vectors(vectors.astype(float))
    edges = [
        (a, b)
        for a, b in np.argwhere(unit_vectors @ unit_vectors.T >= 0.93)
        if a != b and labels[a] == labels[b]
    ]
    degrees = Counter(a for a, _ in edges)
    component_ids = reference_connected_components(range(len(vectors)), edges)
    return [
        (n, degrees[n], component_ids[n], component_ids[n] == n)
        for n in sorted(component_ids)
    ]


def test_decoding_finds_the_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 5, (3000, 8))
    nearest = nearest_points(points)
    assert len(ROOTS) == 240 and (np.square(ROOTS).sum(axis=1) == 2).all()
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        nearest % 1 == nearest[:, :1] % 1
    ).all()
    assert ((points - nearest) @ ROOTS.T <= 1 + 1e-9).all()


@pytest.mark.parametrize("n_vectors", [100, 10**6, 10**9])
def test_lsh_has_high_recall_at_threshold_and_few_random_collisions(n_vectors):
    rng = np.random.default_rng(1)
    hasher = LatticeHash.tuned(0.93, n_vectors, 1024, probes=2, miss_rate=1e-3)
    unit_vectors = normalize_vectors(rng.normal(size=(1500, 64)))
    neighbours = rotate_vectors(rng, unit_vectors, 0.93)
    cells = [
        (hasher.cells(unit_vectors, table), hasher.cells(neighbours, table))
        for table in range(hasher.tables)
    ]
    assert (
        np.any([has_collision(left, right) for left, right in cells], axis=0).mean()
        > 0.99
    )
    assert np.mean([left[1:, 0] == left[:-1, 0] for left, _ in cells]) < min(
        0.05, 2 * 1024 / n_vectors + 1e-4
    )


@pytest.mark.parametrize("tile_size", [1024, 40])
def test_links_and_components_match_brute_force(spark, tile_size):
    rng = np.random.default_rng(2)
    seeds = normalize_vectors(rng.normal(size=(40, 32)))
    neighbours = rotate_vectors(
        rng, np.tile(seeds, (2, 1)), rng.uniform(0.9, 0.99, (80, 1))
    )
    dense_cluster = rotate_vectors(
        rng, np.tile(seeds[0], (100, 1)), rng.uniform(0.95, 1, (100, 1))
    )
    vectors = rng.permutation(
        np.vstack(
            [seeds, neighbours, dense_cluster, [seeds[1]] * 30, dense_cluster[:5]]
        )
    ).astype(np.float32)
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    df = create_dataframe(
        spark,
        list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())),
        "embeddings",
    )
    result = near_duplicate_vectors(df, miss_rate=1e-5, tile_size=tile_size)
    assert sorted(result.collect()) == brute_force_dedup(vectors, labels)


def test_query_finds_near_threshold_links_in_anisotropic_embeddings(spark, tmp_path):
    rng = np.random.default_rng(3)
    seeds = normalize_vectors(rng.normal(1, 1, (1500, 64)))
    vectors = np.vstack(
        [seeds, rotate_vectors(rng, seeds, rng.uniform(0.915, 0.96, (1500, 1)))]
    ).astype(np.float32)
    labels = np.tile(rng.integers(2, size=1500), 2)
    input_dir = write_tables(
        tmp_path, embeddings=list(zip(range(3000), vectors.tolist(), labels.tolist()))
    )
    result = sorted(queries.embedding_near_duplicates(spark, input_dir).collect())
    expected = brute_force_dedup(vectors, labels)
    assert all(
        actual_row.n_links <= expected_row[1]
        for actual_row, expected_row in zip(result, expected, strict=True)
    )
    assert (
        sum(
            actual_row != expected_row
            for actual_row, expected_row in zip(result, expected)
        )
        <= 4
        < 2000
        < sum(row[1] for row in expected)
    )


@pytest.mark.parametrize(
    ("threshold", "n_links"), [(0.5, 1), (np.nextafter(0.5, 1), 0)]
)
def test_cosine_threshold_is_inclusive(spark, threshold, n_links):
    df = create_dataframe(
        spark, [(1, [1.0, 0.0, 0.0, 0.0], 0), (2, [1.0] * 4, 0)], "embeddings"
    )
    assert [
        row.n_links for row in near_duplicate_vectors(df, float(threshold)).collect()
    ] == [n_links] * 2


@pytest.mark.parametrize("dimension", [2, 64, 1500])
def test_int8_prefilter_never_misclassifies_pairs(dimension):
    rng = np.random.default_rng(4)
    seeds = normalize_vectors(rng.standard_t(3, (200, dimension)))
    unit_vectors = np.vstack(
        [seeds, rotate_vectors(rng, seeds, rng.uniform(0.9, 1, (200, 1)))]
    )
    all_rows_mask = np.ones(400, bool)
    a, b, is_certain = codes.find_candidate_pairs(
        codes.quantise_to_int8(unit_vectors),
        np.zeros(400),
        all_rows_mask,
        all_rows_mask,
        0.93,
    )
    true_pairs = {
        (i, j) for i, j in np.argwhere(unit_vectors @ unit_vectors.T >= 0.93) if i != j
    }
    assert set() < set(zip(a[is_certain], b[is_certain])) < true_pairs < set(zip(a, b))


def test_tuning_uses_finer_cells_to_bound_bucket_size_for_anisotropic_embeddings():
    unit_vectors = normalize_vectors(np.random.default_rng(5).normal(1, 1, (2000, 64)))
    hasher = LatticeHash.tuned(
        0.93,
        10**6,
        1024,
        2,
        1e-3,
        cosines=(unit_vectors[1:] * unit_vectors[:-1]).sum(axis=1),
    )
    primary_cells = [
        hasher.cells(unit_vectors, table)[:, 0] for table in range(hasher.tables)
    ]
    assert hasher.blocks > LatticeHash.tuned(0.93, 10**6, 1024, 2, 1e-3).blocks
    assert (
        10**6 * np.mean([cells[:1000, None] == cells[1000:] for cells in primary_cells])
        < 1024
    )


def test_invalid_vectors_have_no_links(spark):
    valid = [1.0, 2.0, 3.0]
    invalid = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 3.0],
        [1.0, float("nan"), 3.0],
        [float("-inf"), 2.0, 3.0],
    ]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid * 2)] + [
        (12, valid, None),
        (13, valid, None),
    ]
    rows += [
        (14, [*valid, 0.0], 0),
        (20, valid, 0),
        (20, valid, 0),
        (21, [1e30, 2e30, 3.1e30], 0),
        (None, valid, 0),
    ]
    result = near_duplicate_vectors(
        with_conflicting_columns(
            create_dataframe(spark, rows, "embeddings"), "point", "n_links"
        )
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(15), None]]
    assert Counter(result.collect()) == Counter(
        [*singletons, (20, 2, 20, True), (20, 2, 20, True), (21, 2, 20, False)]
    )
