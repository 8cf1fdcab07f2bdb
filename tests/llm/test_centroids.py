import math
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from tests.llm.corpus import create_dataframe, read_rows, with_conflicting_columns
from viewcast.llm import centroids, queries
from viewcast.llm.centroids import cluster_vectors
from viewcast.sources.workspace import materialize


def reference_kmeans(rows, n_clusters, dimension, iterations=3):
    """Run Lloyd's algorithm with exact Python integers and return the centroids and cluster assignment rows."""
    points = [
        (vec_id, [math.floor(64 * float(np.float32(x))) for x in vector])
        for vec_id, vector, *_ in rows
        if vector
        and len(vector) == dimension
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    shuffled = sorted(
        points,
        key=lambda row: (
            row[0] is None,
            sha256(f"1:{row[0]}".encode()).hexdigest(),
            row[1],
        ),
    )
    centres = [point for _, point in shuffled[:n_clusters]]

    def find_nearest_centroid(point):
        return min(
            (sum((a - b) ** 2 for a, b in zip(point, centre)), index)
            for index, centre in enumerate(centres)
        )

    def to_long_or_null(value):
        return value if value < 2**63 else None

    for _ in range(iterations):
        labels = [find_nearest_centroid(point)[1] for _, point in points]
        for index in set(labels):
            members = [
                point for (_, point), cluster in zip(points, labels) if cluster == index
            ]
            centres[index] = [sum(column) // len(members) for column in zip(*members)]
    assignments = [(vec_id, *find_nearest_centroid(point)) for vec_id, point in points]
    inertia = Counter()
    for _, distance, cluster in assignments:
        inertia[cluster] += distance
    return centres, Counter(
        (
            vec_id,
            cluster,
            *map(to_long_or_null, (distance, inertia[cluster], inertia.total())),
        )
        for vec_id, distance, cluster in assignments
    )


def collect_clustering(clustering):
    return clustering.centroids, Counter(map(tuple, clustering.members.collect()))


def test_clusters_match_reference_kmeans_on_sample(spark, larger_dir):
    centres, members = reference_kmeans(read_rows(larger_dir, "embeddings"), 16, 64)
    digests = [
        sha256(",".join(map(str, centre)).encode()).hexdigest() for centre in centres
    ]
    result = queries.embedding_clusters(spark, larger_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert sorted(result.collect()) == sorted(
        (*member, digests[member[1]]) for member in members
    )


@pytest.mark.parametrize(("shard_columns", "block_rows"), [(1, 7), (3, 50), (9, 4096)])
def test_handles_ties_duplicates_and_invalid_vectors_for_any_tiling(
    spark, shard_columns, block_rows
):
    grid = np.random.default_rng(0).integers(-2, 3, (150, 5)) / 64
    invalid = [
        None,
        [],
        [1.0] * 4,
        [1.0] * 6,
        *([1.0] * 4 + [x] for x in (None, math.nan, math.inf, -math.inf)),
    ]
    rows = list(
        enumerate(grid.tolist() + [[-0.001, 0.0, -0.0, 2.0, 700.5]] * 100 + invalid)
    )
    rows += rows[:20] + [(None, [0.5] * 5)]
    vectors = with_conflicting_columns(
        create_dataframe(spark, rows, "embeddings"),
        "cluster",
        "distance",
        "block",
        "ids",
    )
    result = cluster_vectors(
        vectors, 8, 5, iterations=2, shard_columns=shard_columns, block_rows=block_rows
    )
    centres, members = reference_kmeans(rows, 8, 5, iterations=2)
    assert collect_clustering(result) == (centres, members)
    assert (
        len({cluster for _, cluster, *_ in members}) < 8
    ), "copies among the starts leave a centroid empty"


def test_values_beyond_int64_range_stay_exact(spark):
    rows = list(
        enumerate(
            [
                [3e38, 1.0],
                [-3e38, 2.0],
                [2e38, 0.5],
                [1e7, 3.0],
                [1.1e7, -3.0],
                [0.0, 0.1],
                [0.3, 0.2],
            ]
        )
    )
    result = cluster_vectors(
        create_dataframe(spark, rows, "embeddings"), 3, 2, iterations=1, shard_columns=1
    )
    assert collect_clustering(result) == reference_kmeans(rows, 3, 2, iterations=1)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(None, [1.0]), (4, [2.0])]])
def test_fewer_vectors_than_clusters(spark, rows):
    assert collect_clustering(
        cluster_vectors(create_dataframe(spark, rows, "embeddings"), 4, 1, 1)
    ) == reference_kmeans(rows, 4, 1, 1)


def test_partitions_are_balanced_and_hold_one_shard_each(spark):
    points = spark.range(0, 6400, 1, 16).selectExpr(
        "id AS vec_id", "array_repeat(float(id), 8) AS embedding"
    )
    blocks = materialize(centroids._build_blocks(points, 1, 400), "blocks")
    keys_by_partition = (
        centroids._build_tiles(blocks, 8, [2, 4, 6]).keys().glom().collect()
    )
    assert all(len({key % 4 for key in keys}) == 1 for keys in keys_by_partition)
    assert max(map(len, keys_by_partition)) < 2 * 64 / len(keys_by_partition)
