"""Lloyd's k-means in integer arithmetic, sharded by dimension.

The matrix of vectors is tiled into row blocks and column shards. Each task holds tiles from one shard and uses only
that shard's slice of the centroids. Tiles are shuffled once and keep their partitioning across iterations.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcast.llm.batches import to_list_array
from viewcast.llm.kernels import whole_numbers
from viewcast.session import get_partition_count
from viewcast.sources.workspace import materialize

MAX_LONG = 2**63 - 1
TILE_BYTES_PER_TASK = 64 << 20


@dataclass(frozen=True)
class Clustering:
    """The final ``centroids``, ordered by cluster id, and the cluster assignments in ``members``."""

    centroids: list[list[int]]
    members: DataFrame


def cluster_vectors(
    vectors: DataFrame,
    n_clusters: int,
    dimension: int,
    iterations: int = 3,
    scale: float = 64,
    seed: int = 1,
    shard_columns: int = 16,
    block_rows: int = 4096,
) -> Clustering:
    """Cluster rows of ``vec_id`` and ``embedding``, quantising each component x to the integer floor(scale * x).

    Centroids are initialised to the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Each iteration computes
    partial squared distances per tile, sums them by block and assigns each vector to the nearest centroid, breaking
    ties by lowest cluster id. Each shard then updates its centroid slice to the floor of the cluster mean; empty
    clusters keep their centroid. The arithmetic is exact, so results do not depend on blocks, shards or partitions.
    Only the centroids (``n_clusters`` by ``dimension`` values) are collected and broadcast.

    A final assignment step produces ``members``: ``vec_id``, ``cluster``, the squared ``distance``, and its sum per
    cluster (``cluster_inertia``) and overall (``inertia``). Values that overflow a long are null.

    Vectors are dropped if they are null, are not of length ``dimension`` or contain a null or non-finite value.
    Duplicate rows are all counted and returned. During initialisation, null ids sort last and duplicate ids are
    ordered by vector. With fewer than ``n_clusters`` vectors there is one centroid per vector; empty input gives no
    centroids and no members. Other columns are ignored.
    """
    if min(n_clusters, dimension, shard_columns, block_rows) < 1:
        raise ValueError(
            "n_clusters, dimension, shard_columns and block_rows must be at least 1"
        )
    is_finite = F.forall(
        "embedding",
        lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < float("inf")),
    )
    points = vectors.select("vec_id", "embedding").filter(
        (F.size("embedding") == dimension) & is_finite
    )
    sample_key = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    initial_rows = (
        points.orderBy(sample_key.asc_nulls_last(), "embedding")
        .limit(n_clusters)
        .collect()
    )
    centroids = _quantise(
        np.reshape([row.embedding for row in initial_rows], (-1, dimension)), scale
    )
    splits = list(range(shard_columns, dimension, shard_columns))

    blocks = materialize(_build_blocks(points, scale, block_rows), "centroid-blocks")
    broadcast = vectors.sparkSession.sparkContext.broadcast
    slices = [
        broadcast(part)
        for part in np.hsplit(whole_numbers.to_python_ints(centroids), splits)
    ]
    tiles = _build_tiles(blocks, dimension, splits).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        for _ in range(iterations if initial_rows else 0):
            slices = [broadcast(part) for part in _update_centroids(tiles, slices)]
        members = materialize(
            _build_assignments(blocks, _find_nearest_centroids(tiles, slices)),
            "centroid-members",
        )
    finally:
        tiles.unpersist()
    return Clustering(
        np.hstack([part.value for part in slices]).tolist(),
        _with_inertia(members, len(initial_rows)),
    )


def _quantise(matrix: np.ndarray, scale: float) -> np.ndarray:
    return np.floor(scale * matrix.astype(float))


def _build_blocks(points: DataFrame, scale: float, block_rows: int) -> DataFrame:
    """Pack the vectors into one row per ``block``, with its ``ids`` and quantised ``cells``.

    Once the result is materialised, lost tiles can be recomputed deterministically.
    """

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in pa.table(batch).to_batches(block_rows):
                cells = whole_numbers.downcast_signed(
                    _quantise(rows["embedding"].flatten().to_numpy(), scale)
                )
                ids = to_list_array(rows["vec_id"], [len(rows)])
                yield pa.record_batch(
                    {
                        "ids": ids,
                        "cell_type": [cells.dtype.str],
                        "cells": [cells.tobytes()],
                    }
                )

    id_type = points.schema["vec_id"].dataType.simpleString()
    blocks = points.mapInArrow(
        pack_blocks, f"ids array<{id_type}>, cell_type string, cells binary"
    )
    # Add the partition id to avoid skew: otherwise every partition's first block id would have the same remainder.
    return blocks.withColumn(
        "block", F.monotonically_increasing_id() + F.spark_partition_id()
    )


def _build_tiles(blocks: DataFrame, dimension: int, splits: list[int]) -> RDD:
    """Split blocks into tiles keyed by ``block * n_shards + shard``.

    The partition count is a multiple of the shard count, so each partition holds tiles from a single shard.
    """
    n_shards = len(splits) + 1

    def split_block(row: tuple) -> Iterator[tuple[int, np.ndarray]]:
        block, cell_type, cells = row
        return enumerate(
            np.hsplit(np.frombuffer(cells, cell_type).reshape(-1, dimension), splits),
            block * n_shards,
        )

    n_bytes = blocks.agg(F.sum(F.length("cells"))).first()[0] or 0
    n_tasks = max(
        get_partition_count(blocks.sparkSession), n_bytes // TILE_BYTES_PER_TASK
    )
    return (
        blocks.select("block", "cell_type", "cells")
        .rdd.flatMap(split_block)
        .partitionBy(n_tasks + -n_tasks % n_shards)
    )


def _find_nearest_centroids(tiles: RDD, slices: list[Broadcast]) -> RDD:
    """Return the index of each vector's nearest centroid and the squared distance to it, keyed by block."""

    def partial_distances(entry: tuple[int, np.ndarray]) -> tuple[int, np.ndarray]:
        block, shard = divmod(entry[0], len(slices))
        return block, whole_numbers.squared_distances(entry[1], slices[shard].value)

    def get_nearest(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return whole_numbers.downcast_signed(distances.argmin(axis=1)), distances.min(
            axis=1
        )

    return (
        tiles.map(partial_distances)
        .reduceByKey(whole_numbers.add, tiles.getNumPartitions())
        .mapValues(get_nearest)
    )


def _update_centroids(tiles: RDD, slices: list[Broadcast]) -> list[np.ndarray]:
    """Run one k-means iteration and return the updated centroid slices.

    Assignments are co-partitioned with the tiles, so only assignments and partial sums are shuffled, never the tiles.
    """
    n_shards = len(slices)
    n_clusters = len(slices[0].value)
    n_tasks = tiles.getNumPartitions()

    def key_by_tile(entry: tuple) -> list[tuple[int, np.ndarray]]:
        block, (clusters, _) = entry
        return [(block * n_shards + shard, clusters) for shard in range(n_shards)]

    def sum_by_cluster(entry: tuple) -> tuple[int, np.ndarray]:
        key, (tile, clusters) = entry
        return key % n_shards, whole_numbers.sums_by_label(tile, clusters, n_clusters)

    def update_slice(entry: tuple[int, np.ndarray]) -> tuple[int, np.ndarray]:
        shard, (sums, counts) = entry[0], np.hsplit(entry[1], [-1])
        return shard, np.where(
            counts > 0, sums // np.maximum(counts, 1), slices[shard].value
        )

    assignments = (
        _find_nearest_centroids(tiles, slices).flatMap(key_by_tile).partitionBy(n_tasks)
    )
    updated = (
        tiles.join(assignments, n_tasks)
        .map(sum_by_cluster)
        .reduceByKey(np.add, n_shards)
        .map(update_slice)
        .collectAsMap()
    )
    return [updated[shard] for shard in range(n_shards)]


def _build_assignments(blocks: DataFrame, nearest: RDD) -> DataFrame:
    def to_row(entry: tuple) -> tuple:
        block, (clusters, distances) = entry
        return (
            block,
            clusters.tolist(),
            [_long_or_none(distance) for distance in distances.tolist()],
        )

    assignments = blocks.sparkSession.createDataFrame(
        nearest.map(to_row),
        "block long, cluster array<int>, distance array<long>",
        verifySchema=False,
    )
    with_ids = blocks.selectExpr("block", "ids AS vec_id").join(assignments, "block")
    return with_ids.selectExpr("inline(arrays_zip(vec_id, cluster, distance))")


def _with_inertia(members: DataFrame, n_clusters: int) -> DataFrame:
    distance = F.expr(f"nvl(CAST(distance AS decimal(20)), {MAX_LONG + 1})")
    inertia_by_cluster = dict(members.groupBy("cluster").agg(F.sum(distance)).collect())
    sums = [int(inertia_by_cluster.get(cluster, 0)) for cluster in range(n_clusters)]
    cluster_inertia = F.lit([_long_or_none(total) for total in sums]).cast(
        "array<long>"
    )[F.col("cluster")]
    return members.withColumns(
        {
            "cluster_inertia": cluster_inertia,
            "inertia": F.lit(_long_or_none(sum(sums))).cast("long"),
        }
    )


def _long_or_none(value: int) -> int | None:
    return value if value <= MAX_LONG else None
