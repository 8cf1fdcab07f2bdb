"""Partition MinHash buckets into bounded-size tiles for exact set comparison.

``members`` has one row (``bucket``, ``centre``, ``doc_id``, ``weight``) per document per bucket, and ``sets`` maps
each ``doc_id`` to its ``shingles``. A star is the union of all buckets that share a centre. A chunk has a total weight
of about ``chunk_weight``, and a tile consists of one or two chunks. Each tile emits at most one edge per document
rather than every matching pair.
"""

from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcast.llm.batches import (
    matrix_to_list_array,
    rebatch_by_key,
    with_kernel_columns,
)
from viewcast.llm.components import connected_components, with_component
from viewcast.llm.kernels.minhash import Banding
from viewcast.llm.kernels.overlaps import is_similar, merge_similar_sets
from viewcast.llm.scratch import stored
from viewcast.operators.grouping import aggregate_by

ENTRY_COLUMNS = ["doc_id", "component", "weight", "is_larger"]
TILES_PER_BATCH = 256


def find_similarity_components(
    known_edges: DataFrame,
    members: DataFrame,
    sets: DataFrame,
    banding: Banding,
    chunk_weight: int,
) -> DataFrame:
    """Compute connected components over ``known_edges`` and the edges between similar sets that share a bucket.

    The first pass builds a tile from each chunk of a star plus its centre. This takes linear time and resolves all
    single-chunk stars and those whose members are similar to the centre. Only the remaining unresolved members are
    compared across chunks.
    """
    stars = stored(
        members.select("centre", "doc_id", "weight").distinct(), "minhash-stars"
    )
    chunk_counts = aggregate_by(
        stars, ["centre"], f"ceil(sum(weight) / {chunk_weight}) AS n_chunks"
    )
    large_stars = stored(chunk_counts.filter("n_chunks > 1"), "minhash-large-stars")
    chunks_expr = "IF(doc_id = centre, sequence(0, n_chunks - 1), array(pmod(xxhash64(doc_id, centre), n_chunks)))"
    tiles = stars.join(large_stars, "centre", "left").withColumn(
        "chunk", F.explode_outer(F.expr(chunks_expr))
    )
    tiles = tiles.selectExpr(
        "*",
        "xxhash64(centre, chunk) AS tile",
        "doc_id AS component",
        "doc_id = centre AS leads",
    )
    components = connected_components(
        known_edges.union(_edges(tiles, sets, banding.percent))
    )
    if large_stars.isEmpty():
        return components

    entries = _find_unresolved_members(
        with_component(
            members.join(large_stars, "centre", "semi"), components, "doc_id"
        ),
        sets,
        banding,
    )
    if entries.isEmpty():
        return components
    tiles = _chunk_pairs(
        _split_groups(entries, sets, banding, chunk_weight), chunk_weight
    )
    return connected_components(components.union(_edges(tiles, sets, banding.percent)))


def _edges(tiles: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return an edge from each ``component`` merged within a ``tile`` to the first component it is connected to."""

    def find_tile_edges(tile: pa.RecordBatch) -> pa.RecordBatch:
        components = tile["component"]
        shingles = tile["shingles"]
        _, first_indices, inverse = np.unique(
            components.to_numpy(zero_copy_only=False),
            return_index=True,
            return_inverse=True,
        )
        sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        roots = merge_similar_sets(
            shingles.flatten().to_numpy().view(np.uint64),
            sizes,
            first_indices[inverse],
            percent,
        )
        merged_indices = first_indices[roots[first_indices] != first_indices]
        return pa.record_batch(
            {
                "a": components.take(merged_indices),
                "b": components.take(roots[merged_indices]),
            }
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(
            pa.concat_batches,
            batched(
                map(find_tile_edges, rebatch_by_key(batches, "tile")), TILES_PER_BATCH
            ),
        )

    id_type = tiles.schema["component"].dataType.simpleString()
    tile_sets = (
        tiles.join(sets, "doc_id")
        .repartition("tile")
        .sortWithinPartitions("tile", F.desc("leads"))
    )
    return tile_sets.select("tile", "component", "shingles").mapInArrow(
        process_partition, f"a {id_type}, b {id_type}"
    )


def _find_unresolved_members(
    members: DataFrame, sets: DataFrame, banding: Banding
) -> DataFrame:
    """Return the members of multi-component buckets that could still match a document in another component.

    Such a match depends on shingles shared across components, so a text with enough unique content is pruned even if
    it shares a long passage. ``is_larger`` flags documents with too few shared shingles to be the smaller set in a
    matching pair.
    """

    def filter_multi_component(df: DataFrame, key: str) -> DataFrame:
        shared_keys = aggregate_by(
            df, [key], "min(component) != max(component) AS is_contested"
        ).filter("is_contested")
        return df.join(stored(shared_keys, "minhash-contested"), key, "semi")

    members = stored(filter_multi_component(members, "bucket"), "minhash-placed")
    shingles = sets.join(members.select("doc_id", "component").distinct(), "doc_id")
    shingles = shingles.selectExpr(
        "*", "xxhash64(shingles) AS version", "bigint(size(shingles)) AS size"
    )
    shingles = shingles.withColumn("shingle", F.explode("shingles")).drop("shingles")
    shared_counts = (
        filter_multi_component(shingles, "shingle")
        .groupBy("doc_id", "version", "size")
        .count()
    )
    n_shared, size = F.col("count"), F.col("size")
    is_larger = F.bool_and(~is_similar(n_shared, size, size, banding.percent)).alias(
        "is_larger"
    )
    unresolved_docs = (
        shared_counts.filter(is_similar(n_shared, n_shared, size, banding.percent))
        .groupBy("doc_id")
        .agg(is_larger)
    )
    return stored(members.join(unresolved_docs, "doc_id"), "minhash-unsettled")


def _split_groups(
    members: DataFrame, sets: DataFrame, banding: Banding, chunk_weight: int
) -> DataFrame:
    """Split oversized groups for cross-chunk comparison, returning ``ENTRY_COLUMNS`` per document and ``group``.

    Each group starts as a star. Stars are split into their buckets, and buckets are split recursively using additional
    bands, whenever that reduces the estimated tile weight by more than 25%. Texts that only share a template separate
    quickly, while a large cluster of near duplicates remains a single group.
    """

    def compute_sub_buckets(batch: pa.Array) -> dict:
        shingles = [row.values.to_numpy() for row in batch.field("shingles")]
        return {
            "parts": matrix_to_list_array(
                banding.parts(shingles, batch.field("parent").to_numpy())
            )
        }

    buckets = members.selectExpr(
        "xxhash64(centre) AS parent", "bucket AS group", *ENTRY_COLUMNS
    )
    entries = stored(
        buckets.withColumn("group", F.col("parent")).distinct(), "minhash-groups"
    )
    final_entries = entries.limit(0)
    for depth in count():
        oversized = (
            _estimate_group_costs(entries, chunk_weight)
            .filter("n_chunks > 2")
            .selectExpr("group AS parent", "cost")
        )
        oversized = stored(oversized, "minhash-crowded")
        if oversized.isEmpty():
            return stored(final_entries.unionByName(entries), "minhash-groups")
        subgroups = buckets.join(oversized, "parent", "semi")
        if depth:
            subgroups = (
                entries.selectExpr("group AS parent", *ENTRY_COLUMNS)
                .join(oversized, "parent", "semi")
                .join(sets, "doc_id")
            )
            subgroups = with_kernel_columns(
                subgroups,
                compute_sub_buckets,
                "parts array<long>",
                F.struct("shingles", "parent"),
            )
            subgroups = stored(
                subgroups.selectExpr(
                    "parent", "explode_outer(parts) AS group", *ENTRY_COLUMNS
                ),
                "minhash-parts",
            )
        costs = aggregate_by(
            _estimate_group_costs(subgroups, chunk_weight),
            ["parent"],
            "sum(cost) AS divided",
        ).join(oversized, "parent")
        groups_to_split = stored(
            costs.filter("divided < 0.75 * cost").select("parent"), "minhash-divided"
        )
        final_entries = final_entries.unionByName(
            entries.join(groups_to_split.toDF("group"), "group", "anti")
        )
        entries = subgroups.join(groups_to_split, "parent", "semi")


def _estimate_group_costs(entries: DataFrame, chunk_weight: int) -> DataFrame:
    """Estimate the comparison cost of each group.

    ``main`` is the largest component by weight, ``n_chunks`` is the number of chunks needed for the other components,
    and ``cost`` is the cost of comparing each of those chunks with the whole group.
    """
    component_weights = aggregate_by(
        entries, ["parent", "group", "component"], "sum(weight) AS weight"
    )
    n_chunks_expr = f"ceil((sum(weight) - max(weight)) / {chunk_weight})"
    main_expr = "max_by(component, weight) AS main"
    cost_expr = f"double(sum(weight)) * {n_chunks_expr} AS cost"
    return aggregate_by(
        component_weights,
        ["parent", "group"],
        main_expr,
        f"{n_chunks_expr} AS n_chunks",
        cost_expr,
    )


def _chunk_pairs(entries: DataFrame, chunk_weight: int) -> DataFrame:
    """Build a tile for each pair of chunks in a group that could produce a new edge.

    All documents in a chunk have the same ``kind``, a bitmask of main component membership and ``is_larger``. Two
    kinds need comparing only if they have no bits in common. A tile also compares documents within each of its chunks.
    """
    main_components = stored(
        _estimate_group_costs(entries, chunk_weight)
        .filter("n_chunks > 0")
        .select("group", "main"),
        "minhash-mains",
    )
    classified = entries.join(main_components, "group").selectExpr(
        "group", *ENTRY_COLUMNS, "int(component = main) + 2 * int(is_larger) kind"
    )
    classified = stored(classified, "minhash-kinds")
    counts_expr = ", ".join(
        f"ceil(sum(IF(kind = {kind}, weight, 0)) / {chunk_weight})" for kind in range(4)
    )
    chunk_counts = stored(
        aggregate_by(classified, ["group"], f"array({counts_expr}) AS n_chunks"),
        "minhash-chunks",
    )
    pairs = classified.join(chunk_counts, "group").selectExpr(
        "*", "posexplode(n_chunks) AS (other_kind, n_others)"
    )
    pairs = pairs.filter("(kind & other_kind) = 0 AND n_others > 0").selectExpr(
        "*",
        "4 * pmod(xxhash64(doc_id), n_chunks[kind]) + kind AS own",
        "explode(sequence(other_kind, 4 * n_others - 1, 4)) AS other",
    )
    tile_expr = "xxhash64(group, least(own, other), greatest(own, other)) AS tile"
    return pairs.filter("own != other").selectExpr(
        tile_expr, "doc_id", "component", "false AS leads"
    )
