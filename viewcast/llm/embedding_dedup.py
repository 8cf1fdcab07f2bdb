"""Near-duplicate vector detection using multi-probe E8 lattice locality-sensitive hashing (LSH)."""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcast.llm.batches import (
    matrix_to_list_array,
    rebatch_by_key,
    with_kernel_columns,
)
from viewcast.llm.components import connected_components, with_component
from viewcast.llm.kernels import codes
from viewcast.llm.kernels.forests import merge_components
from viewcast.llm.kernels.lattice import LatticeHash, has_collision, probes_cell
from viewcast.llm.kernels.words import utf8_bytes
from viewcast.llm.scratch import stored
from viewcast.llm.screening import bloom_might_contain
from viewcast.operators.grouping import aggregate_by, repartition_by_keys

# array_contains returns null when there is no match and the array has a null element, so those vectors are excluded too.
IS_COMPARABLE = """(
    vec_id IS NOT NULL AND label IS NOT NULL AND NOT array_contains(embedding, float('nan'))
    AND greatest(array_max(embedding), -array_min(embedding)) NOT IN (0D, double('infinity'))
) IS TRUE"""
DIGEST = (
    "(xxhash64(is_comparable, label, embedding) AS a, xxhash64(embedding, label) AS b)"
)
PLACEMENT_COLUMNS = ["tile", "table", "seeks", "hosts", "point", "original", "copies"]
# Approximate number of points sampled from a tile-sized cell when planning how to split skewed cells.
SAMPLES_PER_TILE = 32
PLACEMENT_BATCH_SIZE = 4096


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    probes: int = 2,
    miss_rate: float = 1e-3,
    tile_size: int = 1024,
    tables_per_pass: int = 2,
    tuning_sample_size: int = 1000,
) -> DataFrame:
    """Cluster near-duplicate vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    The input needs ``vec_id``, ``embedding`` and ``label`` columns. Vectors with the same label and dimension are
    linked if they collide in a lattice cell and their double-precision cosine similarity is at least ``threshold``.
    A pair at the threshold is missed with probability ``miss_rate``, regardless of input size, and more similar pairs
    far less often. ``component_id`` is the smallest id in the connected component, and that vector is ``kept``.

    Vectors are deduplicated and quantised to int8 codes before the search. Each shuffle covers ``tables_per_pass``
    hash tables, so disk usage does not grow with the number of tables. The codes are enough to accept or reject most
    pairs; full embeddings are fetched only for the ambiguous ones. Cells are compared in tiles of about ``tile_size``
    by ``tile_size``, which spreads a skewed cell across many tasks. A tile emits one count and one edge per vector
    rather than every pair, and a pair is counted only in the first hash table where it collides.

    Every vector is hashed and compared; sampling is used only for planning. Up to ``tuning_sample_size`` vectors from
    the largest label determine the cell size, and a sample of all vectors determines the number of tiles per cell.

    A row is kept with no links if its id or label is null, or if its vector is null, empty, zero or contains a null or
    non-finite value. Duplicate rows are all returned and count as links to each other; rows with the same id share a
    component. Other columns are ignored, and an empty input produces an empty result.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"threshold must lie between 0 and 1, not {threshold}")
    rows = vectors.selectExpr(
        "vec_id", "label", "embedding", f"{IS_COMPARABLE} AS is_comparable"
    )
    rows = rows.withColumn("digest", F.expr(DIGEST))
    points = stored(
        _deduplicate_vectors(rows.filter("is_comparable")), "lattice-points"
    )
    hasher = _tune_hasher(
        points, tuning_sample_size, threshold, tile_size, probes, miss_rate
    )
    grids = stored(_plan_skewed_cell_grids(points, hasher, tile_size), "lattice-grids")

    def compute_links(placements: DataFrame) -> DataFrame:
        return stored(_compare_tiles(placements, hasher, threshold), "lattice-links")

    passes = (
        _assign_cells(points, hasher, tables)
        for tables in batched(range(hasher.tables), tables_per_pass)
    )
    links = reduce(
        DataFrame.union,
        (compute_links(_assign_tiles(placements, grids)) for placements in passes),
    )
    ambiguous = (
        links.filter("is_doubtful")
        .select(PLACEMENT_COLUMNS)
        .join(points.select("point", "digest", "code"), "point")
    )
    ambiguous = stored(ambiguous, "lattice-doubtful")
    if not ambiguous.isEmpty():
        candidate_rows = rows.filter(
            bloom_might_contain(ambiguous.selectExpr("original AS vec_id"), "vec_id")
        )
        embeddings = candidate_rows.select("digest", "embedding").dropDuplicates(
            ["digest"]
        )
        links = links.union(
            compute_links(ambiguous.join(embeddings, "digest").drop("digest"))
        )

    degrees = points.join(
        aggregate_by(links.filter("links > 0"), ["point"], "sum(links) AS links"),
        "point",
        "left",
    )
    degrees = degrees.selectExpr(
        "digest", "original", "copies - 1 + zeroifnull(links) AS n_links"
    ).filter("n_links > 0")
    link_counts = rows.join(degrees, "digest", "left").selectExpr(
        "vec_id", "original", "zeroifnull(n_links) AS n_links"
    )
    link_counts = stored(link_counts, "lattice-degrees")
    components = connected_components(
        link_counts.select("vec_id", "original").union(links.select("original", "root"))
    )
    return with_component(link_counts, components, "vec_id").selectExpr(
        "vec_id", "n_links", "component AS component_id", "vec_id <=> component AS kept"
    )


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    """Return one ``point`` per distinct label and vector. Points in the same ``space`` share a label and dimension."""

    def quantise(embeddings: pa.Array) -> dict:
        dimensions = embeddings.value_lengths().to_numpy()
        encoded = np.empty(len(embeddings), object)
        for dimension in np.unique(dimensions):
            mask = dimensions == dimension
            encoded[mask] = [
                code.tobytes()
                for code in codes.quantise_to_int8(
                    _embeddings_to_matrix(embeddings.filter(mask))
                )
            ]
        return {"code": encoded}

    quantised = with_kernel_columns(rows, quantise, "code binary", "embedding")
    quantised = quantised.withColumn("space", F.xxhash64("label", F.size("embedding")))
    points = aggregate_by(
        quantised,
        ["digest", "space", "code"],
        "min(vec_id) AS original",
        "count(*) AS copies",
    )
    return points.withColumn("point", F.monotonically_increasing_id())


def _tune_hasher(
    points: DataFrame,
    sample_size: int,
    threshold: float,
    tile_size: int,
    probes: int,
    miss_rate: float,
) -> LatticeHash:
    largest_space = (
        points.groupBy("space")
        .count()
        .agg(F.max(F.struct("count", "space")))
        .first()[0]
    )
    n_points, space = largest_space or (0, 0)
    sample = (
        points.filter(F.col("space") == space)
        .orderBy("digest.a")
        .select("code")
        .limit(sample_size)
        .toArrow()
    )
    unit_vectors = (
        codes.normalise_rows(_codes_to_matrix(sample["code"].combine_chunks()))
        if n_points
        else np.empty((0, 0))
    )
    similarities = unit_vectors @ unit_vectors.T
    non_match_similarities = np.append(similarities[similarities < threshold], 0)
    return LatticeHash.tuned(
        threshold, n_points, tile_size, probes, miss_rate, non_match_similarities
    )


def _assign_cells(
    points: DataFrame, hasher: LatticeHash, tables: Sequence[int]
) -> DataFrame:
    """Explode each point into one row per home (``is_home``) or probed ``cell``. ``tables`` must be consecutive."""
    cells_per_table = 1 + hasher.probes

    def hash_to_cells(encoded: pa.Array) -> dict:
        dimensions = pc.binary_length(encoded).to_numpy()
        cells = np.empty((len(encoded), len(tables) * cells_per_table), np.int64)
        for dimension in np.unique(dimensions):
            unit_vectors = codes.normalise_rows(
                _codes_to_matrix(encoded.filter(dimensions == dimension))
            )
            cells[dimensions == dimension] = np.hstack(
                [hasher.cells(unit_vectors, table) for table in tables]
            )
        return {"cells": matrix_to_list_array(cells)}

    hashed = with_kernel_columns(points, hash_to_cells, "cells array<long>", "code")
    return hashed.selectExpr("*", "posexplode_outer(cells) AS (slot, key)").selectExpr(
        *("point", "original", "copies", "code"),
        "xxhash64(space, key) AS cell",
        f"{tables[0]} + slot div {cells_per_table} AS table",
        f"slot % {cells_per_table} = 0 AS is_home",
    )


def _plan_skewed_cell_grids(
    points: DataFrame, hasher: LatticeHash, tile_size: int
) -> DataFrame:
    """Size the tile grid (``n_rows`` by ``n_columns``) of each skewed cell. This affects parallelism, not results."""
    sample_modulus = max(tile_size // SAMPLES_PER_TILE, 1)
    sampled = _assign_cells(
        points.filter(F.col("digest.b") % sample_modulus == 0),
        hasher,
        range(hasher.tables),
    )
    n_rows, n_columns = (
        f"ceil({n} * {sample_modulus} / {tile_size})"
        for n in ("count(*)", "count_if(is_home)")
    )
    return aggregate_by(
        sampled, ["cell"], f"{n_rows} AS n_rows", f"{n_columns} AS n_columns"
    ).filter("n_rows > 1")


def _assign_tiles(placements: DataFrame, grids: DataFrame) -> DataFrame:
    """Replicate each placement across its cell's tile grid.

    A point is a query (``seeks``) in every tile of one grid row. In its home cell it is also a target (``hosts``) in
    every tile of one grid column.
    """
    grid_sizes = {name: F.greatest(name, F.lit(1)) for name in ("n_rows", "n_columns")}
    replicated = (
        placements.join(grids, "cell", "left")
        .withColumns(grid_sizes)
        .selectExpr(
            "*", "explode(sequence(1 - n_columns, IF(is_home, n_rows - 1, 0))) AS step"
        )
    )
    row_expr = "pmod(hash(point) + greatest(step, 0), n_rows)"
    column_expr = "pmod(hash(point, 0) + least(step, 0), n_columns)"
    return replicated.selectExpr(
        "*",
        f"xxhash64(cell, {row_expr}, {column_expr}) AS tile",
        "step <= 0 AS seeks",
        "is_home AND step >= 0 AS hosts",
    ).select(*PLACEMENT_COLUMNS, "code")


def _compare_tiles(
    placements: DataFrame, hasher: LatticeHash, threshold: float
) -> DataFrame:
    """Find the links within each tile. Tiles are processed in batches because most cells are a single small tile."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_key(batches, "tile", PLACEMENT_BATCH_SIZE):
            dimensions = pc.binary_length(tiles["code"]).to_numpy()
            for dimension in np.unique(dimensions):
                yield _find_links_in_tiles(
                    tiles.filter(dimensions == dimension), hasher, threshold
                )

    schema = placements.selectExpr(
        *PLACEMENT_COLUMNS, "original AS root", "0L AS links", "true AS is_doubtful"
    ).schema
    return (
        repartition_by_keys(placements, "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(compare_partition, schema.toNullable())
    )


def _find_links_in_tiles(
    tiles: pa.RecordBatch, hasher: LatticeHash, threshold: float
) -> pa.RecordBatch:
    """Return the linked or ambiguous placements, with their ``links`` count and component ``root`` in these tiles.

    Without an ``embedding`` column, only links confirmed by the int8 codes are counted, and ``is_doubtful`` flags
    placements that may have more. With it, only the ambiguous pairs are checked and counted.
    """
    encoded = _codes_to_matrix(tiles["code"])
    tile_columns = (
        tiles[name].to_numpy(zero_copy_only=False)
        for name in ("tile", "seeks", "hosts")
    )
    a, b, is_link = codes.find_candidate_pairs(encoded, *tile_columns, threshold)
    first_collisions = _find_first_collisions(tiles, encoded, a, b, hasher)
    a = a[first_collisions]
    b = b[first_collisions]
    is_link = is_link[first_collisions]
    is_ambiguous = (
        np.bincount(np.append(a[~is_link], b[~is_link]), minlength=len(tiles)) > 0
    )
    if "embedding" in tiles.column_names:
        a, b = a[~is_link], b[~is_link]
        is_link = (
            codes.cosine_similarities(_embeddings_to_matrix(tiles["embedding"]), a, b)
            >= threshold
        )

    a = a[is_link]
    b = b[is_link]
    copies = tiles["copies"].to_numpy()
    link_counts = np.bincount(
        np.append(a, b), copies[np.append(b, a)], len(tiles)
    ).astype(np.int64)
    roots = tiles["original"].take(merge_components(np.arange(len(tiles)), a, b))
    columns = {name: tiles[name] for name in PLACEMENT_COLUMNS} | {
        "root": roots,
        "links": link_counts,
        "is_doubtful": is_ambiguous,
    }
    return pa.record_batch(columns).filter((link_counts > 0) | is_ambiguous)


def _find_first_collisions(
    tiles: pa.RecordBatch,
    encoded: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    hasher: LatticeHash,
) -> np.ndarray:
    """Return the indices of the pairs that do not collide in an earlier hash table.

    If a pair is found in both directions, keep the one whose query has the smaller point id.
    """
    point_ids = tiles["point"].to_numpy()
    table_ids = tiles["table"].to_numpy()
    pending = np.arange(len(a))
    first_collisions = [np.arange(0)]
    cells = np.empty((len(tiles), 1 + hasher.probes), np.int64)
    for table in range(hasher.tables):
        if not len(pending):
            break
        queries, targets = a[pending], b[pending]
        active_rows = np.flatnonzero(np.bincount(np.append(queries, targets)))
        cells[active_rows] = hasher.cells(
            codes.normalise_rows(encoded[active_rows]), table
        )
        query_cells = cells.take(queries, 0)
        target_cells = cells.take(targets, 0)
        in_table = table_ids[queries] == table
        first_collisions.append(
            pending[
                in_table
                & ~(
                    probes_cell(target_cells, query_cells)
                    & (point_ids[targets] < point_ids[queries])
                )
            ]
        )
        pending = pending[~in_table & ~has_collision(query_cells, target_cells)]
    return np.concatenate(first_collisions)


def _codes_to_matrix(encoded: pa.Array) -> np.ndarray:
    return utf8_bytes(encoded)[0].view(np.int8).reshape(len(encoded), -1)


def _embeddings_to_matrix(embeddings: pa.Array) -> np.ndarray:
    return embeddings.flatten().to_numpy().reshape(len(embeddings), -1)
