"""Approximate nearest-neighbour search for pages with similar traffic curves within each language.

Pages are compared only within blocks of bounded size, using one matrix multiplication per block, and each task emits
only the top neighbours per page. A sweep assigns every page of a language to a block. The first sweep assigns them
randomly, so every page gets candidates. Later sweeps assign them by the nearest of a new set of random directions
(cross-polytope LSH), which groups similar curves. Each sweep shuffles every curve once, so curves are encoded with
``curves.packed`` to reduce shuffle size.

The number of sweeps needed depends on the data. One scan computes the exact neighbours of an audit sample, and sweeps
are added until the result meets the accuracy target on that sample.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewcast.functions.batched import to_arrow
from viewcast.kernels import curves
from viewcast.operators import traffic
from viewcast.operators.grouping import repartition_by_keys, top_per_group
from viewcast.sources.wide import WideTable
from viewcast.sources.workspace import materialize

BLOCK_SIZE = 4096
AUDIT_PAGES = 1000
PAIRS_SCHEMA = "page string, language string, similar_page string, correlation double"


def non_constant_pages(wide: WideTable) -> DataFrame:
    """Return one zero-filled row for each page whose curve is not constant."""
    return traffic.merge_duplicate_pages(wide).rows.filter(
        "greatest(array_min(views), 0) < array_max(views)"
    )


def find_similar_pages(
    wide: WideTable,
    count: int = 3,
    block_size: int = BLOCK_SIZE,
    tolerance: float = 0.05,
    min_recall: float = 0.9,
) -> DataFrame:
    """For each page, find the ``count`` most correlated other pages in its language, based on ln(1 + views).

    Recall is the fraction of correlations within ``tolerance`` of the exact value at the same rank. In each language,
    recall on the audit sample must exceed ``min_recall`` by three standard errors. Raises ``RuntimeError`` if the
    target is still not met after many times the cost of an all-pairs comparison.
    """

    def pack_curves(views: pa.Array) -> pa.Array:
        return pa.array(
            curves.packed(views.flatten().to_numpy().reshape(len(views), -1)),
            pa.binary(),
        )

    curve = F.arrow_udf(pack_curves, "binary")("views").alias("curve")
    pages = materialize(
        non_constant_pages(wide).select("page", "language", curve), "curves"
    )
    n_blocks = {
        language: -(-n_pages // block_size)
        for language, n_pages in pages.groupBy("language").count().collect()
    }
    randomly_blocked = pages.withColumn(
        "blocks", F.array(F.pmod(F.xxhash64("page"), _lookup_by_language(n_blocks)))
    )
    top_pairs = _rank_pairs(
        _find_block_neighbours(randomly_blocked, count, block_size), count
    )

    # Results for single-block languages are already exact, since all pairs have been compared.
    pending = {language: n for language, n in n_blocks.items() if n > 1}
    ground_truth = (
        _exact_sample_correlations(pages, list(pending), count) if pending else None
    )
    required_recall = min(
        min_recall + 3 * math.sqrt(min_recall * (1 - min_recall) / AUDIT_PAGES), 1
    )
    n_sweeps = 0
    while pending:
        if n_sweeps > 16 * max(pending.values()):
            raise RuntimeError(
                f"{n_sweeps} sweeps did not find close enough partners in {sorted(pending)}"
            )
        sweeps = range(n_sweeps, n_sweeps + max(n_sweeps // 2, 4))
        hashed = materialize(
            _assign_hash_blocks(pages, pending, sweeps), "hashed-curves"
        )
        candidates = (
            top_pairs.drop("rank")
            .union(_find_block_neighbours(hashed, count, block_size))
            .repartition("page")
        )
        deduplicated = candidates.groupBy("page", "language", "similar_page").agg(
            F.max("correlation").alias("correlation")
        )
        top_pairs = materialize(_rank_pairs(deduplicated, count), "partners")
        n_sweeps = sweeps.stop
        is_close = (F.col("correlation") >= F.col("truth") - tolerance).cast("int")
        recall = dict(
            top_pairs.join(ground_truth, ["page", "rank"])
            .groupBy("language")
            .agg(F.avg(is_close))
            .collect()
        )
        pending = {
            language: n
            for language, n in pending.items()
            if recall[language] < required_recall
        }
    return top_pairs


def _lookup_by_language(mapping: dict[str, int]) -> Column:
    return F.coalesce(
        *(F.when(F.col("language") == code, value) for code, value in mapping.items()),
        F.lit(1),
    )


def _assign_hash_blocks(
    pages: DataFrame, n_blocks: dict[str, int], sweeps: range
) -> DataFrame:
    """Filter to the languages in ``n_blocks`` and assign each page one LSH block per sweep."""

    def hash_curves(packed: pa.Array, n_cells: pa.Array) -> pa.Array:
        unit_vectors = _unpack_matrix(packed)
        sizes = n_cells.to_numpy()
        blocks = np.empty((len(packed), len(sweeps)), int)
        for size in np.unique(sizes):
            assignments = [
                curves.assign_lsh_cells(unit_vectors[sizes == size], int(size), sweep)
                for sweep in sweeps
            ]
            blocks[sizes == size] = np.transpose(assignments)
        return to_arrow(blocks, pa.list_(pa.int64()))

    block_ids = F.arrow_udf(hash_curves, "array<bigint>")(
        "curve", _lookup_by_language(n_blocks)
    )
    return pages.filter(F.col("language").isin(*n_blocks)).withColumn(
        "blocks", block_ids
    )


def _find_block_neighbours(pages: DataFrame, count: int, block_size: int) -> DataFrame:
    """Find each page's nearest neighbours in each of its ``blocks``. Oversized blocks are split by salting."""
    block_keys = ["language", "sweep", "block"]
    exploded = pages.selectExpr(
        "*", "hash(page, blocks) AS draw", "posexplode(blocks) AS (sweep, block)"
    ).drop("blocks")
    oversized = (
        exploded.groupBy(*block_keys)
        .agg(F.ceil(F.count("*") / block_size).alias("n_parts"))
        .filter("n_parts > 2")
    )
    # Each oversized block holds thousands of curves, so there are few of them. Spark cannot estimate this, and without
    # the broadcast hint it would shuffle the curves a second time for the join.
    salted = exploded.join(F.broadcast(oversized), block_keys, "left")
    salted = salted.withColumn(
        "part", F.expr("pmod(hash(draw, sweep), nvl(n_parts, 1))")
    ).drop("draw", "n_parts")

    def find_top_pairs(block: pa.Table) -> pa.Table:
        neighbours, correlations = curves.find_top_correlated(
            _unpack_matrix(block["curve"]), count
        )
        pairs = block.select(["page", "language"]).take(
            np.arange(len(block)).repeat(neighbours.shape[1])
        )
        pairs = pairs.append_column(
            "similar_page", block["page"].take(neighbours.ravel())
        )
        return pairs.append_column("correlation", pa.array(correlations.ravel()))

    return (
        repartition_by_keys(salted, *block_keys, "part")
        .groupBy(*block_keys, "part")
        .applyInArrow(find_top_pairs, PAIRS_SCHEMA)
    )


def _rank_pairs(pairs: DataFrame, count: int) -> DataFrame:
    ranked = top_per_group(pairs, ["page"], "correlation DESC, similar_page", count)
    return ranked.select("page", "rank", "language", "similar_page", "correlation")


def _exact_sample_correlations(
    pages: DataFrame, languages: list[str], count: int
) -> DataFrame:
    """Return ``page``, ``rank`` and the exact correlation ``truth`` for ``AUDIT_PAGES`` sampled pages per language.
    The sampled curves are sent to executors in the task closure."""
    scans = []
    for language in languages:
        language_pages = pages.filter(F.col("language") == language)
        sample = (
            language_pages.orderBy(F.xxhash64("page"))
            .limit(AUDIT_PAGES)
            .toArrow()
            .combine_chunks()
            .to_batches()[0]
        )
        scans.append(
            language_pages.mapInArrow(
                partial(_top_correlations_for_sample, sample=sample, count=count),
                "page string, truth double",
            )
        )
    return materialize(
        top_per_group(reduce(DataFrame.union, scans), ["page"], "truth DESC", count),
        "audit",
    )


def _top_correlations_for_sample(
    batches: Iterator[pa.RecordBatch], sample: pa.RecordBatch, count: int
) -> Iterator[pa.RecordBatch]:
    names = sample["page"].to_pylist()
    unit_vectors = _unpack_matrix(sample["curve"])
    row_by_page = {name: row for row, name in enumerate(names)}
    top_k = np.full((len(names), count), -np.inf)
    for batch in batches:
        correlations = unit_vectors @ _unpack_matrix(batch["curve"]).T
        for column, name in enumerate(batch["page"].to_pylist()):
            if name in row_by_page:
                correlations[row_by_page[name], column] = -np.inf
        top_k = np.partition(
            np.hstack([top_k, correlations], dtype=np.float32), -count, axis=1
        )[:, -count:]
    yield pa.record_batch(
        {
            "page": sample["page"].take(np.arange(top_k.size) // count),
            "truth": top_k.ravel().tolist(),
        }
    )


def _unpack_matrix(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return curves.unpack_curves(packed.to_pylist())
