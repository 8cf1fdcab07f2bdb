"""Near-duplicate detection using one-permutation MinHash, LSH banding and star-shaped candidate graphs."""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewcast.llm.batches import (
    to_list_array,
    matrix_to_list_array,
    with_kernel_columns,
)
from viewcast.llm.components import with_component
from viewcast.llm.kernels.minhash import Banding, shingle_sets
from viewcast.llm.minhash_tiles import find_similarity_components
from viewcast.llm.scratch import stored
from viewcast.llm.screening import bloom_might_contain
from viewcast.operators.grouping import aggregate_by

# A set's weight is its shingle count. This minimum limits the number of documents per tile.
MIN_WEIGHT = 256


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    band_rows: int = 6,
    miss_rate: float = 1e-6,
    chunk_shingles: int = 2_000_000,
) -> DataFrame:
    """Cluster near duplicates by ``text``, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    Two documents are linked if the Jaccard similarity of their word shingle sets, with A-Z lowercased, is at least
    ``percent``. ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``.

    1. Documents with identical sets are linked up front and reduced to one representative.
    2. Signatures are split into enough bands to limit false negatives at the threshold to ``miss_rate``.
    3. Each bucket member is compared with the bucket's centre using the full sets, giving n - 1 candidate edges for n
       members. Only the members' shingle sets are shuffled, not the texts.
    4. This star graph misses pairs that are similar to each other but not to the centre. They are found in tiles of
       one to two times ``chunk_shingles``, after splitting oversized buckets; see :mod:`viewcast.llm.minhash_tiles`.

    A text shorter than a shingle counts as one shingle. Null or blank texts have no shingles and are never linked.
    Rows with a null id are not compared and are kept with a null component. Rows that share an id are all returned,
    but count as one document with the edges of all its texts. Texts are not truncated, other columns are ignored, and
    empty input gives empty output.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be above 0 and at most 100, not {percent}")
    texts = docs.select("doc_id", "text")
    banding = Banding(percent, band_rows, miss_rate)
    sketches = stored(_sketches(texts, shingle_words, banding), "minhash-sketches")
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    agg_exprs = (
        "min(doc_id) AS original",
        "count(*) AS copies",
        "first(buckets) AS buckets",
    )
    representatives = stored(
        aggregate_by(valid_sketches, ["digest", "n_shingles"], *agg_exprs),
        "minhash-originals",
    )
    exact_edges = valid_sketches.join(
        representatives.filter("copies > 1"), "digest"
    ).select("doc_id", "original")

    members = stored(_bucket_members(representatives), "minhash-buckets")
    candidate_ids = stored(members.select("doc_id").distinct(), "minhash-involved")
    sets = (
        _build_shingle_sets(
            texts.filter(bloom_might_contain(candidate_ids, "doc_id")), shingle_words
        )
        .join(candidate_ids, "doc_id")
        .distinct()
    )
    components = find_similarity_components(
        exact_edges, members, stored(sets, "minhash-sets"), banding, chunk_shingles
    )
    return with_component(sketches, components, "doc_id").selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as ``kept``, with all their columns.

    Rows that share an id are deduplicated to one, chosen by content hash. All rows with a null id are retained. Only
    rows that may be dropped or share an id are shuffled.
    """
    clusters = find_near_duplicates(docs, shingle_words, percent).filter(
        "doc_id IS NOT NULL"
    )
    affected_ids = stored(
        clusters.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1"),
        "minhash-affected",
    )
    is_affected = F.col("doc_id").isNotNull() & bloom_might_contain(
        affected_ids, "doc_id"
    )
    affected_rows = docs.filter(is_affected).select(
        "doc_id", F.struct("*").alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64(F.col("row").cast("string")))
    )
    deduplicated = affected_rows.withColumn("version", row_number).filter("version = 1")
    return (
        deduplicated.join(affected_ids.filter("NOT kept"), "doc_id", "anti")
        .select("row.*")
        .union(docs.filter(~is_affected))
    )


def _sketches(texts: DataFrame, shingle_words: int, banding: Banding) -> DataFrame:
    def compute_sketches(batch: pa.Array) -> dict:
        sets = shingle_sets(batch, shingle_words)
        return {
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "buckets": matrix_to_list_array(banding.buckets(sets)),
        }

    return with_kernel_columns(
        texts,
        compute_sketches,
        "n_shingles long, digest binary, buckets array<long>",
        "text",
    ).drop("text")


def _build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def compute_shingles(batch: pa.Array) -> dict:
        sets = shingle_sets(batch, shingle_words)
        return {
            "shingles": to_list_array(
                np.concatenate(sets).view(np.int64),
                [len(shingles) for shingles in sets],
            )
        }

    return with_kernel_columns(
        texts, compute_shingles, "shingles array<long>", "text"
    ).drop("text")


def _bucket_members(representatives: DataFrame) -> DataFrame:
    """Return the members of every bucket with more than one document, along with the bucket's centre.

    The centre is the member with the most exact duplicates, as it is the most likely source of the others. Ties are
    broken consistently across bands so that they produce the same candidate edges.
    """
    entries = representatives.selectExpr(
        "explode(buckets) AS bucket",
        "original AS doc_id",
        f"greatest(n_shingles, {MIN_WEIGHT}) AS weight",
        "copies + xxhash64(original) / pow(2, 64) AS priority",
    )
    centres = aggregate_by(
        entries, ["bucket"], "max_by(doc_id, priority) AS centre", "count(*) AS size"
    ).filter("size > 1")
    return entries.drop("priority").join(
        stored(centres.drop("size"), "minhash-centres"), "bucket"
    )
