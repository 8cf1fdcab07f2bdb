"""Split documents into size-balanced shards using longest-processing-time (LPT) scheduling (Graham, 1969).

Groups of co-located rows are assigned, largest first, to the least loaded shard. Groups of equal size are
interchangeable, so the scheduler reads only a histogram of group sizes and outputs how many groups of each size go to
each shard. Sizes that sum to B have fewer than sqrt(2 B) distinct values, or 14 million for 100 TB.
"""

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewcast.llm.batches import iter_rows
from viewcast.llm.salting import Salting
from viewcast.llm.scratch import stored
from viewcast.operators.grouping import aggregate_by
from viewcast.session import get_partition_count
from viewcast.sources.workspace import save

TEXT_GROUP_KEY = "nvl(text, '')"
# A document's stored size is its UTF-8 text plus an 8-byte length field.
STORED_BYTES_EXPR = "nvl(octet_length(text), 0) + 8L"
QUOTAS_SCHEMA = "load long, quotas array<struct<shard: int, start: long, end: long>>"
SIZES_PER_BATCH = 1024


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    together: str = TEXT_GROUP_KEY,
    size: str = STORED_BYTES_EXPR,
    columns: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``columns``, ``size``, zero-based ``shard`` and zero-based ``slot`` within that shard.

    ``together`` and ``size`` are SQL expressions. Rows with the same ``together`` value form a group and share a shard.
    Two shards differ in size by at most the smallest group in the larger one, so significant skew arises only when a
    group exceeds the average shard size. Slots are contiguous and ordered pseudo-randomly by row hash. No step moves all
    rows of a group, size or shard into one task, and results are deterministic regardless of partitioning.

    Ties between equally loaded shards go to the lowest index, and groups of equal size are assigned in hash order. The
    default group key treats null text as empty; with a custom key, nulls form their own group. Null or negative sizes
    count as 0. Duplicate rows each get a slot. Other columns are ignored, and selected columns named ``size``,
    ``shard`` or ``slot`` are overwritten. Empty input returns an empty result.
    """
    sized = stored(_with_group_and_size(docs, together, size, columns), "shard-rows")
    assignments = stored(_with_shard(sized, n_shards), "shard-placed")
    ranked = _with_rank_in_key(
        assignments, _compute_bucket_offsets(assignments, "shard"), "shard"
    )
    return _unpack_rows(
        ranked.withColumnRenamed("rank", "slot"), "size", "shard", "slot"
    )


def write_shards(
    docs: DataFrame,
    output_dir: str,
    n_shards: int,
    together: str = TEXT_GROUP_KEY,
    size: str = STORED_BYTES_EXPR,
) -> DataFrame:
    """Write all columns as Parquet to ``output_dir/shard=<n>``, sharding the rows as in :func:`assign_shards`.

    The directory must not exist yet. An existing ``shard`` column is overwritten. Returns the written table.
    """
    return save(
        _unpack_rows(
            _with_shard(_with_group_and_size(docs, together, size, ["*"]), n_shards),
            "shard",
        ),
        output_dir,
        by="shard",
    )


def schedule_groups(
    size_counts: Iterable[tuple[int, int]], n_shards: int
) -> Iterator[tuple[int, Counter]]:
    """Yield each size and its number of groups per shard, given (size, count) pairs in descending size order.

    Equivalent to assigning groups one at a time, but the number of steps is logarithmic in each count.
    """
    heap = [(0, shard) for shard in range(n_shards)]
    for size, remaining in size_counts:
        groups_per_shard = Counter()
        while remaining:
            load, shard = heap[0]
            # No shard receives more groups than the least loaded one, so it gets at least an even share of the remainder.
            n_assigned = max(remaining // n_shards, 1) if size else remaining
            heapq.heapreplace(heap, (load + n_assigned * size, shard))
            groups_per_shard[shard] += n_assigned
            remaining -= n_assigned
        yield size, groups_per_shard


def _with_group_and_size(
    docs: DataFrame, together: str, size: str, columns: Sequence[Column | str]
) -> DataFrame:
    """Pack each row with its group hash, size and row hash. A group hash collision only co-locates the two groups."""
    return docs.select(
        F.xxhash64(F.expr(together)).alias("group"),
        F.greatest(F.expr(size).cast("long"), F.lit(0)).alias("size"),
        F.struct(*columns).alias("row"),
    ).withColumn("draw", F.xxhash64("group", "size", F.col("row").cast("string")))


def _with_shard(df: DataFrame, n_shards: int) -> DataFrame:
    if n_shards < 1:
        raise ValueError(f"n_shards must be at least 1, not {n_shards}")
    groups = stored(
        aggregate_by(df, ["group"], "sum(size) AS load", "count(*) AS n_rows"),
        "shard-groups",
    )
    group_hashes = groups.selectExpr("load", "group AS draw")
    buckets = _compute_bucket_offsets(group_hashes, "load").join(
        stored(_compute_shard_quotas(groups, n_shards), "shard-quotas"), "load"
    )
    buckets = buckets.withColumn(
        "quotas",
        F.expr("filter(quotas, q -> q.end > first AND q.start < first + count)"),
    )
    group_shards = _with_rank_in_key(group_hashes, buckets, "load").selectExpr(
        "draw AS group", "filter(quotas, q -> q.end > rank)[0].shard AS shard"
    )
    return Salting.from_sizes(groups, "group", "n_rows").join(df, group_shards, "draw")


def _compute_shard_quotas(groups: DataFrame, n_shards: int) -> DataFrame:
    """For each group size (``load``), compute the range of group ranks [``start``, ``end``) assigned to each ``shard``."""
    schema = to_arrow_schema(StructType.fromDDL(QUOTAS_SCHEMA))

    def to_rank_ranges(groups_per_shard: Counter) -> list[tuple[int, int, int]]:
        bounds = [0, *accumulate(groups_per_shard.values())]
        return list(zip(groups_per_shard, bounds, bounds[1:]))

    def generate_quotas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for allocations in batched(
            schedule_groups(iter_rows(batches), n_shards), SIZES_PER_BATCH
        ):
            yield pa.record_batch(
                [
                    [load for load, _ in allocations],
                    [to_rank_ranges(counts) for _, counts in allocations],
                ],
                schema,
            )

    histogram = groups.groupBy("load").count()
    return (
        histogram.repartition(1)
        .sortWithinPartitions(F.desc("load"))
        .mapInArrow(generate_quotas, QUOTAS_SCHEMA)
    )


def _with_hash_bucket(df: DataFrame) -> DataFrame:
    """Add the bucket id ``cell``, using enough leading bits of the ``draw`` hash to spread one key across all tasks."""
    return df.withColumn(
        "cell",
        F.shiftright("draw", 64 - get_partition_count(df.sparkSession).bit_length()),
    )


def _compute_bucket_offsets(df: DataFrame, key: str) -> DataFrame:
    """Return the row ``count`` and starting rank (``first``) of each hash bucket within each ``key``."""
    counts = _with_hash_bucket(df).groupBy(key, "cell").count()
    return counts.selectExpr(
        "*", f"sum(count) OVER (PARTITION BY {key} ORDER BY cell) - count AS first"
    )


def _with_rank_in_key(df: DataFrame, bucket_offsets: DataFrame, key: str) -> DataFrame:
    """Join each row to its hash bucket and add its zero-based ``rank`` within its key, ordered by ``draw``."""
    rank_expr = f"first + row_number() OVER (PARTITION BY {key}, cell ORDER BY draw) - 1 AS rank"
    return (
        _with_hash_bucket(df)
        .join(bucket_offsets, [key, "cell"])
        .selectExpr("*", rank_expr)
    )


def _unpack_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    row = F.col("row")
    for name in extra_cols:
        row = row.withField(name, F.col(name))
    return df.select(row.alias("row")).select("row.*")
