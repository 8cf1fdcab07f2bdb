"""Aggregate n-gram counts by shuffling compressed blocks instead of one row per n-gram.

As Spark rows, the trigrams of a corpus would take several times its size; in blocks they take about four bytes each.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from viewcast.llm.kernels.hash_arrays import get_shard_ids
from viewcast.llm.kernels.hashing import hash_tuples, run_starts
from viewcast.llm.kernels.tallies import (
    KeyCounts,
    compress_blocks,
    decompress_block,
    summed,
)

FAN_OUT_BITS = 9
SHUFFLE_BATCH_SIZE = 1_000_000
MERGE_BATCH_SIZE = 3_000_000

TallyFunction = Callable[[Iterator[pa.RecordBatch]], Iterable[KeyCounts]]


@dataclass(frozen=True)
class GramCounter:
    """Aggregates counts into 2 ** ``shard_bits`` shards, hash-partitioned on the first ``width`` words of each key.

    Skew is limited because no single word or context determines the shard and counts are combined map-side, so even
    the most frequent n-gram adds only one entry per block to its shard.
    """

    width: int
    shard_bits: int
    fan_out_bits: int = FAN_OUT_BITS

    def count(self, df: DataFrame, count_fn: TallyFunction) -> DataFrame:
        """Apply ``count_fn`` to each partition of ``df`` and return one aggregated ``block`` per non-empty shard.

        Each shuffle splits a batch of counts into at most 2 ** ``fan_out_bits`` blocks, to keep the blocks large. More
        shards than that require several shuffle stages, each of which fixes more shard id bits and re-aggregates.
        """
        for prefix_bits in [
            *range(self.fan_out_bits, self.shard_bits, self.fan_out_bits),
            self.shard_bits,
        ]:
            blocks = df.mapInArrow(
                self._sender(count_fn, prefix_bits), "target int, block binary"
            )
            df = blocks.repartitionById(1 << self.shard_bits, "target")
            count_fn = read_blocks
        return df.mapInArrow(_merge_shard, "block binary")

    def _sender(self, count_fn: TallyFunction, prefix_bits: int) -> Callable:
        salt_bits = self.shard_bits - prefix_bits

        def build_shuffle_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Salt by partition id so a retried task sends each n-gram to the same target regardless of row order.
            salt = TaskContext.get().partitionId() % (1 << salt_bits)
            for counts in map(
                summed, _batch_tallies(count_fn(batches), SHUFFLE_BATCH_SIZE)
            ):
                shard_ids = get_shard_ids(
                    hash_tuples(counts[: self.width]), prefix_bits
                )
                order = np.argsort(shard_ids, kind="stable")
                shard_ids, *counts = (
                    column.take(order) for column in (shard_ids, *counts)
                )
                starts = np.flatnonzero(run_starts(shard_ids))
                target_partitions = (
                    shard_ids[starts].astype(np.int32) << salt_bits | salt
                )
                yield pa.record_batch(
                    {
                        "target": target_partitions,
                        "block": list(compress_blocks(counts, starts)),
                    }
                )

        return build_shuffle_blocks


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[KeyCounts]:
    return (
        decompress_block(block.as_py()) for batch in batches for block in batch["block"]
    )


def _merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    merged = []
    for partial_counts in _batch_tallies(read_blocks(batches), MERGE_BATCH_SIZE):
        merged = [summed(merged + partial_counts)]
    for counts in merged:
        yield pa.record_batch({"block": list(compress_blocks(counts, np.array([0])))})


def _batch_tallies(
    partial_counts: Iterable[KeyCounts], min_keys: int
) -> Iterator[list[KeyCounts]]:
    pending, n_keys = [], 0
    for counts in partial_counts:
        pending.append(counts)
        n_keys += len(counts[0])
        if n_keys >= min_keys:
            yield pending
            pending, n_keys = [], 0
    if n_keys:
        yield pending
