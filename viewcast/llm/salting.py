"""Salted joins between skewed data and a lookup table with one row per key.

Adaptive query execution splits a skewed join only if no downstream operator relies on the join's partitioning. An
aggregation or window that includes the join key does rely on it, which would leave all rows of a hot key in one task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewcast.session import get_partition_count


@dataclass(frozen=True)
class Salting:
    """Salting plan for the join column ``key``. ``parts`` maps each hot key's hash to its number of salt buckets."""

    key: str
    parts: dict[int, int]

    @classmethod
    def from_sizes(cls, key_counts: DataFrame, key: str, count_col: str) -> "Salting":
        """Build a plan from row counts per ``key``, sizing salt buckets to at most the average rows per partition.

        The number of hot keys is always below the partition count, which bounds the data collected to the driver.
        """
        rows_per_partition = (
            key_counts.agg(F.sum(count_col)).first()[0] or 1
        ) / get_partition_count(key_counts.sparkSession)
        hot_keys = key_counts.filter(F.col(count_col) > rows_per_partition)
        return cls(
            key,
            dict(
                hot_keys.select(
                    F.xxhash64(key), F.ceil(F.col(count_col) / rows_per_partition)
                ).collect()
            ),
        )

    def join(self, df: DataFrame, lookup: DataFrame, spread_by: str) -> DataFrame:
        """Inner join ``df`` to ``lookup`` on the key, salting hot keys with a hash of the ``spread_by`` column.

        Replication adds fewer rows to ``lookup`` than there are partitions, and Spark can still broadcast it if it is
        small enough. Neither side may have a column named ``salt``.
        """
        n_buckets = self._parts_of_key()
        salted = df.withColumn("salt", F.pmod(F.xxhash64(spread_by), n_buckets))
        replicated_lookup = lookup.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), n_buckets - 1))
        )
        return salted.join(replicated_lookup, [self.key, "salt"]).drop("salt")

    def _parts_of_key(self) -> Column:
        entries = ", ".join(
            f"{key_hash}L, {n_buckets}L" for key_hash, n_buckets in self.parts.items()
        )
        buckets_by_hash = F.expr(f"CAST(map({entries}) AS map<long, long>)")
        return F.coalesce(
            F.try_element_at(buckets_by_hash, F.xxhash64(self.key)), F.lit(1)
        )
