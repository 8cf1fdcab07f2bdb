"""Prefilter selective joins with a Bloom filter to avoid shuffling the texts or vectors of unmatched rows."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewcast.operators.grouping import aggregate_by

KEYS_PER_WORD = 3
# The low 24 bits of a key's hash select four bits within a 64-bit word; the remaining bits select the word.
BIT_SHIFTS = range(0, 24, 6)
# Caps the filter at 32 MB. The false positive rate is about 1% up to 18 million keys, and 50% at 120 million.
MOST_WORDS = 1 << 22


def bloom_might_contain(df: DataFrame, key: str) -> Column:
    """Return a Bloom filter predicate for whether a row's ``key`` might occur in the materialized ``df``.

    Only the filter, at most ``MOST_WORDS`` words, is collected and broadcast. The predicate is never null and has no
    false negatives. The caller joins the rows that pass, so results are exact at any size; more keys only increase the
    false positive rate.
    """
    n_words = min(df.count() // KEYS_PER_WORD + 1, MOST_WORDS)
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int((hash >> {shift}) & 63))" for shift in BIT_SHIFTS
    )
    hashed_keys = df.selectExpr(
        f"xxhash64({key}) AS hash",
        f"pmod(hash >> {BIT_SHIFTS.stop}, {n_words}) AS place",
    )
    nonzero_words = aggregate_by(
        hashed_keys, ["place"], f"bit_or({bitmask_expr}) AS word"
    ).toArrow()
    bitset = np.zeros(n_words, np.int64)
    bitset[nonzero_words["place"].to_numpy()] = nonzero_words["word"].to_numpy()
    broadcast_bitset = df.sparkSession.sparkContext.broadcast(bitset)

    def passes_filter(key_hashes: pa.Array) -> pa.Array:
        hashes = key_hashes.to_numpy()
        words = broadcast_bitset.value[(hashes >> BIT_SHIFTS.stop) % n_words]
        return pa.array(
            np.all(
                [words >> (hashes >> shift & 63) & 1 for shift in BIT_SHIFTS], axis=0
            )
        )

    return F.arrow_udf(passes_filter, "boolean")(F.xxhash64(key))
