import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    read_rows,
    with_conflicting_columns,
)
from viewcast.llm import queries, sharding
from viewcast.llm.sharding import assign_shards, schedule_groups, write_shards

COUNTS_BY_SIZE = st.dictionaries(
    st.integers(0, 12) | st.integers(0, 500), st.integers(1, 3) | st.integers(1, 90)
)


def reference_shard_assignment(sizes, n_shards):
    """Assign groups, largest first, to the least-loaded shard and return the group sizes per shard."""
    shards = [[] for _ in range(n_shards)]
    for size in sorted(sizes, reverse=True):
        min(shards, key=sum).append(size)
    return shards


def assert_valid_schedule(assignments, group_by_doc_id, n_shards):
    group_sizes_by_shard = [Counter() for _ in range(n_shards)]
    slots_by_shard = defaultdict(list)
    for row in assignments:
        group_sizes_by_shard[row.shard][group_by_doc_id[row.doc_id]] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert sum(map(len, group_sizes_by_shard)) == len(
        set(group_by_doc_id.values())
    ), "a group lies in two shards"
    actual = [
        sorted(group_sizes.values(), reverse=True)
        for group_sizes in group_sizes_by_shard
    ]
    assert actual == reference_shard_assignment(sum(actual, []), n_shards)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@settings(deadline=None, derandomize=True, max_examples=300)
@given(COUNTS_BY_SIZE, st.integers(1, 7))
def test_batched_scheduling_matches_per_group_assignment(counts, n_shards):
    batches = list(schedule_groups(sorted(counts.items(), reverse=True), n_shards))
    actual = [
        [
            size
            for size, counts_by_shard in batches
            for _ in range(counts_by_shard[shard])
        ]
        for shard in range(n_shards)
    ]
    assert actual == reference_shard_assignment(Counter(counts).elements(), n_shards)


def test_schedules_a_trillion_equal_sized_groups_in_one_batch():
    _, (_, counts_by_shard) = schedule_groups([(10**12, 1), (10, 10**12 + 10**11)], 3)
    assert counts_by_shard == {0: 3 * 10**11, 1: 4 * 10**11, 2: 4 * 10**11}


def test_supports_custom_group_size_and_output_columns(spark):
    rows = [
        (n, "text", None, [None, "a", "b", "c"][n % 4], [None, -5, n][n % 3])
        for n in range(40)
    ]
    docs = with_conflicting_columns(create_dataframe(spark, rows), "shard")
    result = assign_shards(docs, 6, together="source", size="n_chars", columns=["*"])
    assert result.columns == [*docs.columns, "size", "slot"]
    assert all(row.size == max(row.n_chars or 0, 0) for row in result.collect())
    assert_valid_schedule(result.collect(), {row[0]: row[3] for row in rows}, 6)


def test_row_numbering_splits_single_key_across_buckets(spark):
    buckets = sharding._compute_bucket_offsets(
        spark.range(8000).selectExpr("0 AS shard", "xxhash64(id) AS draw"), "shard"
    ).collect()
    assert max(bucket["count"] for bucket in buckets) < 8000 / 8


def test_writes_every_row_to_its_assigned_shard(spark, tmp_path):
    docs = create_dataframe(spark, list(enumerate(EDGE_CASE_TEXTS * 2)))
    output_dir = str(tmp_path / "shards")
    written_df = write_shards(docs, output_dir, 3)
    assert Counter(written_df.drop("shard").collect()) == Counter(docs.collect())
    actual, expected = (
        dict(df.select("doc_id", "shard").collect())
        for df in (written_df, assign_shards(docs, 3))
    )
    assert actual == expected
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 3
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(docs, output_dir, 3)


def test_document_shards_on_sample_data(spark, larger_dir):
    texts = {
        doc_id: (text or "").encode()
        for doc_id, text, *_ in read_rows(larger_dir, "documents")
    }
    result = sorted(queries.document_shards(spark, larger_dir).collect())
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in sorted(texts.items())
    ]
    assert [(*row[:4], row.grown_shard) for row in result] == expected
    assert_valid_schedule(result, texts, 24)
