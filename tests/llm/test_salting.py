import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_dataframe, generate_text
from tests.plan_log import recorded_plans
from viewcast.llm import mixing
from viewcast.llm.language_id import fit_language_identifier
from viewcast.llm.quality_rules import evaluate_quality
from viewcast.llm.salting import Salting

NUM_TASKS = 16
JOBS_BY_HOT_KEY = {
    "origin": lambda docs: mixing.plan_mix(
        docs, mixing.cycling_weights(1, 2)
    ).collect(),
    "group": lambda docs: evaluate_quality(docs).collect(),
    "lang": lambda docs: fit_language_identifier(docs, steps=1),
}


@pytest.fixture(scope="module")
def shuffling(spark):
    """Return a session with automatic broadcast joins disabled, so small tables are shuffled like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", NUM_TASKS)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def test_salted_join_spreads_hot_key_across_tasks_and_preserves_rows(shuffling):
    df = shuffling.range(6000).selectExpr(
        "id", "IF(id % 2 = 0, -1, nullif(id % 500, 1)) AS key"
    )
    key_counts = df.groupBy("key").count()
    salting = Salting.from_sizes(key_counts, "key", "count")
    joined_df = salting.join(df, key_counts, "id")
    shuffling.conf.set("spark.sql.adaptive.enabled", False)
    try:
        result_pdf = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    finally:
        shuffling.conf.unset("spark.sql.adaptive.enabled")
    assert len(salting.parts) == 1
    assert sorted(result_pdf["id"]) == [
        row_id for row_id in range(6000) if row_id % 500 != 1
    ]
    assert (
        result_pdf["count"] == result_pdf.groupby("key")["id"].transform("size")
    ).all()
    assert result_pdf["task"].value_counts().max() < 6000 / 3


def test_salted_join_handles_empty_input(shuffling):
    df = shuffling.createDataFrame([], "id long, key string")
    key_counts = df.groupBy("key").count()
    assert (
        Salting.from_sizes(key_counts, "key", "count")
        .join(df, key_counts, "id")
        .collect()
        == []
    )


@pytest.mark.parametrize("key", JOBS_BY_HOT_KEY)
def test_joins_on_source_or_language_are_salted(shuffling, key):
    rng = random.Random(0)
    docs = create_dataframe(
        shuffling,
        [
            (doc_id, generate_text(rng, 80), "aa", "hot" if doc_id % 6 else None)
            for doc_id in range(60)
        ],
    )
    with recorded_plans() as plans:
        JOBS_BY_HOT_KEY[key](docs)
    join_keys = [
        keys
        for plan in plans
        for keys in re.findall(rf"SortMergeJoin \[({key}#[^\]]*)\]", plan)
    ]
    assert any("salt" in keys for keys in join_keys)
    assert not [keys for keys in join_keys if re.fullmatch(rf"{key}#\d+", keys)]
