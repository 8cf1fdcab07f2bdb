import random
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tests.plan_log import FORBIDDEN_OPERATORS, recorded_plans
from viewcast.llm import bpe, queries
from viewcast.llm.scratch import ARROW_BATCH_BYTES_CONF
from viewcast.llm.tables import read_corpus_table
from viewcast.sources.workspace import materialize

NATIVE_QUERIES = [queries.url_verdicts, queries.source_mix, queries.personal_data_spans]
NON_NATIVE_QUERIES = [
    queries.bpe_round_trip,
    queries.embedding_near_duplicates,
    queries.minhash_near_duplicates,
    queries.language_predictions,
    queries.language_model_scores,
    queries.quality_rule_verdicts,
    queries.quality_scores,
    queries.embedding_clusters,
    queries.spelling_variants,
    queries.document_shards,
    corpus_pipeline.run,
]


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = [generate_text(rng, rng.randrange(100, 300)) for _ in range(90)]
    # The email address is synthetic.
    clean_texts[3] += " write to someone@mail.example"
    duplicate_texts = [clean_texts[0], clean_texts[1] + " and more"]
    low_quality_texts = [
        text.upper().replace(" ", "### ") for text in clean_texts[:30]
    ] + EDGE_CASE_TEXTS
    rows = [
        (doc_id, text, None, ("a", "b", None)[doc_id % 3])
        for doc_id, text in enumerate(clean_texts + duplicate_texts + low_quality_texts)
    ]
    data_dir = write_tables(
        tmp_path,
        documents=rows + rows[:9],
        labels=[(row[0], int(row[0] < 92)) for row in rows],
    )

    conflicting_columns = "score", "kept", "spans", "copies", "ids"
    docs = input_df = with_conflicting_columns(
        read_corpus_table(spark, data_dir, "documents"), *conflicting_columns
    )
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, data_dir), name)
        results.append(docs.collect())
    filtered, deduplicated, redacted, mixed, encoded = results

    assert {row.doc_id for row in filtered} == set(range(92))
    assert sorted(row.doc_id for row in deduplicated) == list(range(90))
    texts = {row.doc_id: row.text for row in redacted if row.n_chars == len(row.text)}
    assert texts == {
        doc_id: text.replace("someone@mail.example", "<EMAIL>")
        for doc_id, text in enumerate(clean_texts)
    }
    word_counts = Counter(row.source for row in mixed for _ in row.text.split())
    shares = [word_counts[source] / word_counts.total() for source in ("a", "b", None)]
    assert shares == pytest.approx([1 / 6, 2 / 6, 3 / 6], abs=0.03)
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    decoded = bpe.load_vocabulary().decode(pa.array([row.ids for row in encoded]))
    assert decoded == [texts[row.doc_id] for row in encoded]


def test_redaction_does_not_add_columns(spark):
    docs = create_dataframe(spark, [(1, "text")]).drop("n_chars")
    assert (
        corpus_pipeline.redact_personal_data(spark, docs, "unused").columns
        == docs.columns
    )


@pytest.mark.parametrize("query", NATIVE_QUERIES + NON_NATIVE_QUERIES)
def test_queries_handle_empty_tables_and_avoid_forbidden_operators(
    spark, tmp_path, query
):
    spark.conf.unset(ARROW_BATCH_BYTES_CONF)
    conf_before = spark.conf.getAll
    with recorded_plans() as plans:
        assert query(spark, write_tables(tmp_path)).collect() == []
    assert spark.conf.getAll == conf_before
    forbidden = (
        (*FORBIDDEN_OPERATORS, "Python", "Arrow", "Pandas", "ExistingRDD")
        if query in NATIVE_QUERIES
        else FORBIDDEN_OPERATORS
    )
    assert plans and not [
        operator for operator in forbidden for plan in plans if operator in plan
    ]
