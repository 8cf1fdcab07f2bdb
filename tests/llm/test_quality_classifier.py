import random
import zlib
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pytest import approx

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    generate_text,
    read_rows,
    with_conflicting_columns,
    write_tables,
)
from viewcast.llm import quality_classifier, queries
from viewcast.llm.kernels.additive_model import fit_additive_model
from viewcast.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_classifier,
    with_quality_score,
)


def reference_tree(bins, labels, log_odds, depth):
    """Return each row's Newton step from a greedy tree, fitted by evaluating every split directly on the rows."""
    probs = 1 / (1 + np.exp(-log_odds))
    residuals = labels - probs
    hessians = probs * (1 - probs)
    if not depth or not len(labels):
        return np.full(len(labels), residuals.sum() / (hessians.sum() + 2))

    def get_leaf_masks(thresholds):
        leaf_ids = (bins > thresholds) @ 2 ** np.arange(len(thresholds))
        return [leaf_ids == leaf_id for leaf_id in range(2 ** len(thresholds))]

    def compute_gain(thresholds):
        return sum(
            residuals[mask].sum() ** 2 / (hessians[mask].sum() + 2)
            for mask in get_leaf_masks(thresholds)
        )

    steps = np.empty(len(labels))
    candidate_splits = product(*map(range, bins.min(axis=0), bins.max(axis=0)))
    for mask in get_leaf_masks(
        max(candidate_splits, key=compute_gain, default=bins[0])
    ):
        steps[mask] = reference_tree(
            bins[mask], labels[mask], log_odds[mask], depth - 1
        )
    return steps


def test_additive_model_matches_row_level_reference_boosting():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(640, 3))
    labels = (
        features[:, 0] * features[:, 1] + features[:, 2] / 2 > rng.normal(0, 0.3, 640)
    ).astype(float)
    bins = features.argsort(axis=0).argsort(axis=0) // 10
    log_odds = np.full(640, np.log((labels.sum() + 1) / (641 - labels.sum())))
    for feature in [0, 1, 2] * 4:
        log_odds += 0.3 * reference_tree(bins[:, [feature]], labels, log_odds, 2)
    residuals = labels - 1 / (1 + np.exp(-log_odds))
    coarse_pair_bins = (bins[:, pair] // 4 for pair in combinations(range(3), 2))
    best_pair_bins = max(
        coarse_pair_bins,
        key=lambda pair_bins: reference_tree(pair_bins, labels, log_odds, 1)
        @ residuals,
    )
    for _ in range(2):
        log_odds += 0.3 * reference_tree(best_pair_bins, labels, log_odds, 1)
    model = fit_additive_model(features, labels, n_pairs=1, cycles=4, rate=0.3)
    assert model.probabilities(features) == approx(1 / (1 + np.exp(-log_odds)))


def test_scores_match_sigmoid_of_summed_table_lookups(spark, sample_dir):
    docs = create_dataframe(spark, read_rows(sample_dir, "documents"))
    model = fit_quality_classifier(
        docs, create_dataframe(spark, read_rows(sample_dir, "labels"), "labels")
    )
    for row in with_quality_score(docs, model).collect():
        features = quality_classifier._extract_features(
            pa.array([row.text], pa.string())
        )[0]
        bins = [(value > edges).sum() for value, edges in zip(features, model.edges)]
        log_odds = model.intercept
        for term, table in model.tables.items():
            log_odds += (
                table[bins[term[0]]]
                if len(term) == 1
                else table[bins[term[0]] // 4, bins[term[1]] // 4]
            )
        assert row.score == approx(1 / (1 + np.exp(-log_odds)))


def test_main_effect_fits_interval_but_xor_requires_pairwise_interaction():
    features = np.random.default_rng(0).normal(size=(6000, 4))

    def fit_and_evaluate(labels, n_pairs):
        model = fit_additive_model(
            features[:4000], labels[:4000].astype(float), n_pairs, cycles=60, rate=0.1
        )
        return (
            np.mean((model.probabilities(features[4000:]) >= 0.5) == labels[4000:]),
            list(model.tables)[4:],
        )

    assert fit_and_evaluate(np.abs(features[:, 2]) < 0.7, 0)[0] > 0.97
    xor_labels = (features[:, 1] > 0) != (features[:, 3] > 0)
    assert fit_and_evaluate(xor_labels, 0)[0] < 0.6
    accuracy, pairs = fit_and_evaluate(xor_labels, 1)
    assert accuracy > 0.95 and pairs == [(1, 3)]


def test_handles_edge_case_documents_and_labels(spark):
    rng = random.Random(0)
    clean_texts = [generate_text(rng, rng.randrange(50, 900)) for _ in range(60)]
    low_quality_texts = [
        text.upper().replace(" ", "!! ") for text in clean_texts[:40]
    ] + [None, ""] * 5
    rows = list(enumerate(clean_texts + low_quality_texts))
    labels = [(doc_id, int(doc_id < 60)) for doc_id, _ in rows] + [
        (0, 0),
        (1, None),
        (None, 0),
        (999, 0),
    ]
    model = fit_quality_classifier(
        create_dataframe(spark, rows + rows[:5]),
        create_dataframe(spark, labels, "labels"),
        max_examples=100,
    )

    text_with_noisy_suffix = clean_texts[2] + " " + " ".join(low_quality_texts[:40]) * 5
    texts = [clean_texts[2], clean_texts[2], text_with_noisy_suffix, *EDGE_CASE_TEXTS]
    docs = with_conflicting_columns(
        create_dataframe(spark, [(None, text) for text in texts]), "score", "row"
    )
    scored = with_quality_score(docs, model).collect()
    assert [row.predicted for row in scored[:5]] == [1, 1, 0, 0, 0] and scored[
        3
    ].score == scored[4].score
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    expected = [
        row for row, scored_row in zip(docs.collect(), scored) if scored_row.predicted
    ]
    assert drop_low_quality(docs, model).collect() == expected


def test_scores_default_to_one_half_without_labels(spark):
    docs = create_dataframe(spark, list(enumerate(EDGE_CASE_TEXTS)))
    model = fit_quality_classifier(docs, create_dataframe(spark, [], "labels"))
    assert {
        (row.score, row.predicted) for row in with_quality_score(docs, model).collect()
    } == {(0.5, 1)}


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, larger_dir, tmp_path
):
    labels = dict(read_rows(larger_dir, "labels"))
    true_labels = {
        doc_id: label
        for doc_id, label in labels.items()
        if zlib.crc32(b"%d" % doc_id) % 3 == 1
    }
    flipped_labels = list(
        (labels | {doc_id: 1 - label for doc_id, label in true_labels.items()}).items()
    )
    flipped_dir = write_tables(
        tmp_path, documents=read_rows(larger_dir, "documents"), labels=flipped_labels
    )
    result = sorted(queries.quality_scores(spark, larger_dir).collect())
    assert result == sorted(queries.quality_scores(spark, flipped_dir).collect())
    is_correct = [
        row.held_out and row.predicted == true_labels[row.doc_id]
        for row in result
        if row.doc_id in true_labels
    ]
    assert np.mean(is_correct) > 0.95
