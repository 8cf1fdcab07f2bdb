import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_dataframe,
    generate_text,
    read_rows,
    with_conflicting_columns,
    write_tables,
)
from viewcast.llm import queries
from viewcast.llm.kernels import gru
from viewcast.llm.kernels.label_runs import majority_runs
from viewcast.llm.language_id import (
    LanguageIdentifier,
    fit_language_identifier,
    with_language,
    with_language_spans,
)


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(0)
    rows = [
        (0, generate_text(rng, 100, lang), lang)
        for lang in SYLLABLES
        for _ in range(20)
    ]
    rows += [(1, "unlabelled", None), (2, None, "xx"), (3, "123", "yy")]
    return fit_language_identifier(create_dataframe(spark, rows), steps=120)


def reference_probabilities(network, symbols):
    """Compute label probabilities by running the bidirectional GRU byte by byte in double precision."""
    logits = np.tile(network.bias.T.astype(float), (len(symbols), 1))
    for direction, positions in enumerate(
        [range(len(symbols)), reversed(range(len(symbols)))]
    ):
        state = np.zeros(network.recurrent.shape[-1])
        for pos in positions:
            input_proj = network.inputs[direction, :, symbols[pos]]
            hidden_proj = state @ network.recurrent[direction]
            update, reset = (1 + np.tanh(input_proj[:2] + hidden_proj[:2])) / 2
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            logits[pos] += network.outputs[direction] @ state
    return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(param.astype(float) for param in gru.init_network(3, 4, rng))
    )
    windows, labels = rng.integers(3, size=(2, 7, 5))
    windows[4:, :2] = gru.BOUNDARY_SYMBOL

    def compute_loss():
        target_probs = [
            reference_probabilities(network, window)[range(7), targets]
            for window, targets in zip(windows.T, labels.T)
        ]
        return -np.log(target_probs)[windows.T != gru.BOUNDARY_SYMBOL].mean()

    for weights, gradient in zip(
        network, gru.compute_gradients(network, windows, labels)
    ):
        perturbation = 1e-6 * rng.normal(size=weights.shape)
        loss_before = compute_loss()
        weights += perturbation
        assert compute_loss() - loss_before == approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_context_is_bidirectional_and_stops_at_boundaries():
    network = gru.init_network(2, 4, np.random.default_rng(0))

    def score_byte_two(*symbols):
        return gru.label_probabilities(network, np.array(symbols), 0)[
            0, symbols.index(2)
        ]

    assert score_byte_two(1, 2, 3) == score_byte_two(
        7, gru.BOUNDARY_SYMBOL, 1, 2, 3, gru.BOUNDARY_SYMBOL, 8
    )
    assert score_byte_two(9, 2, 3) != score_byte_two(1, 2, 3) != score_byte_two(1, 2, 9)


def test_non_decaying_hidden_state_propagates_across_all_lanes():
    network = gru.init_network(2, 4, np.random.default_rng(0))
    network.inputs[:, 0, 0] = -1000
    symbols = np.array([5, *[0] * 3000, 9, gru.BOUNDARY_SYMBOL, 7, *[0] * 1000])
    actual = gru.label_probabilities(network, symbols, 1e-3).T
    assert actual[:3002] == approx(
        reference_probabilities(network, symbols[:3002]), abs=1e-6
    )
    assert actual[3003:] == approx(
        reference_probabilities(network, symbols[3003:]), abs=1e-6
    )


def test_scores_match_reference_forward_pass_over_full_text(spark, identifier):
    rng = random.Random(5)
    texts = [
        generate_text(rng, n_words, lang)
        for lang in SYLLABLES
        for n_words in (1, 30, 400)
    ]
    texts += [texts[2] + " 0123" * 300 + texts[8], "😀 x"]
    rows = with_language(
        create_dataframe(spark, list(enumerate(texts))).coalesce(1), identifier
    ).collect()
    for row in rows:
        mean_probs = reference_probabilities(
            identifier.network, row.text.encode()
        ).mean(axis=0)
        assert (row.lang_pred, row.score) == (
            identifier.languages[mean_probs.argmax()],
            approx(mean_probs.max(), abs=1e-4),
        )


def test_ties_resolve_to_first_language(spark):
    network = gru.init_network(3, 4, np.random.default_rng(0))
    network.outputs[:], network.bias[0] = 0, -100
    row = with_language(
        create_dataframe(spark, [(1, "text")]),
        LanguageIdentifier(("aa", "bb", "cc"), network),
    ).first()
    assert (row.lang_pred, row.score) == ("bb", 0.5)


def test_duplicate_texts_do_not_change_model(spark):
    rng = random.Random(6)
    rows = [
        (0, generate_text(rng, 30, lang), lang)
        for lang in ("aa", "bb")
        for _ in range(150)
    ]
    first_sampled = tuple(
        create_dataframe(spark, rows).orderBy(F.xxhash64("text")).first()
    )
    baseline_model, model_with_duplicates = (
        fit_language_identifier(
            create_dataframe(spark, rows + [first_sampled] * n).repartition(3),
            per_language=20,
            steps=3,
        )
        for n in (0, 5000)
    )
    assert all(
        np.array_equal(a, b)
        for a, b in zip(baseline_model.network, model_with_duplicates.network)
    )


def test_distinguishes_languages_with_same_alphabet_by_letter_order(spark, identifier):
    rng = random.Random(1)
    docs = create_dataframe(
        spark,
        [
            (0, generate_text(rng, n, lang), lang)
            for lang in SYLLABLES
            for n in (8, 40, 300)
        ],
    )
    assert identifier.languages == ("aa", "bb", "cc")
    assert all(
        row.lang_pred == row.lang and 0.7 < row.score <= 1
        for row in with_language(docs, identifier).collect()
    )


def test_long_text_is_not_truncated(spark, identifier):
    rng = random.Random(2)
    row = with_language(
        create_dataframe(
            spark,
            [(0, generate_text(rng, 15_000, "aa") + generate_text(rng, 35_000, "bb"))],
        ),
        identifier,
    ).first()
    assert (row.lang_pred, row.lang_share) == ("bb", approx(0.7, abs=0.03))


def test_runs_match_sliding_window_majority_vote():
    rng = random.Random(3)
    for size, radius in ((1, 3), (7, 0), (200, 4), (50, 80)):
        labels = rng.choices(range(3), k=size)
        expected = [
            max(range(3), key=labels[max(pos - radius, 0) : pos + radius + 1].count)
            for pos in range(size)
        ]
        runs = majority_runs(np.array(labels), radius)
        assert [
            label for label, start, end, _ in runs for _ in range(start, end)
        ] == expected
        assert all(
            share == labels[start:end].count(label) / (end - start)
            for label, start, end, share in runs
        )


def test_spans_detect_language_changes_and_cover_full_text(spark, identifier):
    rng = random.Random(4)
    segments = [
        generate_text(rng, n_words, lang)
        for n_words, lang in ((9000, "cc"), (80, "aa"), (300, "bb"))
    ]
    docs = with_conflicting_columns(
        create_dataframe(
            spark, list(enumerate(["".join(segments), *EDGE_CASE_TEXTS * 2]))
        ),
        "lang_spans",
    )
    multilingual_row, *edge_case_rows = sorted(
        with_language_spans(docs, identifier).collect()
    )
    assert [span.lang for span in multilingual_row.lang_spans] == ["cc", "aa", "bb"]
    assert [span.end for span in multilingual_row.lang_spans] == approx(
        np.cumsum([len(segment) for segment in segments]), abs=64
    )
    for row in (multilingual_row, *edge_case_rows):
        has_letter = any(character.isalpha() for character in row.text or "")
        assert "".join(row.text[span.start : span.end] for span in row.lang_spans) == (
            row.text if has_letter else ""
        )
    assert with_language_spans(docs.limit(0), identifier).collect() == []


def test_handles_edge_case_rows(spark, identifier):
    docs = with_conflicting_columns(
        create_dataframe(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]),
        "score",
        "lang_pred",
    )
    result = with_language(docs, identifier).collect()
    assert len(result) == 2 * len(EDGE_CASE_TEXTS)
    for row in result:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert (row.lang_pred != "und") == (row.score > 0) == has_letter
    assert {
        row.lang_pred
        for row in with_language(docs, fit_language_identifier(docs)).collect()
    } == {"und"}


def test_held_out_predictions_are_accurate_with_masked_labels(
    spark, larger_dir, tmp_path
):
    docs = read_rows(larger_dir, "documents")
    true_labels = {
        doc_id: lang
        for doc_id, _, lang, *_ in docs
        if zlib.crc32(b"%d" % doc_id) % 5 == 0
    }
    masked_docs = [
        (doc_id, text, "hidden" if doc_id in true_labels else lang)
        for doc_id, text, lang, *_ in docs
    ]
    result = (
        queries.language_predictions(
            spark, write_tables(tmp_path, documents=masked_docs)
        )
        .filter("held_out")
        .collect()
    )
    assert {row.doc_id for row in result} == set(true_labels)
    assert np.mean([row.lang_pred == true_labels[row.doc_id] for row in result]) > 0.97
