import math
import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pytest import approx
from tests.llm.corpus import create_dataframe, generate_text, read_rows, split_words
from tests.plan_log import recorded_plans
from viewcast.llm import batches, kneser_ney, queries
from viewcast.llm.gram_counts import GramCounter
from viewcast.llm.kernels.hash_arrays import open_tables, serialize_shard, get_shard_ids
from viewcast.llm.kernels.tallies import compress_blocks, decompress_block, summed
from viewcast.llm.kneser_ney import fit_kneser_ney, with_perplexity

START, END = " start", " end"


class ReferenceKneserNey:
    """Dictionary-based reference implementation of modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order, self.levels = order, {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.tokens = Counter(ngram[-1] for ngram in counts.elements())
        for ngram_size in range(order, 0, -1):
            n = Counter(counts.values())
            y = n[1] / max(n[1] + 2 * n[2], 1)
            discounts = [
                k - (k + 1) * y * n[k + 1] / n[k] if n[k] else 0 for k in (1, 2, 3)
            ]
            discounts = [0, *(discounts if min(discounts) > 0 else (0.5, 1, 1.5))]
            totals = Counter()
            backoff_mass = defaultdict(float)
            for ngram, count in counts.items():
                totals[ngram[:-1]] += count
                backoff_mass[ngram[:-1]] += discounts[min(count, 3)]
            self.levels[ngram_size] = counts, discounts, totals, backoff_mass
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        tokens = [START] * (self.order - 1) + split_words(text, lower=True) + [END]
        return list(zip(*(tokens[shift:] for shift in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.tokens) + 1)
        (counts, discounts, totals, backoff_mass), backoff_prob = self.levels[
            len(ngram)
        ], self.probability(ngram[1:])
        if not totals[ngram[:-1]]:
            return backoff_prob
        return (
            counts[ngram]
            - discounts[min(counts[ngram], 3)]
            + backoff_mass[ngram[:-1]] * backoff_prob
        ) / totals[ngram[:-1]]

    def scores(self, text):
        counts = [self.tokens[ngram[-1]] for ngram in self.grams(text)]
        total = self.tokens.total()
        base_score = sum(
            math.log10((count + 1) / (total + len(self.tokens) + 1)) for count in counts
        )
        score = sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))
        perplexity = 10 ** (-score / len(counts))
        return approx(
            (
                len(counts),
                np.count_nonzero(counts),
                total,
                base_score,
                score,
                perplexity,
            ),
            rel=1e-9,
        )


def get_score_metrics(row):
    return (
        row.n_tokens,
        row.n_known,
        row.train_tokens,
        row.base_score,
        row.score,
        row.perplexity,
    )


def test_sample_scores_match_reference_fitted_on_training_split(spark, sample_dir):
    texts = {doc_id: text for doc_id, text, *_ in read_rows(sample_dir, "documents")}
    held_out_ids = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    reference = ReferenceKneserNey(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 3
    )
    rows = queries.language_model_scores(spark, sample_dir).collect()
    result = {row.doc_id: (row.held_out, get_score_metrics(row)) for row in rows}
    assert result == {
        doc_id: (doc_id in held_out_ids, reference.scores(text))
        for doc_id, text in texts.items()
    }


def test_probabilities_sum_to_one_when_spark_distributes_model_files(
    spark, monkeypatch
):
    monkeypatch.setattr(kneser_ney.MappedTables, "is_mounted", False)
    rng = random.Random(0)
    text = " ".join(
        rng.choices("abcdefghijklmnop", weights=[2**-n for n in range(16)], k=500)
    )
    docs = create_dataframe(spark, [(1, text)])
    model = fit_kneser_ney(docs)
    assert get_score_metrics(
        with_perplexity(docs, model).first()
    ) == ReferenceKneserNey([text], 3).scores(text)
    ids = sorted(
        {
            0,
            *kneser_ney._lookup_tokens(
                model.vocabulary, kneser_ney._hash_tokens(pa.array([text]))[0]
            )[1],
        }
    )
    for context in ([], ids[:1], ids[1:3], ids[3:1:-1]):
        sentences = np.array(
            [[kneser_ney.START_ID] * 2 + context + [token] for token in ids]
        )
        assert model.probabilities(sentences.ravel()).reshape(len(ids), -1)[
            :, -1
        ].sum() == approx(1)
    assert (
        with_perplexity(docs, model).first().n_known == 501
    ), "a model that is mapped here can still be sent"


def test_missing_or_truncated_model_files_raise(spark, tmp_path):
    text = generate_text(random.Random(0), 400)
    docs = create_dataframe(spark, [(1, text)])
    model = fit_kneser_ney(docs, order=2, folder=str(tmp_path / "model #1 at 100%"))
    assert get_score_metrics(
        with_perplexity(docs, model).first()
    ) == ReferenceKneserNey([text], 2).scores(text)

    def assert_scoring_fails(corrupt_model, message):
        with pytest.raises(PythonException, match=message):
            with_perplexity(docs, corrupt_model).collect()

    assert_scoring_fails(
        replace(
            model,
            vocabulary=replace(model.vocabulary, folder=f"file:{tmp_path}/absent"),
        ),
        "absent",
    )
    shard_path = Path(model.grams.folder.removeprefix("file:"), min(model.grams.files))
    shard_path.write_bytes(shard_path.read_bytes()[:-9])
    assert_scoring_fails(model, "but was written with")
    shard_path.unlink()
    assert_scoring_fails(model, "FileNotFoundError")


def test_fit_scans_texts_twice_and_merges_each_order_once(spark):
    with recorded_plans() as plans:
        fit_kneser_ney(create_dataframe(spark, [(1, "a b c")]), order=3)
    assert (
        "".join(plans).count("send_blocks(text") == 2
        and "".join(plans).count("_merge_shard(") == 1 + 3
    )


def test_model_fitted_on_empty_corpus_gives_perplexity_one(spark):
    model = fit_kneser_ney(create_dataframe(spark, []))
    assert get_score_metrics(
        with_perplexity(create_dataframe(spark, [(1, "a b")]), model).first()
    ) == (3, 0, 0, 0, 0, 1)


def test_counts_are_aggregated_across_multiple_shuffle_rounds(spark):
    counter = GramCounter(width=2, shard_bits=3, fan_out_bits=1)

    def generate_partial_counts(batches):
        for batch in batches:
            ids = batch["id"].to_numpy().astype(np.uint64)
            yield np.array([ids % 7 << 40, ids % 11, ids])

    blocks = counter.count(spark.range(5000), generate_partial_counts).collect()
    result = [entry for (block,) in blocks for entry in zip(*decompress_block(block))]
    assert sorted(result) == sorted(
        (n % 7 << 40, n % 11, sum(range(n, 5000, 77))) for n in range(77)
    )


@pytest.mark.parametrize(
    "bits", [(64,), (3, 3, 3), (24, 23, 23), (1, 32, 32), (40, 40, 40), (0, 0)]
)
def test_sum_by_key_and_compression_round_trip_for_any_key_width(bits):
    rng = random.Random(0)
    keys = [
        tuple(rng.getrandbits(rng.choice([n // 2, n])) for n in bits)
        for _ in range(300)
    ]
    entries = [
        (*key, rng.choice([1, 1, 2, 2**40])) for key in rng.choices(keys, k=2000)
    ]
    expected = Counter()
    for *key, count in entries:
        expected[tuple(key)] += count
    aggregated = summed(
        list(part) for part in np.hsplit(np.array(entries, np.uint64).T, 2)
    )
    blocks = compress_blocks(aggregated, np.arange(0, len(expected), 50))
    assert [
        entry for block in blocks for entry in zip(*decompress_block(block))
    ] == sorted((*key, count) for key, count in expected.items())


@pytest.mark.parametrize(
    ("n_keys", "shard_bits"), [(1, 0), (5, 3), (200_000, 2), (3000, 10)]
)
def test_hash_array_lookup_finds_only_stored_keys(tmp_path, n_keys, shard_bits):
    rng = np.random.default_rng(0)
    keys, missing_keys = rng.integers(2**64, size=(2, n_keys), dtype=np.uint64)
    rows = rng.integers(1, 30, (n_keys, 2))
    shards = get_shard_ids(keys, shard_bits)
    for shard in set(shards):
        content = serialize_shard(
            4, keys[shards == shard], rows[shards == shard].T, shard_bits
        )
        (tmp_path / f"part-{shard}").write_bytes(content + b"\n")
    table = open_tables(
        str(tmp_path),
        {file.name: file.stat().st_size for file in tmp_path.iterdir()},
        shard_bits,
    )[4]
    boundary_keys = np.array([0, 2**64 - 1], np.uint64)
    assert (table.look_up(keys) == rows.T).all() and not table.look_up(
        np.append(missing_keys, boundary_keys)
    ).any()
