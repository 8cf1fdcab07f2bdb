import random
import shutil

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import EDGE_CASE_TEXTS, create_dataframe, generate_text
from viewcast.llm.kernels import gru
from viewcast.llm.kernels.additive_model import fit_additive_model
from viewcast.llm.kneser_ney import fit_kneser_ney, with_perplexity
from viewcast.llm.language_id import LanguageIdentifier
from viewcast.llm.model_store import load_model, save_model


def test_language_identifier_round_trips_and_is_not_overwritten(spark, tmp_path):
    identifier = LanguageIdentifier(
        ("aa", "ша"), gru.init_network(2, 4, np.random.default_rng(0))
    )
    save_model(spark, identifier, str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        save_model(spark, identifier, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert loaded.languages == identifier.languages
    for actual, expected in zip(loaded.network, identifier.network):
        np.testing.assert_array_equal(actual, expected, strict=True)


@pytest.mark.parametrize("n_examples", [0, 300])
def test_additive_model_round_trip_preserves_scores(spark, tmp_path, n_examples):
    features = np.random.default_rng(0).normal(size=(300, 3))
    labels = (features[:, 0] * features[:, 1] > 0).astype(float)
    model = fit_additive_model(
        features[:n_examples], labels[:n_examples], n_pairs=2, cycles=4, rate=0.3
    )
    save_model(spark, model, str(tmp_path))
    assert np.array_equal(
        load_model(spark, str(tmp_path)).probabilities(features),
        model.probabilities(features),
    )


def test_language_model_loaded_from_copied_directory_preserves_scores(spark, tmp_path):
    docs = create_dataframe(
        spark, list(enumerate([generate_text(random.Random(0), 500), *EDGE_CASE_TEXTS]))
    ).coalesce(1)
    original_dir = str(tmp_path / "first")
    copy_dir = str(tmp_path / "second")
    model = fit_kneser_ney(docs, order=2, folder=original_dir)
    with pytest.raises(ValueError, match="not fitted into"):
        save_model(spark, model, copy_dir)
    save_model(spark, model, original_dir)
    loaded = load_model(spark, shutil.copytree(original_dir, copy_dir))
    assert copy_dir in loaded.grams.folder
    assert (
        with_perplexity(docs, loaded).collect()
        == with_perplexity(docs, model).collect()
    )
