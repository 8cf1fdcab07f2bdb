"""Persist fitted models to any storage that Spark can write to, so they can be reused across runs.

Each model is serialized as one line of JSON in ``<folder>/description``. Loading never executes code from storage.
"""

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from viewcast.llm.kernels.additive_model import AdditiveModel
from viewcast.llm.kernels.gru import Network
from viewcast.llm.kneser_ney import KneserNeyModel, MappedTables
from viewcast.llm.language_id import LanguageIdentifier
from viewcast.llm.scratch import qualify_path

Model = AdditiveModel | KneserNeyModel | LanguageIdentifier


def save_model(spark: SparkSession, model: Model, model_dir: str) -> None:
    """Save a model to ``model_dir``, which must not already contain one. The whole directory can be moved afterwards.

    The arrays of a Kneser-Ney model are not copied, so they must have been written to ``model_dir`` during fitting.
    """
    model_json = json.dumps(
        _serialize_model(model, qualify_path(spark, model_dir)),
        default=np.ndarray.tolist,
    )
    spark.createDataFrame(pa.table({"line": [model_json]})).write.text(
        f"{model_dir}/description"
    )


def load_model(spark: SparkSession, model_dir: str) -> Model:
    """Load the model saved in ``model_dir``. It produces exactly the same results as the original."""
    match json.loads(spark.read.text(f"{model_dir}/description").first().value):
        case {
            "kind": "language identifier",
            "languages": languages,
            "network": network,
        }:
            return LanguageIdentifier(
                tuple(languages),
                Network(*(np.array(param, np.float32) for param in network)),
            )
        case {
            "kind": "additive model",
            "edges": edges,
            "intercept": intercept,
            "tables": tables,
        }:
            tables_by_term = {tuple(term): np.array(table) for term, table in tables}
            return AdditiveModel(
                [np.array(bounds) for bounds in edges], intercept, tables_by_term
            )
        case {
            "kind": "kneser-ney",
            "order": order,
            "shard_bits": shard_bits,
            "files": files,
        }:
            base_path = qualify_path(spark, model_dir)
            tables = (
                MappedTables(f"{base_path}/{name}", sizes, shard_bits).shared_with(
                    spark
                )
                for name, sizes in files
            )
            return KneserNeyModel(order, *tables)
    raise ValueError(f"{model_dir} holds no known kind of model")


def _serialize_model(model: Model, model_dir: str) -> dict:
    match model:
        case LanguageIdentifier(languages, network):
            return {
                "kind": "language identifier",
                "languages": languages,
                "network": network,
            }
        case AdditiveModel(edges, intercept, tables):
            return {
                "kind": "additive model",
                "edges": edges,
                "intercept": intercept,
                "tables": list(tables.items()),
            }
        case KneserNeyModel(order, vocabulary, ngrams):
            if vocabulary.folder.rpartition("/")[0] != model_dir:
                raise ValueError(f"the model was not fitted into {model_dir}")
            files = [
                (table.folder.rpartition("/")[2], table.files)
                for table in (vocabulary, ngrams)
            ]
            return {
                "kind": "kneser-ney",
                "order": order,
                "shard_bits": vocabulary.shard_bits,
                "files": files,
            }
    raise TypeError(f"{type(model).__name__} is not a model")
