"""Byte-level BPE encoding and decoding, with long texts encoded in parallel by tree concatenation."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcast.llm.batches import to_list_array, with_kernel_columns
from viewcast.llm.kernels.byte_pairs import Vocabulary
from viewcast.sources.workspace import materialize


def load_vocabulary(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> Vocabulary:
    """Load a tokenizer file from ``directory`` (default ``$TOKENIZER_DIR``).

    The vocabulary is shipped to executors in the task closure.
    """
    return Vocabulary.from_json(
        Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, task_bytes: int = 65_536
) -> DataFrame:
    """Add an ``ids`` column with the token ids of ``text``, identical to encoding the whole text in a single pass.

    Texts longer than ``task_bytes`` are recursively bisected, at any character boundary, until every part fits. The
    parts are shuffled, encoded in parallel and merged pairwise by :meth:`Vocabulary.join`. Shorter texts use the same
    merge tree within the task that reads them, without a shuffle.

    Null or empty text produces no tokens. Every row is returned, but duplicate long texts are encoded only once.
    An existing ``ids`` column is replaced. Empty input returns an empty DataFrame.
    """

    def encode_texts(texts: pa.Array) -> dict:
        return _to_ids_column(
            [vocabulary.encode(text or "") for text in texts.to_pylist()]
        )

    def split_texts(texts: pa.Array) -> dict:
        return {"parts": [_bisect_text(text, task_bytes) for text in texts.to_pylist()]}

    def join_parts(part_lists: pa.Array) -> dict:
        return _to_ids_column(
            [
                vocabulary.join_all([part.values.to_numpy() for part in parts])
                for parts in part_lists
            ]
        )

    is_long = F.coalesce(F.octet_length("text"), F.lit(0)) > task_bytes
    docs = docs.drop("ids")
    long_docs = docs.filter(is_long).select(
        F.sha2("text", 256).alias("digest"), F.struct("*").alias("row")
    )
    long_docs = materialize(long_docs, "long-texts")
    parts = with_kernel_columns(
        long_docs, split_texts, "parts array<string>", "row.text"
    )
    parts = parts.select(
        "digest", F.posexplode_outer("parts").alias("position", "part")
    ).distinct()
    parts = with_kernel_columns(parts, encode_texts, "ids array<int>", "part")
    sorted_parts = parts.groupBy("digest").agg(
        F.sort_array(F.collect_list(F.struct("position", "ids"))).alias("parts")
    )
    merged = with_kernel_columns(
        sorted_parts, join_parts, "ids array<int>", "parts.ids"
    )
    short_docs = with_kernel_columns(
        docs.filter(~is_long), encode_texts, "ids array<int>", "text"
    )
    return short_docs.union(
        long_docs.join(merged.select("digest", "ids"), "digest").select("row.*", "ids")
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the text of ``ids``, including special tokens.

    Null or empty lists decode to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    Rows are decoded independently. An existing ``decoded`` column is replaced. Empty input returns an empty DataFrame.
    """

    def decode_ids(ids: pa.Array) -> dict:
        return {"decoded": vocabulary.decode(ids)}

    return with_kernel_columns(df, decode_ids, "decoded string", "ids")


def _bisect_text(text: str, max_bytes: int) -> list[str]:
    if len(text) < 2 or len(text.encode()) <= max_bytes:
        return [text]
    return _bisect_text(text[: len(text) // 2], max_bytes) + _bisect_text(
        text[len(text) // 2 :], max_bytes
    )


def _to_ids_column(encoded: list[np.ndarray]) -> dict:
    return {
        "ids": to_list_array(np.concatenate(encoded), [len(ids) for ids in encoded])
    }
