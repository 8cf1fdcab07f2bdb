import hashlib
import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from viewcast.llm import bpe, queries

FRAGMENTS = [*"'s \n\t\u00a0a7!=é漢😀", "ll", "re", "the", "<|endoftext|>", "<|"]
REPEAT_COUNTS = [1, 1, 1, 2, 3, 301]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    runs=st.lists(
        st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from(REPEAT_COUNTS)),
        min_size=20,
        max_size=200,
    ),
    leaf_chars=st.integers(3, 400),
)
def test_tree_encoding_matches_single_pass_for_any_leaf_size(
    vocabulary, library, runs, leaf_chars
):
    text = "".join(fragment * count for fragment, count in runs)[: 40 * leaf_chars]
    assert vocabulary.encode(text, leaf_chars).tolist() == library.encode(text).ids


@pytest.mark.parametrize(
    "text",
    [
        "b" + "a" * 100_001,
        "x" + " " * 1_100_000 + "y",
        "\n" * 120_002 + "<|endoftext|>",
        "\n" * 120_002 + "a",
        "0" * 50_001,
    ],
    ids=[
        "letters",
        "spaces",
        "lines before a special token",
        "lines before a word",
        "digits",
    ],
)
def test_windows_expand_across_long_character_runs(vocabulary, library, text):
    expected = library.encode(text).ids
    assert vocabulary.encode(text).tolist() == expected
    assert vocabulary.encode(text, leaf_chars=len(text)).tolist() == expected


def test_encode_matches_reference_across_unicode_scripts(vocabulary, library):
    text = "".join(
        f"{chr(codepoint)}'s "
        for codepoint in range(0, 0x32400, 3)
        if not 0xD800 <= codepoint < 0xE000
    )
    assert vocabulary.encode(text).tolist() == library.encode(text).ids


def test_decode_matches_reference_for_arbitrary_ids(vocabulary, library):
    rng = random.Random(0)
    id_lists = [
        [rng.choice([rng.randrange(256), rng.randrange(50_300)]) for _ in range(n)]
        for n in range(200)
    ]
    assert vocabulary.decode(pa.array(id_lists)[3:]) == library.decode_batch(
        id_lists[3:], skip_special_tokens=False
    )
    assert vocabulary.decode(pa.array([None, [None, 64, -1], [50_256]])) == [
        "",
        "a",
        "<|endoftext|>",
    ]


def test_chunked_encoding_round_trips_long_texts(spark, vocabulary, library):
    long_text = generate_text(random.Random(1), 30_000, "cc")
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a" * 5001, long_text, long_text]),
        (None, long_text),
        (0, None),
    ]
    docs = with_conflicting_columns(
        create_dataframe(spark, rows), "ids", "decoded", "digest", "row", "a.b"
    )
    result = bpe.decode(
        bpe.encode(docs, vocabulary, task_bytes=1000), vocabulary
    ).collect()
    assert sorted((row[:2] for row in result), key=repr) == sorted(rows, key=repr)
    for row in result:
        assert row.ids == library.encode(row.text or "").ids and row.decoded == (
            row.text or ""
        )
        assert row.digest == row.row == row["a.b"] == "extra"


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary("word_bpe_49k.json")


def test_round_trip_digests_match_reference_on_sample(spark, sample_dir, library):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = {
        doc_id: (library.encode(text).ids, text)
        for doc_id, text, *_ in read_rows(sample_dir, "documents")
    }
    assert sorted(queries.bpe_round_trip(spark, sample_dir).collect()) == [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        for doc_id, (ids, text) in sorted(encoded.items())
    ]
