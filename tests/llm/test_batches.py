from itertools import groupby

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from viewcast.llm import bpe
from viewcast.llm.batches import iter_chunks, rebatch_by_key


def test_chunks_respect_size_limit_without_splitting_texts():
    texts = ["short", None, "long" * 500, "", *["some words"] * 100]
    chunks = list(iter_chunks(pa.array(texts), 200))
    assert pa.concat_arrays(chunks).to_pylist() == texts
    assert all(chunk.nbytes <= 200 or len(chunk) == 1 for chunk in chunks)


def test_decode_respects_array_slice_bounds():
    vocabulary = bpe.load_vocabulary()
    ids = pa.array(
        [[1] * 10, vocabulary.encode("a piece"), None, [], [2] * 10],
        pa.list_(pa.int32()),
    )
    assert vocabulary.decode(ids[1:4]) == ["a piece", "", ""]


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.integers(-5, 5), max_size=40).map(sorted),
    st.integers(1, 9),
    st.integers(1, 9),
)
def test_rebatch_keeps_each_key_in_one_batch(keys, batch_rows, min_rows):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_rows)
    expected = [[]]
    for _, group in groupby(keys):
        if len(expected[-1]) >= min_rows:
            expected.append([])
        expected[-1] += group
    assert [
        group["key"].to_pylist() for group in rebatch_by_key(batches, "key", min_rows)
    ] == list(filter(None, expected))
