"""Hand texts to Python kernels in pieces of bounded size, whatever the size of the session's Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import viewcast

# Kernels travel with their tasks, so executors do not need this package.
cloudpickle.register_pickle_by_value(viewcast)

# A text kernel works in some thirty times the size of its input, and is fastest while that stays in the CPU cache.
MAX_CHUNK_BYTES = 3 << 19

Kernel = Callable[..., Mapping[str, np.ndarray | pa.Array | list]]


def with_kernel_columns(
    frame: DataFrame, kernel: Kernel, fields: str, column: Column | str
) -> DataFrame:
    """Add the ``fields`` that ``kernel`` computes from :func:`pieces` of a ``column``, replacing any of those names.

    The frame's other columns stay in the JVM.
    """
    result_type = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_type(result_type))

    def as_struct(results: Mapping) -> pa.Array:
        converted = [
            pa.array(results[field.name], field.type) for field in arrow_fields
        ]
        return pa.StructArray.from_arrays(converted, fields=arrow_fields)

    def run(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [as_struct(kernel(piece)) for piece in iter_chunks(values)]
        )

    run.__name__ = kernel.__name__
    result = F.arrow_udf(run, result_type)(column)
    return frame.withColumns({name: result[name] for name in result_type.names})


def iter_chunks(values: pa.Array, most_bytes: int | None = None) -> Iterator[pa.Array]:
    """The array in consecutive parts of one value or at most ``most_bytes``, by default ``PIECE_BYTES``."""
    if len(values) < 2 or values.nbytes <= (most_bytes or MAX_CHUNK_BYTES):
        yield values
    else:
        yield from iter_chunks(values[: len(values) // 2], most_bytes)
        yield from iter_chunks(values[len(values) // 2 :], most_bytes)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, least_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by the integer ``key`` anew, wherever it changes after ``least_rows`` rows."""
    pending, n_pending = [], 0
    for batch in filter(len, batches):
        keys, start = batch[key].to_numpy(), 0
        before = pending[-1][key][-1].as_py() if pending else keys[0]
        for cut in np.flatnonzero(np.diff(keys, prepend=before)).tolist():
            if n_pending + cut - start >= least_rows:
                yield pa.concat_batches([*pending, batch[start:cut]])
                pending, n_pending, start = [], 0, cut
        pending.append(batch[start:])
        n_pending += len(batch) - start
    if pending:
        yield pa.concat_batches(pending)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def to_list_array(
    values: np.ndarray | pa.Array, sizes: np.ndarray | list[int]
) -> pa.ListArray:
    """Consecutive runs of ``values`` of the given sizes, as one list each."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as lists."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
