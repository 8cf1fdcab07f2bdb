"""Run a NumPy kernel as a column expression, on Arrow batches inside the executors."""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import viewcast

# Kernels travel with their tasks, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(viewcast)

Kernel = Callable[..., Mapping[str, np.ndarray | list[np.ndarray]]]


def apply_batched_kernel(
    kernel: Kernel, fields: str, *columns: Column | str, cells_per_call: int = 150_000
) -> Column:
    """A struct column with the given ``fields``, computed by ``kernel`` from ``columns``, the first an array.

    The kernel gets a list of vectors for each array column and one vector for each other column, and
    returns the fields in the same form. NaN becomes null. A row whose first column is null is not shown
    to the kernel and gets nulls.

    Rows of similar length go together, at most ``cells_per_call`` cells when padded to the longest. That keeps
    the kernel's working set small, and one very long series from inflating its neighbours.
    """
    result_type = StructType.fromDDL(fields)
    arrow_type = to_arrow_type(result_type)

    def run(*arrays: pa.Array) -> pa.Array:
        lengths = arrays[0].value_lengths().fill_null(-1).to_numpy()
        order = np.argsort(-lengths, kind="stable")
        present = order[lengths[order] >= 0]
        inputs, parts, start = (
            [to_numpy(array.take(present)) for array in arrays],
            [],
            0,
        )
        while start < len(present):
            end = start + max(cells_per_call // max(lengths[present[start]], 1), 1)
            results = kernel(*(values[start:end] for values in inputs))
            converted = [
                to_arrow(results[field.name], field.type) for field in arrow_type
            ]
            parts.append(pa.StructArray.from_arrays(converted, fields=list(arrow_type)))
            start = end
        return pa.concat_arrays(
            [*parts, pa.nulls(len(order) - len(present), arrow_type)]
        ).take(np.argsort(order))

    run.__name__ = kernel.__name__
    return F.arrow_udf(run, result_type)(*columns)


def to_numpy(array: pa.Array) -> np.ndarray | list[np.ndarray]:
    if not pa.types.is_list(array.type):
        return array.to_numpy(zero_copy_only=False).astype(float, copy=False)
    values = to_numpy(array.values)
    offsets = array.offsets.to_pylist()
    return [values[start:end] for start, end in zip(offsets, offsets[1:])]


def to_arrow(
    values: np.ndarray | list[np.ndarray], arrow_type: pa.DataType
) -> pa.Array:
    if not pa.types.is_list(arrow_type):
        return pa.array(np.asarray(values), from_pandas=True).cast(arrow_type)
    offsets = np.cumsum([0, *map(len, values)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, to_arrow(np.concatenate(values), arrow_type.value_type), arrow_type
    )
