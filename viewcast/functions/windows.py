"""SQL expressions for rolling statistics over the ``size`` array elements ending at index ``t``.

The terms are unrolled so they compile to straight-line code, which is several times faster than a
window frame or a lambda and avoids a sort. An out-of-bounds index evaluates to null, as does any
statistic over an incomplete window.
"""


def mean(values: str, t: str, size: int) -> str:
    return f"(({' + '.join(_lag_expressions(values, t, size))}) / {size})"


def std(values: str, t: str, size: int) -> str:
    """Return SQL for the rolling sample standard deviation.

    Values are shifted by the last value in the window to avoid precision loss at large magnitudes.
    """
    last, *earlier = _lag_expressions(values, t, size)
    gaps = [f"({value} - {last})" for value in earlier]
    squares = " + ".join(f"pow({gap}, 2)" for gap in gaps)
    return f"sqrt(({squares} - pow({' + '.join(gaps)}, 2) / {size}) / {size - 1})"


def median(values: str, t: str, size: int) -> str:
    """Return SQL for the exact rolling median, averaging the two middle values when ``size`` is even.

    The array must not contain nulls.
    """
    ordered = f"sort_array(slice({values}, greatest({t} - {size - 2}, 1), {size}))"
    return f"((get({ordered}, {(size - 1) // 2}) + get({ordered}, {size // 2})) / IF({t} >= {size - 1}, 2, NULL))"


def _lag_expressions(values: str, t: str, size: int) -> list[str]:
    return [f"double(get({values}, {t} - {lag}))" for lag in range(size)]
