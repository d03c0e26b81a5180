"""Conversions between Arrow and NumPy, and small array routines shared by the tasks."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa

# Size of the temporary arrays of one tile; small enough to stay in a CPU cache.
TILE_VALUES = 1 << 16


def may_overflow(function: Callable) -> Callable:
    """Mark a function that copes with infinities and NaN, so that NumPy does not warn of them."""

    # As a decorator, np.errstate itself could not be pickled into a task.
    @wraps(function)
    def quietly(*args):
        with np.errstate(over="ignore", invalid="ignore"):
            return function(*args)

    return quietly


def to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """An Arrow column of equally long, finite lists as a matrix with one row per list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if (column.value_lengths().to_numpy(zero_copy_only=False) != width).any():
        raise ValueError(
            f"expected vectors of {width} values; filter out invalid ones first"
        )
    values = column.flatten().to_numpy(zero_copy_only=False)
    if not np.isfinite(values).all():
        raise ValueError("expected finite vectors; filter out invalid ones first")
    return values.reshape(len(column), width)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as an Arrow column of lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Equally long arrays as one Arrow struct column."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def iter_tiles(rows: int, values_per_row: int) -> Iterator[slice]:
    """Row ranges that keep a ``rows x values_per_row`` computation within the tile size."""
    step = max(1, TILE_VALUES // max(1, values_per_row))
    return (slice(start, start + step) for start in range(0, rows, step))


def sum_by_index(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Row ``i`` of the result adds up the rows of ``values`` whose index is ``i``."""
    totals = np.zeros((size, *values.shape[1:]), values.dtype)
    np.add.at(totals, index, values)
    return totals


def binary_digits(values: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Write finite doubles in base ``2**bits``: yields ``(scale, digits)`` from the top down.

    ``values`` is exactly the sum of ``digits * 2**scale``. Digits are small whole numbers, so
    unlike the values they add up to the same total in any order.
    """
    while (largest := max(values.max(initial=0.0), -values.min(initial=0.0))) > 0:
        if largest == math.inf:
            raise OverflowError("a term of a sum is beyond the range of a double")
        scale = max((math.frexp(largest)[1] - 1) // bits * bits, -1074)
        digits = values / 2.0**scale
        taken = np.trunc(digits, out=digits) * 2.0**scale
        values = np.subtract(values, taken, out=taken)
        yield scale, digits


def label_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes ``0..size-1`` and edges ``left[i]-right[i]``: the lowest node of each component."""
    root = np.arange(size)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root[root], root):
            root = root[root]
        left, right = root[left], root[right]
        left, right = left[left != right], right[left != right]
    return root
