"""Spark column types and Arrow conversions for per-group summaries, centres and point batches."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tierfold.functions.arrays import to_list_array, to_matrix
from tierfold.model import PointBatch

MATRIX_TYPE = "array<array<double>>"
POINTS_TYPE = "array<struct<point_id bigint, features array<double>>>"
CLUSTERS_TYPE = f"struct<ids array<bigint>, n array<bigint>, sums {MATRIX_TYPE}, sumsqs {MATRIX_TYPE}>"
GROUPING_TYPE = (
    f"struct<centres {MATRIX_TYPE}, clusters {CLUSTERS_TYPE}, first_ids array<bigint>>"
)
MODEL_TYPE = (
    f"struct<`primary` {CLUSTERS_TYPE}, micro {CLUSTERS_TYPE}, retained {POINTS_TYPE}>"
)


def from_arrow_column(column: pa.Array, dims: int, classes: Sequence[type]) -> list:
    """Decode an Arrow column to Python values. Structs map to the dataclass with the same fields."""
    if pa.types.is_struct(column.type):
        field_names = column.type.names
        record_class = next(
            c
            for c in classes
            if [field.name for field in dataclasses.fields(c)] == field_names
        )
        values = map(
            record_class,
            *(from_arrow_column(field, dims, classes) for field in column.flatten()),
        )
    elif pa.types.is_list(column.type):
        elements = _decode_list_values(column.flatten(), dims)
        end_offsets = column.value_lengths().fill_null(0).to_numpy().cumsum().tolist()
        values = (elements[start:end] for start, end in pairwise([0, *end_offsets]))
    else:
        return column.to_pylist()
    return [
        value if is_valid else None
        for value, is_valid in zip(values, column.is_valid().to_pylist())
    ]


def _decode_list_values(
    flat: pa.Array, dims: int
) -> np.ndarray | PointBatch | pa.RecordBatch:
    if pa.types.is_list(flat.type):
        return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), dims)
    if not pa.types.is_struct(flat.type):
        return flat.to_numpy(zero_copy_only=False)
    batch = pa.RecordBatch.from_struct_array(flat)
    if "features" not in batch.schema.names:
        return batch
    return PointBatch.of(
        batch["point_id"].to_numpy(), to_matrix(batch["features"], dims), dims
    )


def to_arrow_column(values: list, data_type: pa.DataType) -> pa.Array:
    """Encode Python values as an Arrow column. Inverse of :func:`from_arrow_column`."""
    non_null = [value for value in values if value is not None]
    if not (non_null and pa.types.is_nested(data_type)):
        return pa.array(values, data_type)
    null_mask = pa.array([value is None for value in values])
    if pa.types.is_struct(data_type):
        fields = [
            to_arrow_column([getattr(value, f.name, None) for value in values], f.type)
            for f in data_type
        ]
        return pa.StructArray.from_arrays(
            fields, fields=list(data_type), mask=null_mask
        )
    if isinstance(non_null[0], list):
        flat = to_arrow_column(
            [element for value in non_null for element in value], data_type.value_type
        )
    elif pa.types.is_struct(data_type.value_type):
        tables = (
            value.to_arrow() if isinstance(value, PointBatch) else value
            for value in non_null
        )
        combined = pa.concat_tables(map(pa.table, tables))
        fields = [
            combined[field.name].combine_chunks().cast(field.type)
            for field in data_type.value_type
        ]
        flat = pa.StructArray.from_arrays(fields, fields=list(data_type.value_type))
    else:
        combined = np.concatenate(non_null)
        flat = (
            to_list_array(combined) if combined.ndim > 1 else pa.array(combined)
        ).cast(data_type.value_type)
    offsets = np.cumsum(
        [0, *(0 if value is None else len(value) for value in values)], dtype=np.int32
    )
    return pa.ListArray.from_arrays(offsets, flat, data_type, mask=null_mask)
