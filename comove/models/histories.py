"""Apply NumPy functions to packed histories (see :func:`comove.operators.reshape.pack_histories`).

Each Arrow batch transfers thousands of pairs to Python, which is much cheaper than one pandas DataFrame per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from comove.functions.numeric import ColumnLike

_MAX_PAIRS_PER_BATCH = 1024


def unpack(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return an array column's flattened values, with nulls as NaN, and the length of each array."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return (
        list_array.flatten().to_numpy(zero_copy_only=False),
        list_array.value_lengths().to_numpy(),
    )


def histories_to_matrix(
    histories: pa.Table | pa.RecordBatch, column: str, months: np.ndarray
) -> np.ndarray:
    """Convert packed histories to a (history, month) matrix with NaN for missing values. ``months`` must be sorted."""
    periods, lengths = unpack(histories["period"])
    values, _ = unpack(histories[column])
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    month_mask = np.isin(periods, months)
    matrix = np.full((len(lengths), len(months)), np.nan)
    matrix[row_indices[month_mask], np.searchsorted(months, periods[month_mask])] = (
        values[month_mask]
    )
    return matrix


def fit_per_pair(
    fit_fn: Callable[..., tuple], columns: Sequence[ColumnLike], schema_ddl: str
) -> Column:
    """Call ``fit_fn`` on each pair's arrays and return a struct column with the schema ``schema_ddl``."""
    return _apply_batch_udf(
        lambda pairs: [fit_fn(*arrays) for arrays in pairs], columns, schema_ddl
    )


def fit_vectorized(
    fit_fn: Callable[..., tuple], columns: Sequence[ColumnLike], schema_ddl: str
) -> Column:
    """Like :func:`fit_per_pair`, but vectorized across pairs so that recurrences over time run efficiently.

    ``fit_fn`` receives the history lengths and one (month, pair) matrix per column, padded with trailing NaNs.
    Each of its outputs must be either a matrix of that shape or an array with one value per pair.
    """

    def fit_batch(pairs: list[tuple[np.ndarray, ...]]) -> list[tuple]:
        lengths = np.array([len(arrays[0]) for arrays in pairs])
        results: list[tuple] = [()] * len(pairs)
        for pair_indices in _bucket_by_length(lengths):
            matrices = np.full(
                (len(pairs[0]), lengths[pair_indices].max(), len(pair_indices)), np.nan
            )
            for col_idx, pair_idx in enumerate(pair_indices):
                matrices[:, : lengths[pair_idx], col_idx] = pairs[pair_idx]
            outputs = fit_fn(lengths[pair_indices], *matrices)
            for col_idx, pair_idx in enumerate(pair_indices):
                months = slice(lengths[pair_idx])
                results[pair_idx] = tuple(
                    out[months, col_idx] if out.ndim == 2 else out[col_idx]
                    for out in outputs
                )
        return results

    return _apply_batch_udf(fit_batch, columns, schema_ddl)


def _bucket_by_length(lengths: np.ndarray) -> list[np.ndarray]:
    """Batch the indices of histories whose lengths are within a factor of two, keeping padding below 50%."""
    bucket_ids = np.ceil(np.log2(lengths))
    buckets = [
        np.flatnonzero(bucket_ids == bucket_id) for bucket_id in np.unique(bucket_ids)
    ]
    return [
        bucket[i : i + _MAX_PAIRS_PER_BATCH]
        for bucket in buckets
        for i in range(0, len(bucket), _MAX_PAIRS_PER_BATCH)
    ]


def _apply_batch_udf(
    fit_batch: Callable[[list], list[tuple]],
    columns: Sequence[ColumnLike],
    schema_ddl: str,
) -> Column:
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    def process_batch(*batch: pa.Array) -> pa.Array:
        split_columns = [
            np.split(values, np.cumsum(lengths))[:-1]
            for values, lengths in map(unpack, batch)
        ]
        results = (
            fit_batch(list(zip(*split_columns, strict=True))) if len(batch[0]) else []
        )
        arrays = [
            pa.array([row[i] for row in results], field.type, from_pandas=True)
            for i, field in enumerate(fields)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    return F.arrow_udf(process_batch, schema)(*columns)
