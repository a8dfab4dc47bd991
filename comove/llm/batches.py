"""Size-bounded Arrow batches, so that task memory scales with the longest text rather than the partition size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from comove.llm.ragged import chunks, find_run_offsets, segment_sums

# Small enough for the arrays derived from one slice to fit in the CPU cache.
SLICE_BYTES = 1 << 20

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

Columns = Mapping[str, object]
BatchTransform = Callable[[pa.RecordBatch], Columns]


def map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Pass each partition's batches to ``transform``, which yields the columns of ``schema`` by name.

    By default Spark sends 64 MB batches and holds several copies of each off-heap, so this sets a smaller
    ``BATCH_BYTES_CONFIG_KEY`` on the session unless it is already configured.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    use_large_types = conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large_types
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform(batches):
            yield pa.record_batch(
                [pa.array(columns[field.name], field.type) for field in arrow_schema],
                schema=arrow_schema,
            )

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    transform: BatchTransform,
    schema: str,
    target_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``transform``, which returns columns by name, to slices of about ``target_bytes`` of consecutive rows.

    Columns of ``schema`` that the transform omits are passed through from its input.
    """
    return _map_batches(
        df, lambda batches: slice_batches(batches, target_bytes), transform, schema
    )


def map_groups(
    df: DataFrame,
    key: str,
    transform: BatchTransform,
    schema: str,
    target_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like :func:`map_slices`, but rows with the same integer ``key`` stay in the same slice.

    ``df`` must be partitioned and sorted by the key, and the caller is responsible for bounding group sizes.
    """
    return _map_batches(
        df,
        lambda batches: _slice_by_group(batches, key, target_bytes),
        transform,
        schema,
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in chunks(estimate_row_bytes(batch), target_bytes):
            yield batch[row_slice]


def estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    """Estimate the size of each row in bytes."""
    sizes = np.full(len(batch), 8 * batch.num_columns)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
        elif pa.types.is_list(column.type):
            sizes += 8 * pc.list_value_length(column).fill_null(0).to_numpy().astype(
                np.int64
            )
    return sizes


def rows_to_columns(rows: Sequence[Mapping[str, object]]) -> Columns:
    return {name: [row[name] for row in rows] for name in rows[0]}


def to_byte_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets. ``texts`` must not contain nulls."""
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def from_byte_buffer(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def decode_strings(texts: pa.Array) -> list[str]:
    """Decode ``texts``, which must not contain nulls, to Python strings. Invalid UTF-8 becomes U+FFFD."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def _map_batches(
    df: DataFrame, slicer: Callable, transform: BatchTransform, schema: str
) -> DataFrame:
    def transform_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slicer(batches):
            yield {
                **dict(zip(batch.schema.names, batch.columns, strict=True)),
                **transform(batch),
            }

    return map_partitions(df, transform_slices, schema)


def _slice_by_group(
    batches: Iterable[pa.RecordBatch], key: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in slice_batches(batches, target_bytes):
        combined = pa.concat_batches([*pending, batch])
        offsets = find_run_offsets(combined[key].to_numpy())
        slices = [
            combined[offsets[chunk.start] : offsets[chunk.stop]]
            for chunk in chunks(
                segment_sums(estimate_row_bytes(combined), offsets), target_bytes
            )
        ]
        yield from slices[:-1]
        pending = slices[-1:]
    yield from pending
