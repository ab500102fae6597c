"""Utilities for applying Python functions to text in size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MEGABYTE = 1 << 20


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str | int, max_bytes: int = MEGABYTE
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks in which `column` holds at most `max_bytes` plus one row.

    The column must contain strings, binary values or arrays of either, with no nulls.
    """
    for batch in batches:
        _, starts = np.unique(
            _byte_offsets(batch[column])[:-1] // max_bytes, return_index=True
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    text_col: str,
    batch_fn: Callable[[pa.Array], Sequence],
    added_cols_ddl: str,
    max_bytes: int = MEGABYTE,
) -> DataFrame:
    """Apply `batch_fn` to `text_col` in size-limited chunks.

    Return `passthrough_cols` followed by the computed columns declared in `added_cols_ddl`.
    """
    added_schema = StructType.fromDDL(added_cols_ddl)
    fields = list(to_arrow_schema(added_schema))
    text_idx = len(passthrough_cols)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, text_idx, max_bytes):
            result = chunk.remove_column(text_idx)
            for field, values in zip(
                fields, batch_fn(chunk.column(text_idx)), strict=True
            ):
                result = result.append_column(field, pa.array(values, field.type))
            yield result

    input_df = df.select(*passthrough_cols, df[text_col].alias("_text"))
    return input_df.mapInArrow(
        process_batches, StructType([*input_df.schema[:text_idx], *added_schema])
    )


def broadcast_with_worker_cache[Sent, Built](
    spark: SparkSession, value: Sent, build_fn: Callable[[Sent], Built]
) -> Callable[[], Built]:
    """Broadcast `value` and return a getter that lazily computes and caches `build_fn(value)`.

    Python workers retain broadcasts across tasks, so `build_fn` runs only once per worker.
    """
    broadcast = spark.sparkContext.broadcast({"sent": value})

    def get_or_build():
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build_fn(cache["sent"])
        return cache["built"]

    return get_or_build


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Convert the sizes of contiguous elements to start offsets, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_flat_buffer(array: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary Arrow array with no nulls into a NumPy array of `dtype`.

    Return the flat array and the offsets of the original elements within it.
    """
    array = array.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def from_flat_buffer(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary Arrow array that shares memory with `values` (inverse of `to_flat_buffer`)."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def _byte_offsets(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type):
        return _byte_offsets(values.flatten())[
            sizes_to_offsets(values.value_lengths().to_numpy())
        ]
    return sizes_to_offsets(pc.binary_length(values).to_numpy())
