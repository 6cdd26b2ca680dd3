"""Utilities for processing Arrow text batches in tasks, with memory usage independent of the batch size."""

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import filterfalse, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.types import StructType

from closecast.llm.columns import null_to_empty, temp_column_names

SLICE_SIZE = 3 << 20
ROW_SIZE = 256

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``SLICE_SIZE`` bytes, unless the session already configures a limit.

    The JVM and the Python worker hold several off-heap copies of each batch, and by default a batch of documents is
    tens of megabytes. The setting is read at execution time, so it is not restored. It does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(SLICE_SIZE))


def sanitize_utf8(text: Column | str = "text") -> Column:
    """Make text safe to decode in Python: null becomes empty, and invalid UTF-8 becomes the replacement character."""
    return make_valid_utf8(null_to_empty(text))


def iter_slices(values: pa.Array, slice_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield row slices of about ``slice_size`` bytes or list items, counting ``ROW_SIZE`` of overhead per row."""
    length_fn = (
        pc.list_value_length
        if isinstance(values, (pa.ListArray, pa.LargeListArray))
        else pc.binary_length
    )
    row_sizes = length_fn(values).fill_null(0).to_numpy().astype(np.int64) + ROW_SIZE
    starts = np.flatnonzero(
        np.diff((np.cumsum(row_sizes) - row_sizes) // slice_size, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(values)])
    )


def with_arrow_columns(
    df: DataFrame,
    input_col: Column,
    ddl: str,
    make_transform: Callable[[], Callable[[pa.Array], Sequence[pa.Array]]],
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns defined by ``ddl`` using an Arrow UDF.

    Each task calls ``make_transform`` once and applies the returned function to every slice of ``input_col``.
    """
    schema = StructType.fromDDL(ddl)
    field_names = schema.names
    limit_arrow_batch_size(df.sparkSession)

    @arrow_udf(schema)
    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for batch in batches:
            transform = transform or make_transform()
            for row_slice in iter_slices(batch, slice_size):
                yield pa.StructArray.from_arrays(
                    transform(batch[row_slice]), field_names
                )
        transform = batch = None
        _release_memory()

    (result_col,) = temp_column_names(df, "result")
    # Mark the UDF as nondeterministic so the optimizer does not duplicate it into downstream filters.
    df = df.withColumn(result_col, transform_batches.asNondeterministic()(input_col))
    return df.withColumns({name: col(result_col)[name] for name in field_names}).drop(
        result_col
    )


def _release_memory() -> None:
    """Release unused memory. Workers are reused across tasks and would otherwise retain their peak allocation."""
    gc.collect()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary array with one element per pair of consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_segments(
    texts: pa.Array, split_table: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts between adjacent bytes ``a, b`` wherever ``split_table[a, b]`` is true.

    Return the dictionary-encoded segments and each text's offsets into them.
    """
    data, text_offsets = flatten_bytes(texts)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = split_table.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_start[text_offsets] = True
    starts = np.flatnonzero(is_start)
    segments = pa.LargeStringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return segments.dictionary_encode(), np.searchsorted(starts, text_offsets)


class BatchCache:
    """Memoize a batch function per input string, clearing the cache once it exceeds about ``max_bytes``."""

    def __init__(
        self, compute: Callable[[list[str]], Iterable], max_bytes: int = 96 << 20
    ):
        self._compute, self._limit = compute, max_bytes
        self._known, self._size = {}, 0

    def __call__(self, strings: pa.Array) -> list:
        if self._size > self._limit:
            self._known, self._size = {}, 0
        keys, cache = as_list(strings), self._known
        if missing_keys := list(dict.fromkeys(filterfalse(cache.__contains__, keys))):
            cache.update(zip(missing_keys, self._compute(missing_keys), strict=True))
            self._size += 130 * len(missing_keys) + 4 * sum(map(len, missing_keys))
        return list(map(cache.__getitem__, keys))


def tokenize_by_segment(
    texts: pa.Array,
    split_table: np.ndarray,
    encode: Callable[[pa.Array], list[bytes]],
    eos_id: int | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and per-text offsets. ``encode`` returns each segment's ids as packed int32."""
    segments, segment_offsets = split_segments(texts, split_table)
    data, byte_offsets = flatten_bytes(
        pa.array(encode(segments.dictionary), pa.large_binary()).take(segments.indices)
    )
    token_ids = data.view(np.int32)
    offsets = byte_offsets[segment_offsets] // 4
    if eos_id is None:
        return token_ids, offsets
    return np.insert(token_ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))
