"""Utilities for running NumPy code over Arrow text batches with bounded memory."""

import gc
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from airstrata.functions import ColumnOrName

SLICE_BYTES = 1 << 19


def sanitize_text(text: ColumnOrName) -> Column:
    """Sanitize operator input, replacing null with an empty string and bad UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_slices(
    values: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to a non-null string or binary column, one Arrow batch slice at a time."""

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch, slice_bytes):
                yield func(batch[row_slice])

    return F.arrow_udf(compute_batches, return_type)(values)


def slice_by_bytes(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return slices of whole rows, each holding up to `slice_bytes` plus at most one value."""
    _, offsets = flatten(values)
    starts = np.flatnonzero(np.diff(offsets[:-1] // slice_bytes, prepend=-1))
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(values)])
    ]


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of a string or binary array, along with its offsets.

    Value i spans `offsets[i]` to `offsets[i + 1]`.
    """
    values = values.cast(pa.large_binary())
    _, offset_buf, data = values.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets. This is the inverse of `flatten`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment, returning 0 for empty segments."""
    non_empty = np.diff(offsets) > 0
    non_empty_sums = np.add.reduceat(values, offsets[:-1][non_empty])
    sums = np.zeros((len(non_empty), *values.shape[1:]), non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def cache_per_worker[T](spark: SparkSession, build: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for an object that each Python worker builds once and reuses across tasks.

    A broadcast variable holds the cache because workers retain it as long as their tasks use it.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create():
        if not cache.value:
            # Objects cached by an earlier job on this worker may not have been freed yet.
            gc.collect()
            pa.default_memory_pool().release_unused()
            cache.value.append(build())
        return cache.value[0]

    return get_or_create


class WordCache:
    """LRU cache for the results of an expensive per-word function.

    When the cache exceeds `max_bytes`, it evicts the least recently used half of its entries.
    Eviction affects performance but not results.
    """

    def __init__(
        self, func: Callable[[pa.Array], pa.Array], max_bytes: int = 48 << 20
    ) -> None:
        self._compute, self._max_bytes = func, max_bytes
        self._words = pa.array([], pa.string())
        self._values = func(self._words)
        self._idle = np.zeros(0, np.int32)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing cache misses. `words` must be distinct."""
        while self._words.nbytes + self._values.nbytes > self._max_bytes:
            keep_indices = np.argsort(self._idle, kind="stable")[: len(self._idle) // 2]
            self._words, self._values = self._words.take(
                keep_indices
            ), self._values.take(keep_indices)
            self._idle = self._idle[keep_indices]

        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_values = self._compute(words.take(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._values = pa.concat_arrays([self._values, new_values])
        self._idle = np.pad(self._idle + 1, (0, len(misses)))
        self._idle[hits] = 0
        return self._values.take(cache_indices)
