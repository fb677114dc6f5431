"""Helpers for Arrow kernels: size-bounded batches, ragged arrays and per-worker object caching."""

import gc
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Kernels need roughly 30 times the size of their input text in working memory.
SLICE_BYTES = 1 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size from 64 MB to 8 MB, unless the user has already configured it.

    When Python UDFs are chained, each one buffers a batch in the JVM and another in a Python worker.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(8 * SLICE_BYTES))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal ``keys``."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_start)


def _starts_to_slices(starts: np.ndarray, size: int) -> list[slice]:
    return [slice(start, stop) for start, stop in pairwise([*starts.tolist(), size])]


def split_by_weight(weights: np.ndarray, target_weight: int) -> list[slice]:
    """Split all rows into contiguous slices, each weighing less than ``target_weight`` excluding its last row."""
    return _starts_to_slices(
        find_run_starts(lengths_to_offsets(weights)[:-1] // target_weight), len(weights)
    )


def _iter_spans_with_cleanup(sizes: pa.Array, target_size: int) -> Iterator[slice]:
    """Yield slices of about ``target_size``, then release unused Arrow memory, as a worker may idle for a long time."""
    yield from split_by_weight(sizes.fill_null(0).to_numpy(), target_size)
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_text_spans(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``target_bytes`` each, without splitting any text."""
    return _iter_spans_with_cleanup(pc.binary_length(texts), target_bytes)


def iter_list_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split list arrays of 32-bit values into size-bounded arrays, preserving order."""
    for lists in batches:
        for span in _iter_spans_with_cleanup(
            pc.list_value_length(lists), SLICE_BYTES // 4
        ):
            yield lists[span]


def iter_text_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split text batches into size-bounded arrays, preserving order and replacing nulls with empty strings."""
    for texts in batches:
        for span in iter_text_spans(texts):
            yield texts[span].fill_null("")


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Rebatch rows sorted by an integer ``key`` so that no group spans two batches.

    Yields each new batch with one slice per group. With many small groups, this is much cheaper than having Spark
    call a UDF once per group.
    """

    def concat_and_group(
        chunks: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, list[slice]]:
        combined = pa.concat_batches(chunks)
        return combined, _starts_to_slices(
            find_run_starts(combined[key].to_numpy()), combined.num_rows
        )

    pending = []
    for batch in filter(len, batches):
        last_run_start = int(find_run_starts(batch[key].to_numpy())[-1])
        if last_run_start or pending and pending[-1][key][-1] != batch[key][0]:
            yield concat_and_group([*pending, batch[:last_run_start]])
            pending = []
        pending.append(batch[last_run_start:])
    if pending:
        yield concat_and_group(pending)


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_parts(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flattened values of a numeric list array. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lengths_to_offsets(lengths), lists.flatten().to_numpy(zero_copy_only=False)


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from byte ``offsets`` into ``data``, without copying the data."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data buffer of a string or binary array. The array must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def cache_per_worker(spark: SparkSession, factory: Callable, *args) -> Callable:
    """Return a getter for use in tasks that lazily calls ``factory(*args)`` and caches the result per Python worker.

    The arguments are broadcast, so they must be plain data and the caller must ensure their size is bounded.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create():
        cache = broadcast.value
        if "built" not in cache:
            # Reference cycles may keep objects cached by earlier jobs alive in this worker.
            gc.collect()
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create
