"""NumPy and Arrow helpers that keep per-task memory usage bounded."""

from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLAB_BYTES = 4 * 2**20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PAIRS_AT_ONCE = 2**17


def configure_arrow_batch_size(batch_bytes: int = SLAB_BYTES) -> None:
    """Set the session's maximum Arrow batch size in bytes, unless it is already configured.

    Words, hashes and token ids use many times more memory than their source text.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, batch_bytes)


def nondeterministic_arrow_udf(
    return_type: str,
) -> Callable[[Callable], Callable[..., Column]]:
    """Return a decorator that creates an Arrow UDF evaluated only once per row.

    The UDF is marked nondeterministic because Spark inlines a deterministic UDF into every
    expression that uses its result.
    """
    configure_arrow_batch_size()
    return lambda func: F.arrow_udf(
        with_memory_release(func), return_type
    ).asNondeterministic()


def with_memory_release(func: Callable) -> Callable:
    """Wrap a function that returns or yields batches so that it releases unused memory.

    Spark reuses Python workers across stages, and their allocators retain freed memory. Sharing
    the system allocator also lets Arrow and NumPy reuse each other's freed memory.
    """

    def release_when_exhausted(batches: Iterator) -> Iterator:
        yield from batches
        pa.default_memory_pool().release_unused()

    @wraps(func)
    def wrapper(*args):
        pa.default_memory_pool().release_unused()
        pa.set_memory_pool(pa.system_memory_pool())
        result = func(*args)
        if isinstance(result, Iterator):
            return release_when_exhausted(result)
        pa.default_memory_pool().release_unused()
        return result

    return wrapper


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into chunks that exceed `limit` by less than the size of their last item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    boundaries = [*np.flatnonzero(is_run_start(offsets // limit)).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that the `text` column of each holds about `SLAB_BYTES`."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (batch[chunk] for chunk in chunk_by_size(sizes, SLAB_BYTES))


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def is_singleton_run(*columns: np.ndarray) -> np.ndarray:
    """Flag rows that differ from both the previous and the next row."""
    is_start = is_run_start(*columns)
    return is_start & np.roll(is_start, -1)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that sort the hashes.

    NumPy's sort is ten times as fast as argsort, so the indices are packed into the low bits of
    the hashes. The result is nearly sorted, which makes the second, exact sort cheap.
    """
    index_mask = 2 ** len(hashes).bit_length() - 1
    order = np.sort(hashes & ~index_mask | np.arange(len(hashes))) & index_mask
    return order[np.argsort(hashes[order], kind="stable")]


def argsort_small_ints(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers, with a fast path for small values."""
    shift = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + shift > 63:
        return np.argsort(values, kind="stable")
    return (
        np.sort(values.astype(np.int64) << shift | np.arange(len(values)))
        & 2**shift - 1
    )


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run: lengths 2 and 3 give 0, 1, 0, 1, 2."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def pairs_in_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Pair each index with every value in its range, yielding the pairs in bounded chunks."""
    lengths = stops - starts
    for chunk in chunk_by_size(lengths, _PAIRS_AT_ONCE):
        indices = np.repeat(np.arange(chunk.start, chunk.stop), lengths[chunk])
        yield indices, starts[indices] + positions_in_runs(lengths[chunk])


def list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Build a list array by splitting the values into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_object_array(values: pa.Array) -> np.ndarray:
    """Convert string or binary values to Python objects, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False)
