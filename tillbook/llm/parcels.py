"""Shuffle small records in packed rows, for cases where Spark's per-row overhead would dominate.

Records are hash-partitioned into buckets. Within a batch, all records in the same bucket are packed
into a single row, with each field's values concatenated into one binary column.
"""

from collections.abc import Callable, Iterator, Mapping
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.arrays import (
    with_memory_release,
    to_object_array,
    is_run_start,
    argsort_small_ints,
)
from tillbook.llm.tiles import Columns

Batches = Iterator[pa.RecordBatch]

_RECORDS_PER_BATCH = 2**18


def map_buckets(
    df: DataFrame,
    to_records: Callable[[Batches], Batches],
    field_dtypes: Mapping[str, str],
    key_column: str,
    num_buckets: int,
    process_buckets: Callable[[Iterator[Columns]], Batches],
    schema: str,
) -> DataFrame:
    """Map each partition with `to_records`, shuffle, and pass whole buckets to `process_buckets`.

    Records with the same `key_column` value, a bigint hash, go to the same bucket in no particular
    order. The caller must set `num_buckets` high enough for each bucket to fit in memory.

    `field_dtypes` maps each shuffled column to its NumPy dtype. Numeric columns must not contain
    nulls. Binary columns hold fixed-length values or nulls, and the nulls are dropped.
    """
    num_buckets = max(
        num_buckets, 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )

    def pack_batches(batches: Batches) -> Batches:
        for batch in _coalesce_batches(to_records(batches)):
            yield _pack_by_bucket(
                batch.select(list(field_dtypes)),
                batch[key_column].to_numpy() % num_buckets,
            )

    packed_fields_ddl = ", ".join(f"`{name}` binary" for name in field_dtypes)
    return (
        df.mapInArrow(
            with_memory_release(pack_batches), f"bucket bigint, {packed_fields_ddl}"
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            with_memory_release(
                lambda batches: process_buckets(_unpack_buckets(batches, field_dtypes))
            ),
            schema,
        )
    )


def _coalesce_batches(batches: Batches) -> Batches:
    """Merge batches until they are large enough to pack efficiently. Empty batches are skipped."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= _RECORDS_PER_BATCH:
            merged_batch = pa.concat_batches(buffer)
            buffer = []
            yield merged_batch
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_by_bucket(records: pa.RecordBatch, bucket_ids: np.ndarray) -> pa.RecordBatch:
    order = argsort_small_ints(bucket_ids)
    boundaries = _bucket_boundaries(bucket_ids[order])
    packed_columns = {"bucket": bucket_ids[order[boundaries[:-1]]]}
    for name, values in zip(records.column_names, records.take(order).columns):
        if pa.types.is_binary(values.type):
            offsets = np.frombuffer(values.buffers()[1], np.int32)[boundaries]
        else:
            offsets = boundaries * values.type.byte_width
        buffers = [
            None,
            pa.array(offsets, pa.int32()).buffers()[1],
            values.buffers()[-1],
        ]
        packed_columns[name] = pa.Array.from_buffers(
            pa.binary(), len(boundaries) - 1, buffers
        )
    return pa.record_batch(packed_columns)


def _unpack_buckets(
    packed_batches: Batches, field_dtypes: Mapping[str, str]
) -> Iterator[Columns]:
    runs = (
        batch[start:stop]
        for batch in packed_batches
        for start, stop in pairwise(_bucket_boundaries(batch["bucket"].to_numpy()))
    )
    for _, bucket_batches in groupby(runs, lambda run: run["bucket"][0]):
        table = pa.Table.from_batches(bucket_batches)
        yield {
            name: np.frombuffer(
                b"".join(to_object_array(table[name])), field_dtypes[name]
            )
            for name in field_dtypes
        }


def _bucket_boundaries(bucket_ids: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal bucket ids, plus the final end offset."""
    return np.append(np.flatnonzero(is_run_start(bucket_ids)), len(bucket_ids))
