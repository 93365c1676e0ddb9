"""Group rows by key into tiles of bounded size, regardless of key skew."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import with_memory_release
from tillbook.operators.joins import lookup_join

Columns = dict[str, np.ndarray]

_ROWS_AT_ONCE = 2**17


def assign_tiles(
    left: DataFrame,
    right: DataFrame | None,
    keys: Sequence[str],
    row_hash: Column,
    tile_rows: int,
) -> DataFrame:
    """Union two DataFrames with the same columns, adding `is_left` and a `tile` number.

    Each left/right pair of rows with the same key appears in exactly one of that key's tiles, and a
    tile holds at most about `tile_rows` rows per side. Each side is salted by `row_hash`, with one
    tile per combination of left and right salt. Keys present on only one side are dropped.
    If `right` is None, `left` is paired with itself and keys with a single row are dropped.
    """
    is_left = F.col("is_left")
    right, min_rows = (left, 4) if right is None else (right, 2)
    combined_df = left.withColumn("is_left", F.lit(True)).unionByName(
        right.withColumn("is_left", F.lit(False))
    )
    salt_counts = (
        combined_df.groupBy(*keys)
        .agg(
            F.ceil(F.count_if(is_left) / tile_rows).alias("left_parts"),
            F.ceil(F.count_if(~is_left) / tile_rows).alias("right_parts"),
            F.count("*").alias("rows"),
        )
        .filter(f"left_parts > 0 AND right_parts > 0 AND rows >= {min_rows}")
        .drop("rows")
    )
    salt = F.pmod(row_hash, F.expr("if(is_left, left_parts, right_parts)"))
    other_side_salts = F.expr("sequence(0L, if(is_left, right_parts, left_parts) - 1)")
    tile = F.expr("if(is_left, own * right_parts + other, other * right_parts + own)")
    return (
        lookup_join(combined_df, salt_counts, keys)
        .select("*", salt.alias("own"), F.explode(other_side_salts).alias("other"))
        .select(*combined_df.columns, tile.alias("tile"))
    )


def map_groups(
    rows: DataFrame,
    key: str,
    func: Callable[[Iterator[Columns]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition in batches of complete groups, sorted by the bigint `key`.

    Intended for millions of groups too small to justify a Python call each. Numeric and boolean
    columns must not contain nulls, and the caller must bound the group size.
    """
    partitioned_df = rows.repartition(key).sortWithinPartitions(key)
    return partitioned_df.mapInArrow(
        with_memory_release(lambda batches: func(_iter_complete_groups(batches, key))),
        schema,
    )


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[Columns]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _ROWS_AT_ONCE:
            table = pa.Table.from_batches(buffer)
            keys = table[key].to_numpy()
            if last_group_start := int(np.searchsorted(keys, keys[-1])):
                yield _to_numpy_columns(table[:last_group_start])
                buffer = table[last_group_start:].to_batches()
    if buffer:
        yield _to_numpy_columns(pa.Table.from_batches(buffer))


def _to_numpy_columns(table: pa.Table) -> Columns:
    return {name: table[name].to_numpy() for name in table.column_names}
