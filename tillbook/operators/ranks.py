"""Assign global row numbers without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.scratch import checkpoint

# `monotonically_increasing_id` stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def with_position(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a consecutive, zero-based `position` in the given order. Ties are broken arbitrarily.

    Each range partition is numbered independently, then offset by the row counts of the preceding
    partitions. Only those counts, one per shuffle partition, are collected to the driver.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = checkpoint(
        sorted_rows.withColumn("position", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("position", _ROW_BITS).cast("int")
    sizes = dict(numbered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=0
    )
    offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return numbered.withColumn("position", offset + F.col("position") % 2**_ROW_BITS)
