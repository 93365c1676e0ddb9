"""Range-partition records into size-balanced shards, using boundaries from a weighted sample.

Records are ordered by key and id, then split into many more ranges than there are shards, at the
quantiles of a size-weighted sample. Exact range sizes are then computed, and oversized ranges are
resampled and split again. Consecutive ranges form a shard. Row numbers are assigned per range, so
no single task has to process a whole shard.

All per-record work uses Spark expressions. Only range boundaries and totals are collected to the
driver: on the order of a hundred per shard, or a few per `max_range_size` of data if that is more.
"""

import json
import math
from itertools import count

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from tillbook.llm.frames import restore, stash_columns
from tillbook.scratch import checkpoint

_RANGES_PER_SHARD = 64
_SAMPLES_PER_RANGE = 32
_MAX_SPLITS_PER_PASS = 1024

# The `place` sort key is (key, key_side, id, id_side). Records use _AT for both sides, while range
# boundaries sort just before or after a key or id.
_BEFORE, _AT, _AFTER = range(3)


def assign_shards(
    records: DataFrame,
    n_shards: int,
    key: Column,
    size: Column,
    *,
    id_column: str = "doc_id",
    group_share: float = 0.1,
    max_range_size: int = 2**32,
) -> DataFrame:
    """Add a zero-based `shard` and a contiguous zero-based `slot` within it, ordered by key and id.

    Keys and ids are integers or short strings. Records with the same key stay in one shard, unless
    they would fill more than `group_share` of it or exceed `max_range_size`. A shard's size differs
    from the mean by at most that fraction, 1/32, or the largest record, whichever is greatest. The
    result doesn't depend on input partitioning. With too few records, some shards are empty.

    Null keys and ids sort first, and a null size or one below 1 is treated as 1. Rows with the same
    key and id are treated as one record and get consecutive slots. Empty input yields empty output.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed = stash_columns(
        records,
        place=_place(key, _AT, F.col(id_column), _AT),
        size=F.greatest(size.cast("bigint"), F.lit(1)),
    )
    sizes = checkpoint(
        keyed.groupBy("place").agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")
        )
    )
    splitters = _Splitters([], sizes.schema["place"].dataType)
    range_stats = splitters.measure(sizes)
    total_size = sum(stats.size for stats in range_stats)
    target_size = min(total_size / (n_shards * _RANGES_PER_SHARD), max_range_size / 2)
    max_group_size = min(group_share * total_size / n_shards, max_range_size)

    def needs_split(stats: Row) -> bool:
        if stats.size <= 2 * target_size or stats.first == stats.last:
            return False
        is_whole_group = (
            stats.first.key == stats.last.key
            and splitters.are_between_keys(stats.number)
        )
        return stats.size > max_group_size or not is_whole_group

    for iteration in count():
        if not (oversized := list(filter(needs_split, range_stats))):
            break
        splitters = splitters.subdivide(sizes, oversized, target_size, seed=iteration)
        range_stats = splitters.measure(sizes)

    # Assign each range to the shard that contains its midpoint.
    assignments = []
    shard_row_counts = [0] * n_shards
    cumulative_size = 0
    for stats in range_stats:
        shard = (2 * cumulative_size + stats.size) * n_shards // (2 * total_size)
        assignments.append((stats.number, shard, shard_row_counts[shard]))
        shard_row_counts[shard] += stats.rows
        cumulative_size += stats.size
    assigned = _with_range_values(
        splitters.locate(keyed), assignments, "shard", "first_slot"
    )
    row_offset = F.row_number().over(Window.partitionBy("number").orderBy("place")) - 1
    new_columns = {
        "shard": F.col("shard").cast("int"),
        "slot": F.col("first_slot") + row_offset,
    }
    return restore(assigned, records, new_columns)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet directory per shard, sorted by slot across files in filename order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(str(path))


class _Splitters:
    """Sorted, JSON-encoded boundaries that partition records into ranges numbered from 0."""

    def __init__(self, boundaries: list[str], kind: DataType):
        self.places = boundaries
        self.kind = kind

    def locate(self, df: DataFrame) -> DataFrame:
        """Add the `number` of each row's range, found by binary search."""
        boundaries = F.from_json(
            F.lit(f"[{','.join(self.places)}]"), ArrayType(self.kind)
        )
        steps = [2**power for power in range(len(self.places).bit_length(), -1, -1)]

        def advance(index: Column, step: Column) -> Column:
            is_after_boundary = F.get(boundaries, index + step - 1) < F.col("place")
            return F.when(is_after_boundary, index + step).otherwise(index)

        # Wrap the search in a generator so the optimizer can't inline it into downstream filters.
        range_number = F.aggregate(F.lit(steps), F.lit(0), advance)
        return df.withColumn("number", F.explode(F.array(range_number)))

    def measure(self, sizes: DataFrame) -> list[Row]:
        """Collect each non-empty range's number, size, row count and min/max sort key, in order."""
        totals = [F.sum(column).alias(column) for column in ("size", "rows")]
        min_max = [F.min("place").alias("first"), F.max("place").alias("last")]
        return sorted(
            self.locate(sizes).groupBy("number").agg(*totals, *min_max).collect()
        )

    def are_between_keys(self, range_number: int) -> bool:
        """Return True if neither boundary of the range splits records that share a key."""
        boundaries = self.places[max(range_number - 1, 0) : range_number + 1]
        return all(json.loads(boundary)["key_side"] != _AT for boundary in boundaries)

    def subdivide(
        self, sizes: DataFrame, oversized: list[Row], target_size: float, seed: int
    ) -> "_Splitters":
        """Return new splitters with boundaries added at sampled quantiles of each oversized range.

        Boundaries go on both sides of a quantile's key, or of its id if the range has only one key.
        This quickly isolates a hot key in its own range and ensures each quantile splits its range.
        """
        split_plans = [
            (
                r.number,
                max(target_size, r.size / _MAX_SPLITS_PER_PASS),
                r.first.key == r.last.key,
            )
            for r in oversized
        ]
        candidates = _with_range_values(
            self.locate(sizes), split_plans, "part_size", "has_one_key"
        )
        part_size = F.col("part_size")
        has_one_key = F.col("has_one_key") == 1
        # Weight each sampled record by its size or the sampling interval, whichever is larger.
        sample_interval = part_size / _SAMPLES_PER_RANGE
        uniform = F.pmod(F.xxhash64("place", F.lit(seed)), 2**53) / 2**53
        sample = candidates.filter(uniform * sample_interval < F.col("size"))
        weight = F.greatest("size", sample_interval)
        cum_weight = F.col("through")
        range_window = Window.partitionBy("number").orderBy("place")

        def encode_bound(side: int) -> Column:
            key, id_ = F.col("place.key"), F.col("place.id")
            key_bound = _place(key, side, F.when(F.lit(False), id_), _AT)
            return F.to_json(
                F.when(has_one_key, _place(key, _AT, id_, side)).otherwise(key_bound)
            )

        quantiles = (
            sample.withColumn("through", F.sum(weight).over(range_window))
            .filter(
                F.floor(cum_weight / part_size)
                > F.floor((cum_weight - weight) / part_size)
            )
            .select(
                "number",
                "through",
                encode_bound(_BEFORE).alias("low"),
                encode_bound(_AFTER).alias("high"),
            )
        )
        existing = [
            (number, math.inf, boundary) for number, boundary in enumerate(self.places)
        ]
        merged = sorted([*existing, *map(tuple, quantiles.collect())])
        return _Splitters(
            list(dict.fromkeys(b for row in merged for b in row[2:])), self.kind
        )


def _place(key: Column, key_side: int, id_: Column, id_side: int) -> Column:
    fields = {
        "key": key,
        "key_side": F.lit(key_side),
        "id": id_,
        "id_side": F.lit(id_side),
    }
    return F.struct(*(column.alias(name) for name, column in fields.items()))


def _with_range_values(df: DataFrame, values: list[tuple], *names: str) -> DataFrame:
    """Inner-join a broadcast lookup of (range number, *values) tuples, rounding the values up."""
    values_json = json.dumps([list(map(math.ceil, row)) for row in values])
    row = F.explode(F.from_json(F.lit(values_json), "array<array<bigint>>")).alias(
        "row"
    )
    lookup = df.sparkSession.range(1, numPartitions=1).select(row)
    columns = (
        F.col("row")[index].alias(name) for index, name in enumerate(("number", *names))
    )
    return df.join(F.broadcast(lookup.select(*columns)), "number")
