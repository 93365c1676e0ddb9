"""Skew-resistant joins for data where one key, such as a placeholder id, has many of the rows.

Except for summaries of bounded size, a side is broadcast only after its size has been checked
against `spark.tillbook.broadcastBytes`. Above that threshold a shuffle join gives the same result.
All joins in this module are null-safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType

from tillbook.operators import bloom
from tillbook.scratch import checkpoint_with_sum

BROADCAST_SETTING = "spark.tillbook.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# The most frequent keys are salted. Any other key then accounts for under 1/4096 of the rows.
HOT_KEYS = 4096

# Maximum number of keys a Bloom filter is sized for, at which it takes 32 MiB.
FILTER_KEYS = 2**24

_FIELD_BYTES = 16


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def is_broadcastable(rows: DataFrame) -> bool:
    """Check whether the estimated size, including strings, is below the broadcast threshold."""
    return (
        rows.agg(F.sum(_row_bytes(rows))).first()[0] or 0
    ) < get_broadcast_threshold(rows.sparkSession)


def _row_bytes(rows: DataFrame) -> Column:
    row_bytes = F.lit(_FIELD_BYTES * (len(rows.columns) + 1)).cast("bigint")
    for field in rows.schema:
        if not isinstance(field.dataType, (BooleanType, DateType, NumericType)):
            row_bytes += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return row_bytes


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to a flat lookup `table` with one row per key.

    `how` is `inner`, `left`, `left_semi` or `left_anti`. The table is eagerly materialized and
    measured. If it is small enough it is broadcast, and `rows` is not shuffled.
    """
    table, table_bytes = checkpoint_with_sum(table, _row_bytes(table))
    if table_bytes < get_broadcast_threshold(rows.sparkSession):
        return join(rows, F.broadcast(table), keys, how)
    return salted_join(rows, table, keys, how)


def lookup_join_materialized(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like `lookup_join`, for an already materialized table that is cheap to read twice."""
    if is_broadcastable(table):
        return join(rows, F.broadcast(table), keys, how)
    return salted_join(rows, table, keys, how)


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like `lookup_join`, but always a salted shuffle join. The keys of `rows` are read twice."""
    rows, table = _salt_hot_keys(rows, table, keys)
    return join(rows, table, [*keys, "_salt"], how).drop("_salt")


def join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join without skew handling. Use when `rows` also has few rows per key."""
    renamed_keys = {key: f"_table_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(table_key))
        for key, table_key in renamed_keys.items()
    ]
    return rows.join(table.withColumnsRenamed(renamed_keys), conditions, how).drop(
        *renamed_keys.values()
    )


def _salt_hot_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Distribute each hot key's rows across all salts, and replicate its table row for each salt.

    The salt is derived from the input partition id. Unlike a row hash it also distributes
    identical rows, and unlike a random number it is deterministic across task retries.
    """
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(*keys)
    hot_keys = (
        rows.groupBy(key_hash.alias("_hot"))
        .count()
        .filter(F.col("count") > num_salts)
        .orderBy(F.desc("count"), "_hot")
        .limit(HOT_KEYS)
        .select("_hot")
    )

    def add_salt(df: DataFrame, salt) -> DataFrame:
        flagged = df.join(F.broadcast(hot_keys), key_hash == F.col("_hot"), "left")
        return flagged.withColumn("_salt", salt).drop("_hot")

    salts_per_key = F.when(F.col("_hot").isNotNull(), num_salts).otherwise(1)
    return (
        add_salt(rows, F.spark_partition_id() % salts_per_key),
        add_salt(table, F.explode(F.sequence(F.lit(0), salts_per_key - 1))).hint(
            "merge"
        ),
    )


def bloom_semi_join(
    history: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    key_count: int | None = None,
) -> DataFrame:
    """Filter `history` to the keys in `rows`, with a false positive rate of about 1 in 700.

    A Bloom filter discards non-matching rows during the scan, without a shuffle. Above
    `FILTER_KEYS` keys, the filter stops growing and the false positive rate rises. Key types must
    match on both sides for equal keys to have equal hashes.

    Pass `key_count` to avoid counting `rows`. It only sizes the filter, so an estimate is enough.
    """
    num_blocks = bloom.get_block_count(
        min(rows.count() if key_count is None else key_count, FILTER_KEYS)
    )
    hashed = bloom.locate(
        history.select(*keys, F.struct("*").alias("_row")), keys, num_blocks
    )
    probed = hashed.join(F.broadcast(bloom.build(rows, keys, num_blocks)), "block")
    return probed.filter(bloom.might_contain()).select("_row.*")


def match_keys(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    row_count: int | None = None,
) -> DataFrame:
    """Return each distinct key of `rows` with its row count (`copies`) and a `stored` flag.

    `stored` is true if the key exists in `history`, which may be far larger. Only its key columns
    are read, and nearly all its rows are filtered out before the shuffle. Pass an approximate
    `row_count` to avoid counting `rows`.
    """
    history = history.select(*keys)
    rows = rows.select(*(F.col(key).cast(dtype) for key, dtype in history.dtypes))
    history = bloom_semi_join(history, rows, keys, row_count)
    return (
        rows.selectExpr(*keys, "1 AS copies", "false AS stored")
        .unionByName(history.selectExpr(*keys, "0 AS copies", "true AS stored"))
        .groupBy(*keys)
        .agg(F.sum("copies").alias("copies"), F.bool_or("stored").alias("stored"))
        .filter("copies > 0")
    )


def find_common_keys(
    rows: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys of `rows` that also occur in `history`."""
    return match_keys(rows, history, keys).filter("stored").select(*keys)


def anti_join_history(
    rows: DataFrame, history: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Return the rows whose key is not in `history`. Either side may have any number of duplicates.

    `rows` is read more than once, so checkpoint it first if it is expensive to compute.
    """
    return lookup_join(rows, find_common_keys(rows, history, keys), keys, "left_anti")
