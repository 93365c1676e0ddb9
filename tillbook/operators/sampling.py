"""Deterministic uniform sampling per group, independent of row order and partitioning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup_join

_BUCKETS = 256


def sample_per_group(rows: DataFrame, key: str, size: int, seed: int = 0) -> DataFrame:
    """Sample `size` rows per group without replacement, and add the group size as `group_rows`.

    Identical rows have the same hash, so duplicates must be counted to give each an equal chance.
    To avoid shuffling the whole table for that, sampling has two stages: the first assigns a quota
    to each hash bucket, and the second samples rows only from the buckets that received one.
    """
    columns = rows.columns
    row_hash = F.xxhash64(
        F.lit(seed), *columns, *(F.isnull(column) for column in columns)
    )
    hashed = rows.withColumn("_bucket", F.pmod(row_hash, _BUCKETS))

    buckets = (
        hashed.groupBy(key, "_bucket")
        .agg(F.count("*").alias("_copies"))
        .withColumn("group_rows", F.sum("_copies").over(Window.partitionBy(key)))
    )
    quotas = (
        _sample_weighted_entries(
            buckets, key, F.xxhash64(F.lit(seed), key, "_bucket"), size
        )
        .groupBy(key, "_bucket", "group_rows")
        .agg(F.count("*").alias("_quota"))
    )

    candidates = lookup_join(hashed, quotas, [key, "_bucket"])
    distinct_rows = candidates.groupBy(*candidates.columns).agg(
        F.count("*").alias("_copies")
    )
    sampled = _sample_weighted_entries(
        distinct_rows, F.struct(key, "_bucket"), row_hash, size
    )
    return sampled.filter(F.col("_place") <= F.col("_quota")).select(
        *columns, "group_rows"
    )


def _sample_weighted_entries(
    entries: DataFrame, group: Column | str, entry_hash: Column, size: int
) -> DataFrame:
    """Give each entry `_copies` pseudorandom scores, then rank and keep the `size` lowest per group.

    Only an entry's `size` lowest scores can be selected, so only those are generated: the gaps
    between the lowest of n exponential variates are also exponential, with rates n, n - 1 and so on.
    """
    gaps = [
        f"-ln((shiftrightunsigned(xxhash64(_identity, {index}), 12) + 0.5D) / {2**52})"
        f" / if(_copies > {index}, _copies - {index}, NULL)"
        for index in range(size)
    ]
    scores = [F.expr(" + ".join(gaps[: index + 1])) for index in range(size)]
    rank = F.row_number().over(
        Window.partitionBy(group).orderBy("_ticket", *entries.columns)
    )
    return (
        entries.withColumn("_identity", entry_hash)
        .withColumn("_ticket", F.explode(F.array(*scores)))
        .filter(F.isnotnull("_ticket"))
        .withColumn("_place", rank)
        .filter(F.col("_place") <= size)
    )
