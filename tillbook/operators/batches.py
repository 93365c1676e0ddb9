"""Determine which rows a sequence of typed batches inserts, without loading them sequentially.

A row is new if its id is not in the table when its batch starts. A batch containing a new row with
no date is rejected entirely. Batches therefore depend on each other: an undated row is allowed if
an earlier batch inserted its id, which requires that batch to have been accepted.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import parse_date
from tillbook.operators.joins import lookup_join, lookup_join_materialized
from tillbook.scratch import checkpoint

_OFFER = ["part", "batch_id", "id", "undated", "surely_stored_by", "maybe_stored_by"]
_VERDICT = pa.schema(
    {"part": pa.int32(), "batch_id": pa.int64(), "accepted": pa.bool_()}
)


def with_typed_dates(rows: DataFrame) -> DataFrame:
    """Parse `transaction_date` as a date. Unparseable values become null."""
    return rows.withColumn("transaction_date", parse_date())


def find_rejected_batches(new_rows: DataFrame) -> DataFrame:
    """Return the `batch_id` of each batch that a sequential load would reject.

    `new_rows` are the incoming rows whose id isn't stored, with parsed dates. Only ids with an
    undated row create dependencies between batches. Their candidate rows, one per id and batch, are
    range-partitioned by batch. In each pass, every partition resolves all batches that don't depend
    on an unresolved batch in an earlier partition, so even a long chain takes one pass per partition.
    """
    batch_id = F.col("batch_id")
    undated = F.isnull("transaction_date")
    undated_ids = (
        new_rows.groupBy("id")
        .agg(
            F.min(F.when(~undated, batch_id)).alias("maybe_stored_by"),
            F.max(undated).alias("doubt"),
        )
        .filter("doubt")
    )
    candidates = (
        lookup_join(new_rows, undated_ids, ["id"])
        .groupBy("batch_id", "id", "maybe_stored_by")
        .agg(F.max(undated).alias("undated"))
    )
    initial_columns = {
        "part": F.spark_partition_id(),
        "surely_stored_by": F.lit(None).cast("bigint"),
    }
    statuses = checkpoint(
        _settle(candidates.repartitionByRange("batch_id").withColumns(initial_columns))
    )

    accepted = F.col("accepted")
    while not statuses.filter(accepted.isNull()).isEmpty():
        joined = checkpoint(
            lookup_join_materialized(
                candidates.drop("maybe_stored_by"), statuses, ["batch_id"]
            )
        )
        source_batches = (
            joined.filter("NOT undated AND accepted IS NOT FALSE")
            .groupBy("id")
            .agg(
                F.min(F.when(accepted, batch_id)).alias("surely_stored_by"),
                F.min(batch_id).alias("maybe_stored_by"),
            )
        )
        unresolved = lookup_join(
            joined.filter(accepted.isNull()), source_batches, ["id"], "left"
        )
        new_statuses = _settle(unresolved.repartition("part"))
        statuses = checkpoint(
            statuses.filter(accepted.isNotNull()).union(new_statuses).hint("rebalance")
        )
    return statuses.filter(~accepted).select("batch_id")


def _settle(offers: DataFrame) -> DataFrame:
    """Return each batch's `accepted` status, which is null if its partition can't resolve it yet."""

    def resolve_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for partition_id, partition_rows in groupby(rows, key=itemgetter(0)):
            batch_ids, statuses = zip(*_resolve_partition_batches(partition_rows))
            yield pa.record_batch(
                [[partition_id] * len(statuses), batch_ids, statuses], _VERDICT
            )

    sorted_rows = offers.select(*_OFFER).sortWithinPartitions("part", "batch_id")
    return sorted_rows.mapInArrow(
        resolve_partitions, "part int, batch_id bigint, accepted boolean"
    )


def _resolve_partition_batches(
    offers: Iterator[tuple],
) -> Iterator[tuple[int, bool | None]]:
    stored_ids = set()
    pending_ids = set()
    first_batch = None
    for batch_id, batch_rows in groupby(offers, key=itemgetter(1)):
        first_batch = batch_id if first_batch is None else first_batch
        dated_ids = []
        is_pending = False
        is_rejected = False
        for (
            _,
            _,
            id_,
            undated,
            first_accepted_batch,
            first_possible_batch,
        ) in batch_rows:
            if not undated:
                dated_ids.append(id_)
            elif id_ in stored_ids or (
                first_accepted_batch is not None and first_accepted_batch < batch_id
            ):
                continue
            elif id_ in pending_ids or (
                first_possible_batch is not None and first_possible_batch < first_batch
            ):
                is_pending = True
            else:
                is_rejected = True
        if not is_rejected:
            (pending_ids if is_pending else stored_ids).update(dated_ids)
        yield batch_id, False if is_rejected else None if is_pending else True


def select_rows_to_store(new_rows: DataFrame, rejected_batches: DataFrame) -> DataFrame:
    """Return all rows for each id from the first accepted batch that contains it."""
    accepted = lookup_join(new_rows, rejected_batches, ["batch_id"], "left_anti")
    multi_batch_ids = (
        accepted.groupBy("id")
        .agg(
            F.min("batch_id").alias("first_batch"),
            F.max("batch_id").alias("last_batch"),
        )
        .filter(F.col("first_batch") < F.col("last_batch"))
        .drop("last_batch")
    )
    is_first = F.isnull("first_batch") | (F.col("first_batch") == F.col("batch_id"))
    return (
        lookup_join(accepted, multi_batch_ids, ["id"], "left")
        .filter(is_first)
        .drop("first_batch")
    )
