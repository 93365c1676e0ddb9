"""Load rows that are already typed into the transaction table.

Loads are insert-only and idempotent: only ids that aren't stored on any date are inserted, and
existing rows are never updated. Unlike ingestion, a load keeps duplicate rows of a new id.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import float_to_amount
from tillbook.operators.batches import (
    find_rejected_batches,
    select_rows_to_store,
    with_typed_dates,
)
from tillbook.operators.joins import anti_join_history
from tillbook.schema import TRANSACTION_COLUMNS, TRANSACTION_TYPES
from tillbook.scratch import checkpoint
from tillbook.sources.datasets import SCHEMAS
from tillbook.sources.id_index import StoredIds
from tillbook.sources.tables import Table
from tillbook.sources.transactions import TransactionTable, as_table

log = logging.getLogger(__name__)

# Sentinel that the legacy loader wrote for null strings.
LEGACY_ABSENT_TEXT = "nan"


class LegacyQuarantine(Table):
    """Rows of the old export that have no readable date, as they were exported."""

    schema = SCHEMAS["legacy_transactions"]


def load(batch: DataFrame, table: TransactionTable | str) -> None:
    """Load one batch. Raises `ValueError` before writing anything if a new row lacks a date."""
    stored_ids = StoredIds(as_table(batch.sparkSession, table))
    incoming = with_typed_dates(batch.select(*TRANSACTION_COLUMNS))
    new_rows = checkpoint(anti_join_history(incoming, stored_ids.relevant_to(incoming)))
    if undated_count := new_rows.filter(F.isnull("transaction_date")).count():
        raise ValueError(f"{undated_count} new transactions have no readable date")
    stored_ids.store(new_rows)


def load_batches(batches: DataFrame, table: TransactionTable | str) -> DataFrame:
    """Load multiple batches in one job, as if loaded sequentially in `batch_id` order.

    A batch in which a new row lacks a date is rejected entirely, without blocking later batches.
    Returns the ids of the rejected batches.
    """
    stored_ids = StoredIds(as_table(batches.sparkSession, table))
    incoming = with_typed_dates(batches.select("batch_id", *TRANSACTION_COLUMNS))
    new_rows = checkpoint(anti_join_history(incoming, stored_ids.relevant_to(incoming)))
    rejected_batches = find_rejected_batches(new_rows)
    stored_ids.store(checkpoint(select_rows_to_store(new_rows, rejected_batches)))
    if rejected_count := rejected_batches.count():
        log.warning(
            "%d batches were refused because a new row has no readable date",
            rejected_count,
        )
    return rejected_batches


def import_legacy(
    legacy_rows: DataFrame, table: TransactionTable | str, quarantine_path: str
) -> None:
    """Load the legacy database export, which has string dates and floating-point amounts.

    New rows without a parseable date are written to `quarantine_path` instead.
    """
    stored_ids = StoredIds(as_table(legacy_rows.sparkSession, table))
    incoming = legacy_rows.select(
        *TRANSACTION_COLUMNS, F.col("transaction_date").alias("date_text")
    )
    new_rows = checkpoint(
        with_typed_dates(anti_join_history(incoming, stored_ids.relevant_to(incoming)))
    )

    is_undated = F.isnull("transaction_date")
    rejected_rows = new_rows.filter(is_undated).withColumn(
        "transaction_date", F.col("date_text")
    )
    LegacyQuarantine(legacy_rows.sparkSession, quarantine_path).append_unseen(
        rejected_rows, TRANSACTION_COLUMNS
    )

    text_columns = {
        name: F.nullif(name, F.lit(LEGACY_ABSENT_TEXT)) for name in ("category", "name")
    }
    amount_columns = {
        name: float_to_amount(name) for name in ("amount_excl_tax", "amount_inc_tax")
    }
    stored_ids.store(
        new_rows.filter(~is_undated).withColumns(text_columns | amount_columns)
    )


def compact(transactions: DataFrame, location: str) -> TransactionTable:
    """Rewrite transactions as a new table with few files per month, and return that table.

    The source is not modified. The write is skipped if the target already has identical rows, and a
    stale copy is overwritten. Raises `ValueError` if the target contains rows from another source.
    To compact a table in place, use `TransactionTable.compact`.
    """
    table = TransactionTable(transactions.sparkSession, location)
    source_checksum = _checksum(transactions)
    if table.commits() or table.history:
        if (target_checksum := _checksum(table.read())) == source_checksum:
            return table
        if target_checksum != table.lineage():
            raise ValueError(
                f"{location} holds transactions that a new copy would replace"
            )
    table.replace_all(transactions, lineage=source_checksum)
    return table


def _checksum(transactions: DataFrame) -> str:
    """Compute an order-independent checksum of the rows, including duplicates."""
    typed_columns = (
        F.col(name).cast(data_type).alias(name)
        for name, data_type in TRANSACTION_TYPES.items()
    )
    row_hash = F.xxhash64(F.to_json(F.struct(*typed_columns)))
    (hash_sum,) = transactions.agg(F.sum(row_hash.cast("decimal(38)"))).first()
    return f"{int(hash_sum or 0) % 2**64:016x}"
