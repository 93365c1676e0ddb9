"""Streaming updates to the daily totals and running balance tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.dedup import select_new_transactions, with_upload_arrival
from tillbook.operators.records import with_file_date
from tillbook.operators.validation import to_transactions, validate
from tillbook.scratch import checkpoint
from tillbook.sources.id_index import StoredIds
from tillbook.sources.summaries import BalanceTable, DailyTotalsTable
from tillbook.sources.transactions import TransactionTable
from tillbook.streaming.feeds import start


def start_daily_totals(
    upload_rows: DataFrame,
    table: TransactionTable,
    totals_table: DailyTotalsTable,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains daily totals of new transactions, deduplicated by id.

    `upload_rows` is a stream of untyped rows in which no upload is split across micro-batches.
    An upload's arrival time is that of its first row. New transactions are appended to `table`,
    whose ids are used to deduplicate later batches. The totals cover only appended transactions
    and exclude the table's historical data.
    """
    stored_ids = StoredIds(table)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        transactions_df = checkpoint(
            to_transactions(validate(with_file_date(with_upload_arrival(batch_df))))
        )
        dated_df = transactions_df.filter(F.isnotnull("transaction_date"))
        stored_ids.store(
            checkpoint(
                select_new_transactions(dated_df, stored_ids.relevant_to(dated_df))
            )
        )
        totals_table.refresh(table.without_history())

    return start(upload_rows, process_batch, progress, every)


def start_running_balances(
    transactions_df: DataFrame,
    balance_table: BalanceTable,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains daily and cumulative balances per product.

    Transactions may arrive out of order: a late row also updates its product's balances for
    subsequent days.
    """
    return start(transactions_df, balance_table.add, progress, every)
