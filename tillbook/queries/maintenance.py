"""Table maintenance after loading: compaction and data corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.dedup import find_superseded_uploads
from tillbook.operators.records import is_csv
from tillbook.plans.corrections import replay_quarantine, withdraw
from tillbook.plans.ingest import ingest_listed
from tillbook.queries.workspace import Workspace
from tillbook.reports.totals import compare_totals_to_balances
from tillbook.schema import TRANSACTION_COLUMNS
from tillbook.sources.archive import Archive
from tillbook.sources.landing import open_landing
from tillbook.sources.summaries import BalanceTable
from tillbook.sources.transactions import TransactionTable
from tillbook.streaming.feeds import split_into_batches


def maintain_table_across_runs(
    spark: SparkSession, data_dir: str, num_runs: int = 2
) -> DataFrame:
    """Load the landed files in several runs, reopening the table from its location each time.

    Each run refreshes the same balance table, and the transaction table is compacted between runs.
    Returns the control totals per date for both tables.
    """
    workspace = Workspace(spark, data_dir)
    workspace.table.identity()
    landing = open_landing(spark, workspace.landing)
    archive = Archive(spark, workspace.archive)
    balances = BalanceTable(spark, workspace.path("balances"))
    batches = split_into_batches(
        landing.listing().filter(is_csv()), F.col("uploaded_at"), num_runs
    )
    for run_index, listing in enumerate(batches):
        table = TransactionTable(spark, workspace.table.location)
        if run_index:
            table.compact()
            balances.refresh(table)
        ingest_listed(landing, listing, archive, table)
        balances.refresh(table)
    reopened = TransactionTable(spark, workspace.table.location)
    return compare_totals_to_balances(reopened.read(), balances.read())


def replay_quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, then recover and return rows quarantined for extra columns or decimal commas."""
    workspace, _ = _ingest_into_workspace(spark, data_dir)
    repairs = {"extra_columns": True, "decimal_commas": True}
    recovered = replay_quarantine(spark, workspace.archive, workspace.table, **repairs)
    return recovered.select("upload_id", *TRANSACTION_COLUMNS)


def withdraw_loaded_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, roll back uploads superseded by one with the same name, and return the changes."""
    workspace, listing = _ingest_into_workspace(spark, data_dir)
    return withdraw(
        find_superseded_uploads(listing), workspace.archive, workspace.table
    )


def _ingest_into_workspace(
    spark: SparkSession, data_dir: str
) -> tuple[Workspace, DataFrame]:
    workspace = Workspace(spark, data_dir)
    landing = open_landing(spark, workspace.landing)
    listing = landing.listing().filter(is_csv())
    ingest_listed(landing, listing, Archive(spark, workspace.archive), workspace.table)
    return workspace, listing
