"""Queries that run batch ingestion of the landed files, end to end or by stage."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.records import reassemble_files
from tillbook.plans.ingest import (
    extract,
    ingest,
    ingest_each_folder,
    rebuild,
    transform,
)
from tillbook.queries.defaults import DAY, PRODUCT
from tillbook.queries.workspace import Workspace
from tillbook.reports.questions import answer_stakeholder_questions
from tillbook.schema import TRANSACTION_COLUMNS
from tillbook.scratch import new_scratch_path
from tillbook.sources.archive import Archive
from tillbook.sources.datasets import read_csv_uploads
from tillbook.sources.landing import read_landing
from tillbook.sources.summaries import BalanceTable
from tillbook.sources.transactions import TransactionTable


def ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive, validate and load the landed files, then return the full table."""
    workspace = Workspace(spark, data_dir)
    ingest(spark, workspace.landing, workspace.archive, workspace.table)
    return workspace.table.read()


def ingest_folder_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each landing folder with exactly one CSV file and return every folder's outcome."""
    workspace = Workspace(spark, data_dir)
    return ingest_each_folder(
        spark, workspace.landing, workspace.archive, workspace.table
    )


def ingest_and_answer_questions(
    spark: SparkSession, data_dir: str, day: datetime.date = DAY, product: str = PRODUCT
) -> DataFrame:
    """Load the landed files, create the `transactions` view and run stakeholder queries on it."""
    workspace = Workspace(spark, data_dir)
    ingest(spark, workspace.landing, workspace.archive, workspace.table)
    workspace.table.create_view("transactions")
    return answer_stakeholder_questions(spark.table("transactions"), day, product)


def archive_raw_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the landed files unchanged, and read the archive back."""
    archive = Archive(spark, new_scratch_path(spark, "archive"))
    extract(read_csv_uploads(spark, data_dir), archive)
    columns = (
        "file_name",
        "file_year",
        "file_month",
        "file_day",
        "upload_id",
        "file_text",
    )
    return reassemble_files(archive.raw.read()).select(*columns)


def restore_archived_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archive to plain files, then read them back and list them with checksums."""
    workspace = Workspace(spark, data_dir)
    archive = Archive(spark, workspace.archive)
    extract(read_csv_uploads(spark, data_dir), archive)
    archive.raw.restore(workspace.path("restored"))
    return reassemble_files(read_landing(spark, workspace.path("restored"))).select(
        F.substring_index("folder", "/", -3).alias("folder"),
        "file_name",
        F.octet_length("file_text").cast("bigint").alias("size_bytes"),
        F.sha2("file_text", 256).alias("sha256"),
    )


def transform_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload as typed, dated rows ready to load; also write snapshots and quarantine."""
    archive = Archive(spark, new_scratch_path(spark, "archive"))
    transactions = transform(read_csv_uploads(spark, data_dir), archive)
    return transactions.select("upload_id", *TRANSACTION_COLUMNS)


def rebuild_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the landed files, then build a new table from the archive alone."""
    archive_path = new_scratch_path(spark, "archive")
    table = TransactionTable(spark, new_scratch_path(spark, "transactions"))
    extract(read_csv_uploads(spark, data_dir), Archive(spark, archive_path))
    rebuild(spark, archive_path, table)
    return table.read()


def rebuild_from_all_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the landed files, replay every archived upload and return the inserted rows."""
    workspace = Workspace(spark, data_dir)
    extract(read_csv_uploads(spark, data_dir), Archive(spark, workspace.archive))
    rebuild(spark, workspace.archive, workspace.table, all_uploads=True)
    return workspace.added.read()


def refresh_daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the balances, load the landed files, then refresh and return the changed rows."""
    workspace = Workspace(spark, data_dir)
    balances = BalanceTable(spark, workspace.path("balances"))
    balances.refresh(workspace.table)
    ingest(spark, workspace.landing, workspace.archive, workspace.table)
    return balances.refresh(workspace.table)
