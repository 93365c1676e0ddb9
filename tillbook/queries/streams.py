"""Queries that run the streaming jobs on the tables in the data directory.

Each table is replayed in full, split into `num_batches` batches. The stream stops after each
batch and restarts from its checkpoint for the next.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.dedup import with_upload_arrival
from tillbook.queries.workspace import Workspace
from tillbook.sources.datasets import read_dataset, read_stored
from tillbook.sources.landing import read_landing
from tillbook.sources.summaries import BalanceTable, DailyTotalsTable
from tillbook.streaming import monitors
from tillbook.streaming.feeds import split_into_batches, replay, read_parquet_stream
from tillbook.streaming.ingest import start_ingest
from tillbook.streaming.summaries import start_daily_totals, start_running_balances


def ingest_uploads_stream(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Ingest the landed files as a stream and return the appended rows."""
    workspace = Workspace(spark, data_dir)
    input_path = workspace.path("inbox.parquet")
    checkpoint_path = workspace.path("progress")
    landed_files = read_landing(spark, workspace.landing)

    def start_query():
        return start_ingest(
            spark, input_path, workspace.archive, workspace.table, checkpoint_path
        )

    replay(
        split_into_batches(landed_files, F.col("uploaded_at"), num_batches),
        input_path,
        start_query,
    )
    return workspace.added.read()


def stream_daily_totals(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Compute streaming daily counts and totals of the transactions added by uploads."""
    workspace = Workspace(spark, data_dir)
    input_path = workspace.path("inbox")
    totals = DailyTotalsTable(spark, workspace.path("totals"))
    rows = read_dataset(spark, data_dir, "upload_rows")

    def start_query():
        stream = read_parquet_stream(spark, input_path, rows.schema)
        return start_daily_totals(
            stream, workspace.table, totals, workspace.path("progress")
        )

    replay(
        split_into_batches(
            with_upload_arrival(rows), F.col("uploaded_at"), num_batches
        ),
        input_path,
        start_query,
    )
    return totals.read()


def stream_running_balance(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Maintain each product's running balances as transactions arrive out of date order."""
    workspace = Workspace(spark, data_dir)
    input_path = workspace.path("inbox")
    balances = BalanceTable(spark, workspace.path("balances"))
    rows = read_stored(spark, data_dir)

    def start_query():
        stream = read_parquet_stream(spark, input_path, rows.schema)
        return start_running_balances(stream, balances, workspace.path("progress"))

    replay(split_into_batches(rows, F.hash("id"), num_batches), input_path, start_query)
    return balances.read()


def _run_monitor(
    spark: SparkSession, data_dir: str, num_batches: int, table_cls, start_monitor
) -> DataFrame:
    workspace = Workspace(spark, data_dir)
    input_path = workspace.path("inbox")
    table = table_cls(spark, workspace.path("figures"))
    rows = read_dataset(spark, data_dir, "upload_rows")

    def start_query():
        return start_monitor(
            read_parquet_stream(spark, input_path, rows.schema),
            table,
            workspace.path("progress"),
        )

    replay(
        split_into_batches(rows, F.col("uploaded_at"), num_batches),
        input_path,
        start_query,
    )
    return table.read()


def stream_rejection_monitor(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Compute streaming counts of rejected rows per arrival hour."""
    table_cls = monitors.HourlyRejections
    start_monitor = monitors.start_rejection_monitor
    return _run_monitor(spark, data_dir, num_batches, table_cls, start_monitor)


def stream_resent_id_alerts(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Generate streaming alerts for ids that appear in more than one upload."""
    table_cls = monitors.ResentIdAlerts
    start_monitor = monitors.start_resent_id_alerts
    return _run_monitor(spark, data_dir, num_batches, table_cls, start_monitor)
