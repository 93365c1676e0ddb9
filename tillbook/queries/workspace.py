"""Scratch workspace for queries that write output."""

from pyspark.sql import SparkSession

from tillbook.scratch import new_scratch_path
from tillbook.sources.datasets import dataset_path, landing_location
from tillbook.sources.transactions import TransactionTable


class Workspace:
    """A new scratch directory with a writable copy of the stored transactions in `data_dir`.

    `table` is that copy, and `added` exposes only the rows appended to it.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.root = new_scratch_path(spark, "workspace")
        self.landing = landing_location(spark, data_dir)
        self.archive = self.path("archive")
        history_path = dataset_path(data_dir, "stored_transactions")
        self.table = TransactionTable(spark, self.path("transactions"), history_path)
        self.added = self.table.without_history()

    def path(self, name: str) -> str:
        """Return the path of `name` within the workspace."""
        return f"{self.root}/{name}"
