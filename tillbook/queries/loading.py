"""Queries for loading typed rows, running pre-load checks and compacting the history."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.joins import anti_join_history
from tillbook.plans.load import compact, import_legacy, load_batches
from tillbook.queries.workspace import Workspace
from tillbook.reports import batches
from tillbook.reports.totals import compute_monthly_control_totals
from tillbook.scratch import new_scratch_path
from tillbook.sources.datasets import read_dataset, read_stored
from tillbook.sources.id_screen import IdBloomFilter


def _read_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "load_batches")


def load_new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the batches in order, then return the full table."""
    workspace = Workspace(spark, data_dir)
    load_batches(_read_batches(spark, data_dir), workspace.table)
    return workspace.table.read()


def unseen_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming rows whose id isn't stored on any date."""
    return anti_join_history(
        _read_batches(spark, data_dir), read_stored(spark, data_dir)
    )


def check_required_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether all new rows in each batch have a date."""
    return batches.check_batch_dates(
        _read_batches(spark, data_dir), read_stored(spark, data_dir)
    )


def conflicting_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming rows that conflict with the stored transaction of the same id."""
    return batches.find_conflicting_resends(
        _read_batches(spark, data_dir), read_stored(spark, data_dir)
    )


def approx_known_id_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Bloom filter of the stored ids and test the incoming ids against it."""
    workspace = Workspace(spark, data_dir)
    bloom_filter = IdBloomFilter(spark, workspace.path("id_screen"))
    bloom_filter.refresh(workspace.table)
    incoming = _read_batches(spark, data_dir).select("batch_id", "row_no", "id")
    return bloom_filter.screen(incoming.dropna(subset=["id"]))


def import_legacy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the legacy database export and return the inserted rows."""
    workspace = Workspace(spark, data_dir)
    legacy_rows = read_dataset(spark, data_dir, "legacy_transactions")
    import_legacy(legacy_rows, workspace.table, workspace.path("quarantine"))
    return workspace.added.read()


def compact_history_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history by month and return control totals for the new table."""
    table = compact(
        read_stored(spark, data_dir), new_scratch_path(spark, "transactions")
    )
    return compute_monthly_control_totals(table.read())
