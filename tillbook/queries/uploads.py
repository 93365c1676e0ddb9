"""Validation and audits of uploads that are already parsed into rows."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import dedup
from tillbook.operators.validation import get_valid_rows, validate
from tillbook.reports import uploads
from tillbook.schema import UPLOAD_COLUMNS
from tillbook.scratch import new_scratch_path
from tillbook.sources.archive import DailySnapshots, Quarantine
from tillbook.sources.datasets import read_dataset, read_stored


def _read_upload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "upload_rows")


def clean_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows, with integer quantities and amounts rounded to the cent."""
    valid_rows = get_valid_rows(validate(_read_upload_rows(spark, data_dir)))
    return valid_rows.select("upload_id", "row_no", *UPLOAD_COLUMNS)


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the invalid rows to a quarantine table, and read it back."""
    quarantine = Quarantine(spark, new_scratch_path(spark, "quarantine"))
    quarantine.add(validate(_read_upload_rows(spark, data_dir)))
    return quarantine.read().drop("raw_text", "uploaded_at", "arrived_on")


def rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and ids of rejected rows per upload."""
    return uploads.build_rejection_report(_read_upload_rows(spark, data_dir))


def drop_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows whose id is unique within their upload."""
    return dedup.drop_duplicate_ids(clean_typed_rows(spark, data_dir).drop("row_no"))


def write_once_daily_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each day's first upload as that day's snapshot, and read the snapshots back."""
    snapshots = DailySnapshots(spark, new_scratch_path(spark, "snapshots"))
    snapshots.add(_read_upload_rows(spark, data_dir))
    return snapshots.read()


def upload_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each upload's rows by load outcome, without loading them."""
    return uploads.build_load_audit(
        _read_upload_rows(spark, data_dir), read_stored(spark, data_dir)
    )


def never_loaded_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploaded ids that are not loaded into the table from any upload."""
    return uploads.find_never_loaded_ids(
        _read_upload_rows(spark, data_dir), read_stored(spark, data_dir)
    )


def late_upload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of arrival delays, in days, for each file date."""
    return uploads.compute_arrival_delays(_read_upload_rows(spark, data_dir))


def overlapping_upload_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group uploads that share transaction ids."""
    return uploads.group_overlapping_uploads(_read_upload_rows(spark, data_dir))
