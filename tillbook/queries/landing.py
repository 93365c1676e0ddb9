"""Queries that inspect the landed files before loading."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.records import read_records
from tillbook.reports import files
from tillbook.sources.datasets import read_csv_uploads


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV file's date, size and record count."""
    return files.build_manifest(read_csv_uploads(spark, data_dir))


def read_landing_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV records as strings, mapping fields to columns by each file's header."""
    return read_records(read_csv_uploads(spark, data_dir))


def check_upload_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and extra columns in each file's header."""
    return files.check_columns(read_csv_uploads(spark, data_dir))


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejection reasons per file, with the first record affected by each."""
    return files.summarize_rejection_reasons(read_csv_uploads(spark, data_dir))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose content exactly duplicates an earlier upload."""
    return files.find_resent_files(read_csv_uploads(spark, data_dir))


def missing_upload_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges for which a sender has no file."""
    return files.missing_days(read_csv_uploads(spark, data_dir))
