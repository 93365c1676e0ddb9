"""Schemas and readers for the input tables in a data directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.records import csv_files
from tillbook.schema import (
    LANDING_SCHEMA,
    MONEY_TYPE,
    RAW_UPLOAD_SCHEMA,
    TRANSACTION_SCHEMA,
    require_columns,
)
from tillbook.sources import filesystem
from tillbook.sources.landing import read_landing

SCHEMAS = {
    "stored_transactions": TRANSACTION_SCHEMA,
    "landing_files": LANDING_SCHEMA,
    "upload_rows": (
        "upload_id bigint, row_no bigint, file_name string, uploaded_at timestamp_ntz, "
        f"{RAW_UPLOAD_SCHEMA}"
    ),
    "load_batches": (
        "batch_id bigint, row_no bigint, id string, category string, name string, quantity bigint, "
        f"amount_excl_tax {MONEY_TYPE}, amount_inc_tax {MONEY_TYPE}, transaction_date string"
    ),
    "legacy_transactions": (
        "id string, category string, name string, quantity bigint, "
        "amount_excl_tax double, amount_inc_tax double, transaction_date string"
    ),
    "report_requests": "request_id bigint, product_name string, transaction_date date",
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of the named table."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema.

    An explicit schema hides missing, extra or differently cased columns. Since `upload_rows` is
    external input, its actual columns are validated, and a mismatch raises `ColumnError`.
    """
    path = dataset_path(data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if name == "upload_rows":
        require_columns(spark.read.parquet(path).columns, df.columns)
    return df


def read_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored transactions, the input to most queries."""
    return read_dataset(spark, data_dir, "stored_transactions")


def landing_location(spark: SparkSession, data_dir: str) -> str:
    """Return the `landing_files` upload directory if it exists, else that table's Parquet path."""
    folder = f"{data_dir}/landing_files"
    return (
        folder
        if filesystem.exists(spark, folder)
        else dataset_path(data_dir, "landing_files")
    )


def read_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV files in the landing area, with one row per file or chunk."""
    return csv_files(read_landing(spark, landing_location(spark, data_dir)))
