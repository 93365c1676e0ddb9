"""Data quality checks and approximate statistics for the stored transactions."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.reports import estimates, quality
from tillbook.sources.datasets import read_dataset, read_stored


def daily_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions that reports skip or treat as zero, per date."""
    return quality.compute_daily_quality(read_stored(spark, data_dir))


def repeated_stored_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in the stored transactions."""
    return quality.find_duplicate_ids(read_stored(spark, data_dir))


def product_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of the same product name."""
    return quality.find_name_variants(read_stored(spark, data_dir))


def reconcile_legacy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the legacy export with the stored table by date."""
    legacy = read_dataset(spark, data_dir, "legacy_transactions")
    return quality.reconcile(legacy, read_stored(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform, reproducible sample of five transactions per date."""
    return quality.sample_for_audit(read_stored(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct id and product counts, per month and overall."""
    return estimates.estimate_distinct_counts(read_stored(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of each product's amounts."""
    return estimates.estimate_amount_quantiles(read_stored(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that account for at least 0.5% of transactions with a non-null name."""
    return estimates.find_frequent_products(read_stored(spark, data_dir))
