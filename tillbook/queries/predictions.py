"""Queries that train models on the stored transactions and apply them."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import demand, line_amounts, unusual_uploads, weekday_segments
from tillbook.queries.defaults import FORECAST_START
from tillbook.sources.datasets import read_dataset, read_stored


def forecast_product_units(
    spark: SparkSession, data_dir: str, start_date: datetime.date = FORECAST_START
) -> DataFrame:
    """Return a two-week sales forecast per product, alongside actual sales."""
    return demand.backtest(read_stored(spark, data_dir), start_date)


def estimate_line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimated and reported amount of each incoming sale or purchase."""
    prices = line_amounts.fit(read_stored(spark, data_dir))
    estimated = line_amounts.estimate(
        read_dataset(spark, data_dir, "load_batches"), prices
    )
    return estimated.select("batch_id", "row_no", "amount_inc_tax", "estimated_inc_tax")


def segment_products_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into four segments by weekday sales pattern."""
    return weekday_segments.segment_products(read_stored(spark, data_dir))


def detect_unusual_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all pending uploads by deviation from their sender's profile."""
    rows = read_dataset(spark, data_dir, "upload_rows")
    signals = unusual_uploads.compute_upload_signals(rows, read_stored(spark, data_dir))
    return unusual_uploads.rank_uploads(
        signals, unusual_uploads.build_sender_profiles(signals)
    )
