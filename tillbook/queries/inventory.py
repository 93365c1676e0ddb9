"""Stock, cost and price queries."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.reports import prices, stock
from tillbook.sources.datasets import read_stored


def stock_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units bought, sold and in stock per product and date."""
    return stock.compute_stock_position(read_stored(spark, data_dir))


def negative_stock_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a product's stock was negative."""
    return stock.find_negative_stock_periods(read_stored(spark, data_dir))


def fifo_cost_of_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and FIFO cost of sales per product."""
    return stock.compute_fifo_cost_of_sales(read_stored(spark, data_dir))


def moving_average_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily stock value at the moving average purchase cost."""
    return stock.compute_moving_average_cost(read_stored(spark, data_dir))


def unit_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's selling prices with their validity periods."""
    return prices.build_price_history(read_stored(spark, data_dir))


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose unit price is an outlier relative to the product's median."""
    return prices.find_price_outliers(read_stored(spark, data_dir))
