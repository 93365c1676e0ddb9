"""Count, total, balance and tax queries over the stored transactions."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.queries.defaults import DAY, PRODUCT
from tillbook.reports import balances, questions, tax, totals
from tillbook.schema import SELL
from tillbook.sources.datasets import read_dataset, read_stored


def count_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all stored transactions."""
    return totals.count_transactions(read_stored(spark, data_dir))


def count_transactions_on_date(
    spark: SparkSession, data_dir: str, day: datetime.date = DAY
) -> DataFrame:
    """Count the transactions on the given date."""
    return totals.count_transactions(read_stored(spark, data_dir), on=day)


def total_amount_inc_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the tax-inclusive amounts of all transactions."""
    return totals.compute_total_amount(read_stored(spark, data_dir))


def total_sell_amount(
    spark: SparkSession, data_dir: str, category: str = SELL
) -> DataFrame:
    """Sum the tax-inclusive amounts for one category (sales by default)."""
    total = totals.compute_total_amount(read_stored(spark, data_dir), category)
    return total.toDF(f"{category.lower()}_total")


def product_daily_balance(
    spark: SparkSession, data_dir: str, product: str = PRODUCT
) -> DataFrame:
    """Return a product's daily balance (sales minus purchases)."""
    return balances.compute_product_daily_balance(read_stored(spark, data_dir), product)


def product_running_balance(
    spark: SparkSession, data_dir: str, product: str = PRODUCT
) -> DataFrame:
    """Return a product's daily and running balances."""
    return balances.compute_product_running_balance(
        read_stored(spark, data_dir), product
    )


def product_signed_ledger(
    spark: SparkSession, data_dir: str, product: str = PRODUCT
) -> DataFrame:
    """Return a product's transactions with the signed amounts that make up its balances."""
    return balances.build_product_ledger(read_stored(spark, data_dir), product)


def running_balance_all_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily and running balances of every product."""
    return balances.compute_running_balances(read_stored(spark, data_dir))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count, totals and balances per date across all products."""
    return balances.daily_totals(read_stored(spark, data_dir))


def balance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate balances by product and month, with subtotals."""
    return balances.compute_balance_rollup(read_stored(spark, data_dir))


def calendar_balance_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's balances as a gap-filled daily series."""
    return balances.compute_calendar_balances(read_stored(spark, data_dir))


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by sales for each month."""
    return totals.get_top_products_by_month(read_stored(spark, data_dir))


def answer_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all count and balance requests in one job."""
    requests = read_dataset(spark, data_dir, "report_requests")
    return questions.answer_requests(requests, read_stored(spark, data_dir), PRODUCT)


def tax_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that aren't taxed at the flat rate."""
    return tax.find_tax_mismatches(read_stored(spark, data_dir))


def monthly_tax_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tax collected, paid and due per month."""
    return tax.compute_monthly_tax_due(read_stored(spark, data_dir))
