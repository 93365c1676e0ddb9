"""Estimate a transaction's amount as its quantity times the unit price at the time."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.functions.money import is_trade
from tillbook.operators.batches import with_typed_dates
from tillbook.operators.joins import lookup_join
from tillbook.operators.medians import lower_medians
from tillbook.scratch import checkpoint

# A monthly price that differs from the product's median by more than this factor is treated as a
# data entry error, unless it is based on at least MIN_SAMPLE_ROWS rows.
MAX_PRICE_RATIO = 3
MIN_SAMPLE_ROWS = 3

_PRODUCT_KEYS = ["name", "category"]
_PRODUCT_MONTH_KEYS = [*_PRODUCT_KEYS, "month_start"]


def _filter_eligible_rows(df: DataFrame) -> DataFrame:
    return df.filter(is_trade() & (F.col("quantity") > 0))


def fit(transactions: DataFrame) -> DataFrame:
    """Compute the monthly median tax-inclusive `price` of each product's sales and purchases."""
    unit_prices = (
        _filter_eligible_rows(transactions)
        .filter(F.isnotnull("name") & (F.col("amount_inc_tax") > 0))
        .withColumn("price", F.col("amount_inc_tax").cast("double") / F.col("quantity"))
        .select(*_PRODUCT_KEYS, month_start(), "price")
    )
    median_price = F.percentile_approx("price", 0.5).over(
        Window.partitionBy(*_PRODUCT_KEYS)
    )
    is_plausible = F.col("swing").between(1 / MAX_PRICE_RATIO, MAX_PRICE_RATIO)
    return checkpoint(
        lower_medians(unit_prices, _PRODUCT_MONTH_KEYS, "price")
        .withColumnRenamed("median", "price")
        .withColumn("swing", F.col("price") / median_price)
        .filter(is_plausible | (F.col("row_count") >= MIN_SAMPLE_ROWS))
        .drop("swing")
    )


def estimate(df: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the sales and purchases in `df` with a positive quantity, adding `estimated_inc_tax`.

    Uses the price for the row's month, falling back to the latest earlier price, then to the first
    later one. Undated rows use the latest price, and unknown products use their category's weighted
    geometric mean. The row's own amounts are never used.
    """
    month = F.coalesce(month_start(), F.lit(datetime.date.max))
    eligible_df = with_typed_dates(_filter_eligible_rows(df)).withColumn(
        "month_start", month
    )

    running_window = Window.partitionBy(*_PRODUCT_KEYS).orderBy("month_start")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    filled_price = F.coalesce(
        F.last("price", ignorenulls=True).over(running_window),
        F.first("price", ignorenulls=True).over(full_window),
    )
    as_of_prices = (
        eligible_df.select(*_PRODUCT_MONTH_KEYS, F.lit(True).alias("wanted"))
        .distinct()
        .unionByName(prices, allowMissingColumns=True)
        .withColumn("price", filled_price)
        .filter("wanted")
        .select(*_PRODUCT_MONTH_KEYS, "price")
    )

    geometric_mean = F.exp(
        F.sum(F.log("price") * F.col("row_count")) / F.sum("row_count")
    )
    # Small enough to broadcast: one row for sales and one for purchases.
    category_prices = F.broadcast(
        prices.groupBy("category").agg(geometric_mean.alias("typical_price"))
    )
    estimated_amount = F.col("quantity") * F.coalesce(
        "price", "typical_price", F.lit(0.0)
    )
    return (
        lookup_join(eligible_df, as_of_prices, _PRODUCT_MONTH_KEYS, "left")
        .join(category_prices, "category", "left")
        .select(*df.columns, estimated_amount.alias("estimated_inc_tax"))
    )
