"""Unit prices, derived from line totals before tax."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import from_cents, is_sale, is_trade, unit_price_cents
from tillbook.operators.dedup import get_latest_rows
from tillbook.operators.joins import lookup_join
from tillbook.operators.medians import lower_medians


def _with_unit_price(transactions: DataFrame) -> DataFrame:
    has_price = (
        F.isnotnull("name") & (F.col("quantity") > 0) & (F.col("amount_excl_tax") > 0)
    )
    return transactions.filter(has_price).withColumn("cents", unit_price_cents())


def build_price_history(transactions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of selling prices; `valid_until` is null for the current price.

    A product's daily price is the mode of its sale prices, with ties broken by the highest price.
    Days without sales don't end a period.
    """
    sales = _with_unit_price(
        transactions.filter(is_sale() & F.isnotnull("transaction_date"))
    )
    price_counts = sales.groupBy("name", "transaction_date", "cents").count()
    daily_prices = get_latest_rows(
        price_counts, ["name", "transaction_date"], order=["count", "cents"]
    )

    window = Window.partitionBy("name").orderBy("transaction_date")
    periods = (
        daily_prices.withColumn(
            "changed", F.col("cents") != F.lag("cents").over(window)
        )
        .withColumn("period", F.count_if("changed").over(window))
        .groupBy("name", "period", "cents")
        .agg(
            F.min("transaction_date").alias("valid_from"),
            F.count("*").alias("selling_days"),
        )
    )
    next_period_start = F.lead("valid_from").over(
        Window.partitionBy("name").orderBy("period")
    )
    return periods.select(
        "name",
        "valid_from",
        next_period_start.alias("valid_until"),
        from_cents(F.col("cents")).alias("unit_price"),
        "selling_days",
    )


def find_price_outliers(transactions: DataFrame, factor: int = 10) -> DataFrame:
    """Find transactions priced more than `factor` times above or below their product's median.

    Sales and purchases have separate medians. Data entry errors like these pass validation and
    distort the balances.
    """
    keys = ["name", "category"]
    priced_trades = _with_unit_price(transactions.filter(is_trade()))
    medians = lower_medians(priced_trades, keys, "cents").drop("row_count")
    is_outlier = f"cents > try_multiply(median, {factor}) OR try_multiply(cents, {factor}) < median"
    return (
        lookup_join(priced_trades, medians, keys)
        .filter(is_outlier)
        .select(
            "id",
            *keys,
            "transaction_date",
            from_cents(F.col("cents")).alias("unit_price"),
            from_cents(F.col("median")).alias("median_price"),
        )
    )
