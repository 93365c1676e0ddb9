"""Counts and totals of the stored transactions. Rows are not deduplicated."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.functions.money import is_sale, total
from tillbook.operators.joins import join


def count_transactions(
    transactions: DataFrame, on: datetime.date | None = None
) -> DataFrame:
    """Return one row with the transactions' `row_count`, optionally filtered to one date."""
    if on is not None:
        transactions = transactions.filter(F.col("transaction_date") == on)
    return transactions.agg(F.count("*").alias("row_count"))


def compute_total_amount(
    transactions: DataFrame, category: str | None = None
) -> DataFrame:
    """Return one row with `total_inc_tax`, optionally for one category; 0 if no rows match.

    Amounts are line totals, so they aren't multiplied by quantity. Purchases also add to the total.
    """
    if category is not None:
        transactions = transactions.filter(F.col("category") == category)
    return transactions.agg(total(F.col("amount_inc_tax")).alias("total_inc_tax"))


def compute_daily_control_totals(transactions: DataFrame) -> DataFrame:
    """Return daily row counts, distinct id counts and totals to detect lost or duplicated rows."""
    return transactions.groupBy("transaction_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("id").alias("distinct_ids"),
        total(F.col("amount_inc_tax")).alias("total_inc_tax"),
    )


def compute_monthly_control_totals(transactions: DataFrame) -> DataFrame:
    """Return monthly row and distinct id counts, date ranges and totals to verify a rewrite."""
    return transactions.groupBy(month_start()).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("id").alias("distinct_ids"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        total(F.col("amount_excl_tax")).alias("total_excl_tax"),
        total(F.col("amount_inc_tax")).alias("total_inc_tax"),
    )


def get_top_products_by_month(transactions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's top products by sales including tax, with their share of its sales."""
    sales = (
        transactions.filter(is_sale())
        .dropna(subset=["name", "transaction_date", "amount_inc_tax"])
        .groupBy(month_start(), "name")
        .agg(total(F.col("amount_inc_tax")).alias("sell_total"))
    )
    # Join the monthly totals, because a window sum would prevent Spark from applying the top-N
    # limit within each task before the shuffle.
    monthly_totals = sales.groupBy("month_start").agg(
        F.sum("sell_total").alias("month_total")
    )
    rank_window = Window.partitionBy("month_start").orderBy(
        F.desc("sell_total"), "name"
    )
    share = F.try_divide(
        F.col("sell_total").cast("double"), F.col("month_total").cast("double")
    )
    return (
        sales.withColumn("sales_rank", F.row_number().over(rank_window))
        .filter(F.col("sales_rank") <= top_n)
        .join(monthly_totals, "month_start")
        .select(
            "month_start",
            "sales_rank",
            "name",
            "sell_total",
            share.alias("month_share"),
        )
    )


def compare_totals_to_balances(
    transactions: DataFrame, balances: DataFrame
) -> DataFrame:
    """Return each date's transaction count and total with the count and sum of saved balances."""
    totals = transactions.groupBy("transaction_date").agg(
        F.count("*").alias("row_count"),
        total(F.col("amount_inc_tax")).alias("total_inc_tax"),
    )
    balance_totals = balances.groupBy("transaction_date").agg(
        F.count("*").alias("product_count"), F.sum("balance").alias("balance")
    )
    return join(totals, balance_totals, ["transaction_date"], "left").fillna(
        {"product_count": 0}
    )
