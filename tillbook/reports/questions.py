"""Reports that answer stakeholder questions about the stored transactions."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup_join
from tillbook.reports.balances import (
    balance,
    compute_product_running_balance,
    cumulative_window,
)
from tillbook.reports.totals import count_transactions, compute_total_amount
from tillbook.schema import SELL, TOTAL_TYPE
from tillbook.scratch import checkpoint


def answer_stakeholder_questions(
    transactions: DataFrame, day: datetime.date, product: str
) -> DataFrame:
    """Return the four standard metrics as rows of `question`, `transaction_date` and `answer`.

    The metrics are the day's `count_on_date`, the overall `sell_total`, and the product's `balance`
    and `cumulated_balance` on each of its transaction dates.
    """
    day_count = count_transactions(transactions, on=day).select(
        F.lit("count_on_date").alias("question"),
        F.lit(day).alias("transaction_date"),
        F.col("row_count").cast(TOTAL_TYPE).alias("answer"),
    )
    sales_total = compute_total_amount(transactions, SELL).select(
        F.lit("sell_total").alias("question"), F.col("total_inc_tax").alias("answer")
    )
    balances = compute_product_running_balance(transactions, product).unpivot(
        "transaction_date", ["balance", "cumulated_balance"], "question", "answer"
    )
    return day_count.unionByName(sales_total, allowMissingColumns=True).unionByName(
        balances
    )


def answer_requests(
    requests: DataFrame, transactions: DataFrame, default_product: str
) -> DataFrame:
    """Answer a batch of requests, each with its own `product_name` and `transaction_date`.

    `date_row_count` counts the date's transactions across all products. `balance` is the product's
    balance on that date, and `balance_to_date` is its running total, including undated
    transactions. A request without a product uses `default_product`; a request without a date gets
    a count of 0 and null balances.

    The history is scanned once and aggregated by product and day. The distinct request keys are
    unioned with the requested products' daily totals, so a single running sum answers all requests
    without a range join.
    """
    keys = ["name", "transaction_date"]
    daily = checkpoint(
        transactions.groupBy(*keys).agg(balance(), F.count("*").alias("count"))
    )
    requested = requests.withColumn(
        "name", F.coalesce("product_name", F.lit(default_product))
    )
    request_keys = (
        requested.select(*keys, F.lit(True).alias("asked")).dropna().distinct()
    )
    balances = (
        daily.drop("count")
        .join(requested.select("name").distinct(), "name", "left_semi")
        .unionByName(request_keys, allowMissingColumns=True)
        .repartition("name")
        .groupBy(*keys)
        .agg(F.sum("balance").alias("balance"), F.bool_or("asked").alias("asked"))
        .withColumn("balance_to_date", F.sum("balance").over(cumulative_window()))
        .filter("asked")
        .drop("asked")
    )
    dated_totals = daily.filter(F.isnotnull("transaction_date"))
    counts = dated_totals.groupBy("transaction_date").agg(F.sum("count").alias("count"))
    joined = lookup_join(
        lookup_join(requested, balances, keys, "left"),
        counts,
        ["transaction_date"],
        "left",
    )
    date_row_count = F.coalesce("count", F.lit(0)).alias("date_row_count")
    return joined.select("request_id", date_row_count, "balance", "balance_to_date")
