"""Balances: sales minus purchases, including tax.

Every report aggregates by day before applying a window function. Window partition size is
therefore bounded by the number of days, regardless of how many transactions a product has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.functions.money import is_purchase, is_sale, signed_amount, total
from tillbook.schema import TOTAL_TYPE


def balance() -> Column:
    """Return an aggregate that sums the signed amounts, or is null if all of them are null."""
    return F.sum(signed_amount()).cast(TOTAL_TYPE).alias("balance")


def cumulative_window(keys: Sequence[str] = ("name",)) -> WindowSpec:
    """Return a cumulative window partitioned by `keys` and ordered by date, nulls first."""
    window = Window.partitionBy(*keys).orderBy("transaction_date")
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_cumulative_balance(
    daily_balances: DataFrame, keys: Sequence[str] = ("name",)
) -> DataFrame:
    """Add the running sum of `balance`. It is null where `balance` is null, and then resumes."""
    running_sum = F.sum("balance").over(cumulative_window(keys))
    return daily_balances.withColumn(
        "cumulated_balance", F.when(F.isnotnull("balance"), running_sum)
    )


def compute_daily_balances(transactions: DataFrame) -> DataFrame:
    """Compute the `balance` per product and transaction date, excluding null names."""
    named_transactions = transactions.filter(F.isnotnull("name"))
    return named_transactions.groupBy("name", "transaction_date").agg(balance())


def compute_running_balances(transactions: DataFrame) -> DataFrame:
    """Compute the daily and cumulative balance per product, excluding null names."""
    return with_cumulative_balance(compute_daily_balances(transactions))


def compute_product_daily_balance(transactions: DataFrame, product: str) -> DataFrame:
    """Compute one product's daily balance, ordered by date. The name must match exactly."""
    daily_balances = compute_daily_balances(
        transactions.filter(F.col("name") == product)
    )
    return daily_balances.drop("name").orderBy("transaction_date")


def compute_product_running_balance(transactions: DataFrame, product: str) -> DataFrame:
    """Compute one product's daily and cumulative balance, ordered by date."""
    running_balances = compute_running_balances(
        transactions.filter(F.col("name") == product)
    )
    return running_balances.drop("name").orderBy("transaction_date")


def build_product_ledger(transactions: DataFrame, product: str) -> DataFrame:
    """Return one product's transactions with the signed amounts that make up its balances."""
    return transactions.filter(F.col("name") == product).select(
        "id",
        "transaction_date",
        "category",
        "quantity",
        signed_amount().alias("signed_amount"),
    )


def daily_totals(transactions: DataFrame) -> DataFrame:
    """Compute the daily row count, totals, balance and cumulative balance of all transactions."""
    amount = F.col("amount_inc_tax")
    totals_by_date = transactions.groupBy("transaction_date").agg(
        F.count("*").alias("row_count"),
        total(amount).alias("total_inc_tax"),
        total(F.when(is_sale(), amount)).alias("sell_total"),
        total(F.when(is_purchase(), amount)).alias("buy_total"),
        balance(),
    )
    return with_cumulative_balance(totals_by_date, keys=())


def compute_balance_rollup(transactions: DataFrame) -> DataFrame:
    """Compute counts and balances per product and month, with subtotals and a grand total.

    Only `grouping_level` distinguishes a subtotal from a group with a null name or date.
    """
    # Pre-aggregate, because the cube expands each input row into four.
    monthly_balances = transactions.groupBy("name", month_start()).agg(
        F.count("*").alias("rows"), balance()
    )
    levels = F.lit(["product_month", "product", "month", "total"])
    return (
        monthly_balances.cube("name", "month_start")
        .agg(
            levels[F.grouping_id()].alias("grouping_level"),
            F.sum("rows").alias("row_count"),
            F.sum("balance").alias("balance"),
        )
        .select("grouping_level", "name", "month_start", "row_count", "balance")
    )


def compute_calendar_balances(transactions: DataFrame) -> DataFrame:
    """Compute each product's daily balance from its first to its last date, zero-filling gaps.

    `week_balance` is a rolling sum over the current day and the six preceding days.
    """
    date = F.col("transaction_date")
    active_days = (
        transactions.dropna(subset=["name", "transaction_date"])
        .groupBy("name", "transaction_date")
        .agg(F.count("*").alias("row_count"), total(signed_amount()).alias("balance"))
    )
    next_active_date = F.lead(date).over(Window.partitionBy("name").orderBy(date))
    is_active = F.col("calendar_date") == date
    calendar_days = (
        active_days.withColumn(
            "last_idle", F.coalesce(F.date_sub(next_active_date, 1), date)
        )
        .withColumn("calendar_date", F.explode(F.sequence(date, "last_idle")))
        .select(
            "name",
            "calendar_date",
            F.when(is_active, F.col("row_count")).otherwise(0).alias("row_count"),
            F.when(is_active, F.col("balance")).otherwise(0).alias("balance"),
        )
    )
    window = Window.partitionBy("name").orderBy("calendar_date")
    return calendar_days.withColumns(
        {
            "week_balance": F.sum("balance").over(
                window.rowsBetween(-6, Window.currentRow)
            ),
            "cumulated_balance": F.sum("balance").over(window),
        }
    )


def compute_balance_changes(
    stored_balances: DataFrame, daily_deltas: DataFrame
) -> DataFrame:
    """Return the running balance rows to upsert after adding `daily_deltas` to `stored_balances`.

    The inputs come from `compute_daily_balances` and `compute_running_balances`, respectively.
    `change_kind` is `insert` or `update`. A late-arriving transaction changes its own date and
    restates the product's later dates. The update is incremental and doesn't rescan the history.
    Products without deltas produce no rows, so they are best filtered out of `stored_balances`.
    """
    existing = stored_balances.select(
        "name",
        "transaction_date",
        "balance",
        F.col("balance").alias("old_balance"),
        F.col("cumulated_balance").alias("old_cumulated"),
        F.lit(True).alias("existed"),
    )
    merged = (
        existing.unionByName(daily_deltas, allowMissingColumns=True)
        .repartition("name")
        .groupBy("name", "transaction_date")
        .agg(
            F.sum("balance").alias("balance"),
            *(
                F.max(column).alias(column)
                for column in ("old_balance", "old_cumulated", "existed")
            ),
        )
    )
    same_balance = F.col("balance").eqNullSafe(F.col("old_balance"))
    same_cumulative = F.col("cumulated_balance").eqNullSafe(F.col("old_cumulated"))
    change_kind = F.when(F.isnull("existed"), "insert").when(
        ~(same_balance & same_cumulative), "update"
    )
    return (
        with_cumulative_balance(merged)
        .select(*stored_balances.columns, change_kind.alias("change_kind"))
        .filter(F.isnotnull("change_kind"))
    )
