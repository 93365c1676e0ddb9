"""Stock level and inventory valuation reports.

Transactions are aggregated by product and day first, so the window operations that follow process
at most one row per product and calendar day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import is_purchase, is_sale, is_trade, total, units
from tillbook.reports.balances import cumulative_window


def _aggregate_daily_movements(transactions: DataFrame) -> DataFrame:
    amount = F.col("amount_excl_tax")
    return (
        transactions.filter(is_trade())
        .dropna(subset=["name", "transaction_date", "quantity"])
        .groupBy("name", "transaction_date")
        .agg(
            units(is_purchase()).alias("units_bought"),
            units(is_sale()).alias("units_sold"),
            total(F.when(is_purchase(), amount)).alias("spent"),
            total(F.when(is_sale(), amount)).alias("revenue"),
        )
    )


def _aggregate_priced_movements(transactions: DataFrame) -> DataFrame:
    """Aggregate daily movements, excluding refunds and null amounts, which carry no cost data."""
    is_priced = (F.col("quantity") > 0) & F.isnotnull("amount_excl_tax")
    return _aggregate_daily_movements(transactions.filter(is_priced))


def compute_stock_position(transactions: DataFrame) -> DataFrame:
    """Return units bought, units sold and the running `stock` per product and active date."""
    stock = F.sum(F.col("units_bought") - F.col("units_sold")).over(cumulative_window())
    return (
        _aggregate_daily_movements(transactions)
        .drop("spent", "revenue")
        .withColumn("stock", stock)
    )


def find_negative_stock_periods(transactions: DataFrame) -> DataFrame:
    """Return periods in which a product's stock was negative, which suggests missing uploads.

    `recovered_date` is the first date on which stock is no longer negative, or null if it still is.
    """
    is_negative = F.col("stock") < 0
    date = F.col("transaction_date")
    # Gaps and islands: a period and its recovery day follow the same number of non-negative days.
    period_id = F.count_if(~is_negative).over(cumulative_window()) - (
        ~is_negative
    ).cast("bigint")
    return (
        compute_stock_position(transactions)
        .withColumn("spell", period_id)
        .groupBy("name", "spell")
        .agg(
            F.min(date).alias("start_date"),
            F.max(F.when(~is_negative, date)).alias("recovered_date"),
            F.count_if(is_negative).alias("active_days"),
            F.min("stock").alias("lowest_stock"),
        )
        .filter(F.col("active_days") > 0)
        .drop("spell")
    )


def compute_fifo_cost_of_sales(transactions: DataFrame) -> DataFrame:
    """Return sales and their first-in, first-out (FIFO) cost per product and day.

    The nth unit sold takes the cost of the nth unit bought, even if that was bought later. Units
    sold in excess of all purchases are reported as `uncovered_units` at zero cost.

    Cumulative purchases and cumulative sales each split a product's units into ranges. Merging both
    sets of boundaries gives segments that fall within one purchase and one sale, which avoids a
    range join between days or exploding to one row per unit.
    """

    def cumulative_units(column: str):
        return F.sum(F.col(column).cast("decimal(28,0)")).over(cumulative_window())

    bought = F.col("units_bought")
    daily_movements = _aggregate_priced_movements(transactions).withColumns(
        {
            "purchase": F.when(bought > 0, cumulative_units("units_bought")),
            "sale": F.when(F.col("units_sold") > 0, cumulative_units("units_sold")),
        }
    )
    is_buy_side = F.col("side") == 0
    boundaries = (
        daily_movements.select(
            "*", F.posexplode(F.array("purchase", "sale")).alias("side", "cut")
        )
        .filter(F.isnotnull("cut"))
        .select(
            "name",
            "cut",
            F.when(is_buy_side, F.col("spent").cast("double") / bought).alias(
                "unit_cost"
            ),
            F.when(
                ~is_buy_side, F.struct("transaction_date", "units_sold", "revenue")
            ).alias("sale"),
        )
    )

    descending_window = Window.partitionBy("name").orderBy(F.desc("cut"))
    segments = boundaries.select(
        "name",
        (F.col("cut") - F.lead("cut", default=0).over(descending_window)).alias(
            "length"
        ),
        F.last("unit_cost", ignorenulls=True)
        .over(descending_window)
        .alias("unit_cost"),
        F.last("sale", ignorenulls=True).over(descending_window).alias("sale"),
    )
    segment_units = F.col("length").cast("bigint")
    is_uncovered = F.isnull("unit_cost")
    return (
        segments.filter(F.isnotnull("sale"))
        .groupBy("name", "sale.transaction_date", "sale.units_sold", "sale.revenue")
        .agg(
            F.sum(segment_units * F.coalesce("unit_cost", F.lit(0.0))).alias(
                "cost_of_sales"
            ),
            F.sum(F.when(is_uncovered, segment_units).otherwise(0)).alias(
                "uncovered_units"
            ),
        )
    )


def compute_moving_average_cost(transactions: DataFrame) -> DataFrame:
    """Return closing stock per product and active day, valued at its moving average cost.

    Each day's purchases are applied before its sales. Stock is floored at 0, and shortfalls are not
    carried forward. `average_cost` is null until the first purchase.
    """
    net_units = F.sum(F.col("units_bought") - F.col("units_sold")).over(
        cumulative_window()
    )
    # The shortfalls discarded so far add up to the running minimum of the unadjusted net units.
    on_hand = F.col("net") - F.least(F.min("net").over(cumulative_window()), F.lit(0))
    date_window = Window.partitionBy("name").orderBy("transaction_date")
    day_struct = F.struct(
        "transaction_date", "units_on_hand", "carried", "units_bought", "spent"
    )

    def append_average(acc: Column, day: Column) -> Column:
        """Append the day's average cost, a recurrence that window functions cannot express."""
        previous_average = F.try_element_at(acc, F.lit(-1))
        cost = day.carried * F.coalesce(previous_average, F.lit(0.0)) + day.spent.cast(
            "double"
        )
        average = F.when(day.units_bought > 0, cost / (day.carried + day.units_bought))
        return F.concat(acc, F.array(average.otherwise(previous_average)))

    averages = F.aggregate("days", F.array().cast("array<double>"), append_average)
    stock_value = F.coalesce(F.col("units_on_hand") * F.col("average_cost"), F.lit(0.0))
    return (
        _aggregate_priced_movements(transactions)
        .repartition("name")
        .withColumn("net", net_units)
        .withColumn("units_on_hand", on_hand)
        .withColumn(
            "carried",
            F.lag("units_on_hand", default=0).over(date_window).cast("double"),
        )
        .groupBy("name")
        .agg(F.sort_array(F.collect_list(day_struct)).alias("days"))
        .select(
            "name",
            F.inline(F.arrays_zip("days", averages)).alias("day", "average_cost"),
        )
        .select("name", "day.transaction_date", "day.units_on_hand", "average_cost")
        .withColumn("stock_value", stock_value)
    )
