"""Forecast each product's daily units sold as a recent weekly level times a weekday profile.

Both components are weighted sums of a product's daily sales, so all products are fitted at once.
"""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import is_sale

# Exponential decay with a half-life of two weeks.
WEEKLY_DECAY = 0.5 ** (1 / 2)

# Weight of the uniform weekday prior, in units. Keeps the profile of a low-volume product flat.
PRIOR_UNITS = 100

# A new product's sales are averaged over at least this many weeks.
MIN_WEEKS = 4


def _aggregate_daily_sales(transactions: DataFrame) -> DataFrame:
    return (
        transactions.filter(is_sale() & (F.col("quantity") > 0) & F.isnotnull("name"))
        .groupBy("name", F.col("transaction_date").alias("date"))
        .agg(F.sum("quantity").alias("units"))
    )


def _cap_outliers(daily_sales: DataFrame) -> DataFrame:
    """Cap outliers in daily units, such as a bulk order or a mistyped quantity.

    The cap allows for a consistently busy weekday, since it accounts for over 10% of the days.
    """
    product_window = Window.partitionBy("name")
    units = F.col("units").cast("double")
    quantiles = F.percentile_approx(units, [0.5, 0.9]).over(product_window)
    p90_units = F.when(F.count("*").over(product_window) > 10, quantiles[1])
    return daily_sales.withColumn(
        "units", F.least(units, F.greatest(10 * quantiles[0], 3 * p90_units))
    )


def fit(transactions: DataFrame, start: datetime.date) -> DataFrame:
    """Estimate each product's `weekly_units` and `weekday_shares` from sales before `start`."""
    weeks_ago = F.floor((F.datediff(F.lit(start), "date") - 1) / 7)
    num_weeks = F.greatest(F.max(weeks_ago) + 1, F.lit(MIN_WEEKS))
    total_weight = (1 - F.pow(WEEKLY_DECAY, num_weeks)) / (1 - WEEKLY_DECAY)
    weekly_units = F.sum(F.col("units") * F.pow(WEEKLY_DECAY, weeks_ago)) / total_weight
    shares = [
        (F.expr(f"sum(if(weekday(date) = {weekday}, units, 0))") + PRIOR_UNITS / 7)
        / (F.sum("units") + PRIOR_UNITS)
        for weekday in range(7)
    ]
    return (
        _cap_outliers(
            _aggregate_daily_sales(transactions).filter(F.col("date") < start)
        )
        .groupBy("name")
        .agg(
            weekly_units.alias("weekly_units"), F.array(*shares).alias("weekday_shares")
        )
    )


def forecast(
    transactions: DataFrame, start: datetime.date, days: int = 14
) -> DataFrame:
    """Predict each product's daily `forecast_units` from `start`, using only earlier sales."""
    dates = F.sequence(F.lit(start), F.lit(start + datetime.timedelta(days - 1)))
    forecast_units = (
        F.col("weekly_units") * F.col("weekday_shares")[F.weekday("forecast_date")]
    )
    return (
        fit(transactions, start)
        .withColumn("forecast_date", F.explode(dates))
        .select("name", "forecast_date", forecast_units.alias("forecast_units"))
    )


def backtest(
    transactions: DataFrame, start: datetime.date, days: int = 14
) -> DataFrame:
    """Join the `forecast` to the `actual_units` sold in the holdout period."""
    in_holdout = F.col("date").between(start, start + datetime.timedelta(days - 1))
    actuals = (
        _aggregate_daily_sales(transactions)
        .filter(in_holdout)
        .toDF("name", "forecast_date", "actual_units")
    )
    return (
        forecast(transactions, start, days)
        .join(actuals, ["name", "forecast_date"], "left")
        .fillna({"actual_units": 0})
        .select("name", "forecast_date", "actual_units", "forecast_units")
    )
