"""Expressions over the category, quantity and amounts of a transaction."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.schema import BUY, MONEY_TYPE, SELL, TOTAL_TYPE


def is_sale() -> Column:
    """Return whether the category is exactly `SELL`."""
    return F.col("category") == SELL


def is_purchase() -> Column:
    """Return whether the category is exactly `BUY`."""
    return F.col("category") == BUY


def is_trade() -> Column:
    """Return whether the transaction is a sale or a purchase."""
    return F.col("category").isin(SELL, BUY)


def signed_amount() -> Column:
    """Return the balance change: `amount_inc_tax` for a sale, negated for a purchase, else 0."""
    amount = F.col("amount_inc_tax")
    return (
        F.when(is_sale(), amount)
        .when(is_purchase(), -amount)
        .otherwise(F.lit(0).cast(MONEY_TYPE))
    )


def total(amount: Column) -> Column:
    """Sum the non-null amounts exactly, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


def units(condition: Column) -> Column:
    """Sum the quantity of the rows matching the condition, returning 0 if there are none."""
    return F.coalesce(F.sum(F.when(condition, F.col("quantity"))), F.lit(0))


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents."""
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return (cents * F.lit(Decimal("0.01"))).cast(MONEY_TYPE)


def unit_price_cents() -> Column:
    """Divide a positive pre-tax amount by a positive quantity, rounding half-even to integer cents.

    Integer arithmetic keeps ties exact; decimal division would round the quotient twice.
    """
    cents = to_cents(F.col("amount_excl_tax"))
    quantity = F.col("quantity")
    quotient = F.call_function("div", cents, quantity)
    remainder = cents % quantity
    return quotient + (remainder + quotient % 2 > quantity - remainder).cast("bigint")
