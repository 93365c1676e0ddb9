"""Tax reports on the stored transactions."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.functions.money import is_purchase, is_sale, is_trade, total
from tillbook.schema import TOTAL_TYPE

# Flat tax rate applied to all products.
TAX_RATE = Decimal("0.20")


def find_tax_mismatches(transactions: DataFrame, rate: Decimal = TAX_RATE) -> DataFrame:
    """Return transactions whose net and gross amounts don't match the flat tax rate to the cent."""
    expected = F.round(F.col("amount_excl_tax") * F.lit(1 + rate), 2)
    return transactions.filter(F.col("amount_inc_tax") != expected).select(
        "id",
        "name",
        "transaction_date",
        "amount_excl_tax",
        "amount_inc_tax",
        expected.cast(TOTAL_TYPE).alias("expected_inc_tax"),
        (F.col("amount_inc_tax") - expected).cast(TOTAL_TYPE).alias("difference"),
    )


def compute_monthly_tax_due(transactions: DataFrame) -> DataFrame:
    """Return tax collected on sales, tax paid on purchases and their difference per month.

    Tax is `amount_inc_tax` minus `amount_excl_tax`. Rows missing either are counted separately.
    """
    tax = F.col("amount_inc_tax") - F.col("amount_excl_tax")
    collected = total(F.when(is_sale(), tax))
    paid = total(F.when(is_purchase(), tax))
    return (
        transactions.filter(is_trade())
        .groupBy(month_start())
        .agg(
            collected.alias("tax_collected"),
            paid.alias("tax_paid"),
            (collected - paid).alias("tax_due"),
            F.count_if(tax.isNull()).alias("rows_without_tax"),
        )
    )
