"""Cast uploaded rows and mark them as valid or rejected. Each row is validated independently."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import is_missing, to_amount, to_quantity
from tillbook.schema import (
    ARRIVAL_ORDER,
    TRANSACTION_COLUMNS,
    UPLOAD_COLUMNS,
    require_columns,
)

# Optional columns that identify a row's source, allowed alongside the six data columns.
LINEAGE_COLUMNS = ("upload_id", "row_no", "file_name", "file_date", "uploaded_at")

AMOUNT_COLUMNS = ("amount_excl_tax", "amount_inc_tax")
_TEXT_COLUMNS = ("id", "category", "description")


def validate(rows: DataFrame, carry: Sequence[str] = LINEAGE_COLUMNS) -> DataFrame:
    """Cast the six data columns and add a rejection `reason`, which is null for valid rows.

    A row needs an id and a numeric quantity. Amounts may be missing, but not unparseable or too
    large. Category and sign are not checked. Strings are unchanged, except that empty strings
    become null. Rejected rows retain their raw values in the `sent` struct.

    Raises `ColumnError` unless the columns not listed in `carry` are exactly the six data columns.
    """
    passthrough = [column for column in rows.columns if column in carry]
    require_columns(
        [column for column in rows.columns if column not in carry], UPLOAD_COLUMNS
    )

    raw = rows.selectExpr(
        *passthrough, *(f"string({name}) AS sent_{name}" for name in UPLOAD_COLUMNS)
    )
    numbers = F.struct(
        to_quantity("sent_quantity").alias("quantity"),
        *(to_amount(f"sent_{name}").alias(name) for name in AMOUNT_COLUMNS),
    )
    # The generator blocks predicate pushdown, so filtering on `reason` doesn't repeat the casts.
    typed = raw.withColumn("numbers", numbers).select(
        *raw.columns, F.inline(F.array("numbers"))
    )

    text_columns = {
        name: F.expr(f"if(sent_{name} = '', NULL, sent_{name})")
        for name in _TEXT_COLUMNS
    }
    reason = F.when(text_columns["id"].isNull(), "missing_id").when(
        F.isnull("quantity"), "bad_quantity"
    )
    for name in AMOUNT_COLUMNS:
        reason = reason.when(
            F.isnull(name) & ~is_missing(f"sent_{name}"), f"bad_{name}"
        )
    raw_fields = ", ".join(f"sent_{name} AS {name}" for name in UPLOAD_COLUMNS)
    return typed.withColumns(text_columns | {"reason": reason}).selectExpr(
        *passthrough,
        *UPLOAD_COLUMNS,
        f"if(reason IS NULL, NULL, struct({raw_fields})) AS sent",
        "reason",
    )


def get_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the typed rows that passed `validate`."""
    return validated.filter(F.isnull("reason")).drop("sent", "reason")


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that failed `validate`, with their raw values and rejection `reason`."""
    passthrough = validated.drop(*UPLOAD_COLUMNS, "sent", "reason").columns
    return validated.filter(F.isnotnull("reason")).select(
        *passthrough, "sent.*", "reason"
    )


def to_transactions(validated: DataFrame) -> DataFrame:
    """Map valid rows to the transaction schema, dated by `file_date`, keeping the arrival columns."""
    column_mapping = {"description": "name", "file_date": "transaction_date"}
    renamed = get_valid_rows(validated).withColumnsRenamed(column_mapping)
    return renamed.select(*ARRIVAL_ORDER, *TRANSACTION_COLUMNS)
