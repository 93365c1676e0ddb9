"""Column names, types and schemas for each stage of the transaction pipeline."""

from collections.abc import Iterable

# The two categories that count toward a balance. Any other value is stored unchanged.
SELL = "SELL"
BUY = "BUY"

# Money is decimal, so a distributed sum doesn't depend on partition order.
MONEY_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"

# Columns required in an upload's header.
UPLOAD_COLUMNS = (
    "id",
    "category",
    "description",
    "quantity",
    "amount_excl_tax",
    "amount_inc_tax",
)

TRANSACTION_TYPES = {
    "id": "string",
    "category": "string",
    "name": "string",
    "quantity": "bigint",
    "amount_excl_tax": MONEY_TYPE,
    "amount_inc_tax": MONEY_TYPE,
    "transaction_date": "date",
}
TRANSACTION_COLUMNS = tuple(TRANSACTION_TYPES)

# Upload timestamps can be equal, so the upload id is the tiebreaker.
ARRIVAL_ORDER = ("uploaded_at", "upload_id")

LANDING_SCHEMA = "upload_id bigint, folder string, file_name string, uploaded_at timestamp_ntz, file_text string"
# Large files are split into one row per chunk, each with the metadata to parse it independently.
# `piece` is null for an unsplit file.
CHUNK_TYPE = "struct<number: int, rows_before: bigint, header: string, problem: string>"
FILE_SCHEMA = f"{LANDING_SCHEMA}, piece {CHUNK_TYPE}"
RAW_UPLOAD_SCHEMA = ", ".join(f"{column} string" for column in UPLOAD_COLUMNS)
CLEAN_SCHEMA = (
    "id string, category string, description string, quantity bigint, "
    f"amount_excl_tax {MONEY_TYPE}, amount_inc_tax {MONEY_TYPE}"
)
TRANSACTION_SCHEMA = ", ".join(
    f"{column} {dtype}" for column, dtype in TRANSACTION_TYPES.items()
)


class ColumnError(ValueError):
    """Raised when a DataFrame's columns don't match the required columns."""


def require_columns(found: Iterable[str], required: Iterable[str]) -> None:
    """Raise `ColumnError` unless `found` contains exactly the required columns, in any order."""
    found, required = list(found), list(required)
    if sorted(found) != sorted(required):
        raise ColumnError(
            f"expected exactly the columns {required} in any order, found {found}"
        )
