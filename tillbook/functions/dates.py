"""Parse dates from file names and string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FILE_NAME_PATTERN = r"(?s)\A[^_]*+_(\d\d?+)_(\d\d?+)_(?!0000)(\d{4}).*+"
_DATE_PATTERN = r"\A(?!0000)\d{4}[-_]\d\d?+[-_]\d\d?+\z"


def file_date(file_name: str = "file_name") -> Column:
    """Extract the date from a `<sender>_DD_MM_YYYY<anything>` name; null if missing or invalid."""
    iso_date = f"regexp_replace({file_name}, r'{_FILE_NAME_PATTERN}', '$3-$2-$1')"
    return F.expr(
        f"if({file_name} RLIKE r'{_FILE_NAME_PATTERN}', try_cast({iso_date} AS date), NULL)"
    )


def parse_date(column: str = "transaction_date") -> Column:
    """Parse a date formatted like `2022-01-05`, `2022_01_05` or `2022-1-5`; null otherwise."""
    iso_date = f"replace(string({column}), '_', '-')"
    return F.expr(
        f"if(string({column}) RLIKE r'{_DATE_PATTERN}', try_cast({iso_date} AS date), NULL)"
    )


def month_start() -> Column:
    """Return the first day of the transaction's month."""
    return F.trunc("transaction_date", "month").alias("month_start")
