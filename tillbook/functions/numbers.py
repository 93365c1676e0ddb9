"""Parse uploaded strings into exact quantities and amounts, without converting values to float."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.schema import MONEY_TYPE

# Missing-value markers written by spreadsheets and data tools.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_NUMERIC_PATTERN = r"\A *+[-+]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][-+]?\d++)? *+\z"

# Fast path: nearly all values match these simple formats, for which a direct cast is exact.
_PLAIN_QUANTITY_PATTERN = r"\A-?+\d{1,18}+\z"
_PLAIN_AMOUNT_PATTERN = r"\A-?+\d{1,16}+(?:\.\d\d?+)?+\z"


def is_missing(text: str) -> Column:
    """Return whether the named string column is null or a missing-value marker."""
    return F.expr(f"{text} IS NULL OR trim({text}) IN {MISSING_MARKERS}")


def _decimal_sql(text: str) -> str:
    """Build SQL that parses a numeric string of any length and exponent into a decimal.

    The result truncates and rounds the same way as the exact value. A plain cast would round the
    trailing digits first, turning 0.99999... into 1 and 0.12500...01 into a tie. Instead, the
    digits are zero-padded to 20 integer places and truncated to three decimal places, and the
    first non-zero trailing digit is kept as a sticky fourth. Larger values remain out of range.

    The lambda also keeps this rare path out of codegen. Otherwise the generated code would be too
    large for the JVM to compile, halving the speed of the fast path.
    """
    digits = rf"regexp_replace({text}, r'\A[-+ 0.]+|[. ]|[eE].*', '')"
    scale = rf"length(regexp_extract({text}, r'\.(\d*)'))"
    exponent = rf"double(regexp_extract({text} || 'e0', r'[eE]([-+]?\d+)'))"
    padding = f"least(greatest(20 - (length(digits) - {scale} + {exponent}), 0), 24)"
    padded_digits = f"repeat('0', int({padding})) || digits"
    truncated_digits = (
        rf"regexp_replace({padded_digits}, r'\A(\d{{23}})0*+(\d?).*', '$1$2')"
    )
    sign = rf"regexp_extract({text}, r'\A *(-?)')"
    value = f"cast({sign} || '0.' || {truncated_digits} || '0E20' AS decimal(24,4))"
    return f"if({text} RLIKE r'{_NUMERIC_PATTERN}', transform(array({digits}), digits -> {value})[0], NULL)"


def to_quantity(text: str) -> Column:
    """Parse the named column as bigint, truncated toward zero; null if non-numeric or too large."""
    truncated = f"try_cast({_decimal_sql(text)} AS bigint)"
    return F.expr(
        f"if({text} RLIKE r'{_PLAIN_QUANTITY_PATTERN}', cast({text} AS bigint), {truncated})"
    )


def to_amount(text: str) -> Column:
    """Parse the named column, rounding half-even to cents; null if non-numeric or too large."""
    rounded = f"try_cast(bround({_decimal_sql(text)}, 2) AS {MONEY_TYPE})"
    return F.expr(
        f"if({text} RLIKE r'{_PLAIN_AMOUNT_PATTERN}', cast({text} AS {MONEY_TYPE}), {rounded})"
    )


def float_to_amount(value: str) -> Column:
    """Round the named double column half-even to cents using its decimal string representation.

    For example, 2.675 becomes 2.68. NaN, infinite and out-of-range values become null.
    """
    return F.expr(
        f"try_cast(bround(try_cast({value} AS decimal(38,20)), 2) AS {MONEY_TYPE})"
    )
