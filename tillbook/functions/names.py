"""Column expressions for sender and product names."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def sender(file_name_col: str = "file_name") -> Column:
    """Extract the sender, which is the file name up to the first underscore."""
    return F.substring_index(file_name_col, "_", 1).alias("sender")


def normalise_name(name_col: str = "name") -> Column:
    """Normalise a product name's Unicode form, case and whitespace."""

    @F.pandas_udf("string")
    def normalise_nfc(names: pd.Series) -> pd.Series:
        """Apply Unicode NFC normalisation, for which Spark has no built-in function."""
        return names.str.normalize("NFC")

    return F.trim(
        F.regexp_replace(
            F.lower(normalise_nfc(name_col)), "[ \t\r\n\N{NO-BREAK SPACE}]+", " "
        )
    )
