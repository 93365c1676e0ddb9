"""Parse CSV text into rows and fields using built-in string functions.

Spark's CSV source binds columns by position and applies one header to a whole directory, but each
upload has its own header. `from_csv` is also unsuitable: it needs the field count up front, fails
the task on a very wide row, and after a U+FFFF in one row it misparses the next row too.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers avoid recursion in the regex engine, regardless of row length.
_QUOTED_PATTERN = r'(?:"[^"]*+")++'
# A quote opens a quoted field only at the start of a field; elsewhere it is a literal character.
_ROW_PATTERN = rf'(?:[^"\r\n]+|(?<![^,\r\n]){_QUOTED_PATTERN}|")++'
_FIELD_PATTERN = rf"({_QUOTED_PATTERN}|[^,]*),"


def _strip_bom_sql(text_sql: str) -> str:
    return f"if(startswith({text_sql}, '\N{BYTE ORDER MARK}'), substr({text_sql}, 2), {text_sql})"


def _parse_fields_sql(row_sql: str) -> str:
    is_quoted = (
        """length(field) > 1 AND startswith(field, '"') AND endswith(field, '"')"""
    )
    unquoted = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    raw_fields = f"regexp_extract_all({row_sql} || ',', r'{_FIELD_PATTERN}', 1)"
    return f"transform({raw_fields}, field -> if({is_quoted}, {unquoted}, field))"


def rows(text_col: str) -> Column:
    """Split a CSV text column into rows, skipping empty lines and keeping quoted line breaks."""
    return F.expr(
        f"regexp_extract_all({_strip_bom_sql(text_col)}, r'{_ROW_PATTERN}', 0)"
    )


def header(text_col: str) -> Column:
    """Return the fields of the first row of a CSV text column, or null if there are no rows."""
    return F.expr(
        _parse_fields_sql(
            f"regexp_substr({_strip_bom_sql(text_col)}, r'{_ROW_PATTERN}')"
        )
    )


def fields(row_col: str) -> Column:
    """Parse a CSV row into unquoted fields. Most rows have no quotes and use a plain split."""
    return F.expr(
        f"""if(contains({row_col}, '"'), {_parse_fields_sql(row_col)}, split({row_col}, ','))"""
    )
