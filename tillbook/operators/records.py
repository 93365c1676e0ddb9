"""Parse landed files, whole or chunked, into CSV records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import csv_text
from tillbook.functions.dates import file_date
from tillbook.operators.validation import LINEAGE_COLUMNS, validate
from tillbook.schema import CHUNK_TYPE, UPLOAD_COLUMNS
from tillbook.session import get_advisory_partition_bytes

# Large files are parsed in parallel, in blocks of this many records.
RECORDS_PER_BLOCK = 4096

_FILE_COLUMNS = ("upload_id", "file_name", "file_date", "uploaded_at")


def is_csv() -> Column:
    """Check whether the file name ends in `.csv` (case-sensitive)."""
    return F.col("file_name").endswith(".csv")


def with_file_date(rows: DataFrame) -> DataFrame:
    """Add `file_date`, parsed from `file_name`, the only source of a date for an upload's rows."""
    return rows.withColumn("file_date", file_date())


def csv_files(landing: DataFrame) -> DataFrame:
    """Return the landed CSV files, with `file_date` and the chunk metadata column `piece`."""
    if "piece" not in landing.columns:
        landing = landing.withColumn("piece", F.lit(None).cast(CHUNK_TYPE))
    return with_file_date(landing.filter(is_csv()))


def chunk_number() -> Column:
    """Return the zero-based index of a row's chunk within its file."""
    return F.coalesce("piece.number", F.lit(0))


def is_first_chunk() -> Column:
    """Check whether a row is its file's first chunk, which is true for exactly one row per file."""
    return chunk_number() == 0


def split_chunk_rows() -> Column:
    """Split a file or chunk into CSV rows. A BOM is treated as data except at the start of a file."""
    return csv_text.rows(r"if(piece.number > 0, '\n' || file_text, file_text)")


def reassemble_files(files: DataFrame) -> DataFrame:
    """Concatenate each file's chunks, for outputs that need the full text in a single value."""
    metadata_columns = files.drop("file_text", "piece").columns
    chunks = F.sort_array(F.collect_list(F.struct("piece.number", "file_text")))[
        "file_text"
    ]
    merged = (
        files.filter(F.isnotnull("piece.number"))
        .groupBy(*metadata_columns)
        .agg(F.array_join(chunks, ""))
    )
    return (
        files.filter(F.isnull("piece"))
        .select(*metadata_columns, "file_text")
        .union(merged)
    )


def build_arrival_range_filter(rows: DataFrame) -> Column:
    """Build a filter for the `uploaded_at` range of `rows` that can be pushed down to scans."""
    # Collect the timestamps as strings to avoid time zone conversion.
    bounds = rows.selectExpr(
        "string(min(uploaded_at))", "string(max(uploaded_at))"
    ).first()
    return F.col("uploaded_at").between(
        *(F.lit(bound).cast("timestamp_ntz") for bound in bounds)
    )


def with_header(files: DataFrame, extra_columns: bool = False) -> DataFrame:
    """Add each file's `header` fields and a `problem` error code, which is null if it is readable.

    The header must contain each of the six columns once, and no others unless `extra_columns` is set.
    """
    column_names = F.filter(
        "header", lambda name: name.isin(*UPLOAD_COLUMNS) | F.lit(not extra_columns)
    )
    problem = F.coalesce(
        "piece.problem",
        F.when(~F.is_valid_utf8("file_text"), "not_utf8")
        .when(F.isnull("header"), "empty_file")
        .when(
            F.sort_array(column_names) != F.lit(sorted(UPLOAD_COLUMNS)), "wrong_columns"
        ),
    )
    header = csv_text.header("coalesce(piece.header, file_text)")
    return files.withColumn("header", header).withColumn("problem", problem)


def inspect_files(files: DataFrame) -> DataFrame:
    """Like `with_header`, but also require a date in the file name, as needed for loading."""
    problem = F.when(F.isnull("file_date"), "no_date").otherwise(F.col("problem"))
    return with_header(files).withColumn("problem", problem)


def _hot_date_salt(files: DataFrame, block_id: Column) -> Column:
    """Return the salt for a block of records with a hot `file_date`, or null for other dates.

    Rebalancing only splits a large date at input partition boundaries. A date is therefore hot if
    one partition holds more than half the advisory partition size of it. Hot dates are salted into
    buckets of that size.
    """
    # Unlike the date itself, its hash can be collected for any year, and is never null.
    date_hash = F.hash("file_date").alias("date")
    salts_needed = F.ceil(
        2
        * F.sum(F.octet_length("file_text"))
        / get_advisory_partition_bytes(files.sparkSession)
    )
    salt_counts = files.groupBy(date_hash, F.spark_partition_id()).agg(
        salts_needed.alias("shares")
    )
    hot_hashes, num_salts = (
        salt_counts.filter("shares > 1")
        .agg(F.collect_set("date"), F.max("shares"))
        .first()
    )
    return F.when(
        date_hash.isin(hot_hashes),
        F.pmod(F.xxhash64("upload_id", block_id), num_salts or 1),
    )


def split_records(files: DataFrame, by_date: bool = False) -> DataFrame:
    """Explode files into one row per record. `files` must have `header` and `problem` columns.

    The six fields are strings, mapped by name using each file's header. A record with too few or
    too many fields gets the problem `malformed_record`. A file with a problem produces a single row
    numbered 0, and any further chunks are numbered -1, -2 and so on. Rows with a problem have null
    fields and retain their `raw_text` instead.

    With `by_date`, records are partitioned by `file_date`, splitting dates too large for one task.
    This costs an extra scan to measure the files, but avoids another shuffle when writing by date.
    """
    partition_column = "upload_id"
    salt = F.expr(f"row_no DIV {RECORDS_PER_BLOCK}")
    if by_date:
        partition_column = "file_date"
        salt = _hot_date_salt(files, salt)

    is_readable = F.isnull("problem")
    raw_records = F.when(is_readable, split_chunk_rows()).otherwise(
        F.array("file_text")
    )
    first_row = F.when(is_readable, F.col("piece.rows_before")).otherwise(
        -chunk_number()
    )
    layout = {
        "positions": F.expr(
            f"transform(array{UPLOAD_COLUMNS}, c -> array_position(header, c))"
        ),
        "width": F.size("header"),
        "first_row": F.coalesce(first_row, F.lit(0)),
    }
    rows = (
        files.withColumns(layout)
        .select(
            *_FILE_COLUMNS,
            "problem",
            *layout,
            F.posexplode(raw_records).alias("index", "raw_text"),
        )
        .withColumn("row_no", F.col("first_row") + F.col("index"))
        .filter("row_no > 0 OR problem IS NOT NULL")
        .withColumn("run", salt)
        .hint("rebalance", partition_column, "run")
    )

    malformed_sql = "if(size(fields) = width, NULL, 'malformed_record')"
    parsed = rows.withColumn("fields", F.when(is_readable, csv_text.fields("raw_text")))
    return parsed.withColumn(
        "problem", F.expr(f"coalesce(problem, {malformed_sql})")
    ).selectExpr(
        *_FILE_COLUMNS,
        "row_no",
        *(
            f"if(problem IS NULL, nullif(fields[positions[{index}] - 1], ''), NULL) AS {name}"
            for index, name in enumerate(UPLOAD_COLUMNS)
        ),
        "problem",
        "if(problem IS NULL, NULL, raw_text) AS raw_text",
    )


def read_records(files: DataFrame) -> DataFrame:
    """Return the untyped records of all files with a valid header, with a `malformed` flag."""
    records = split_records(with_header(files)).filter(F.col("row_no") > 0)
    return records.select(
        "upload_id", *UPLOAD_COLUMNS, F.isnotnull("problem").alias("malformed")
    )


def validate_files(files: DataFrame, by_date: bool = False) -> DataFrame:
    """Parse and `validate` all records, marking invalid files and malformed records as rejected."""
    records = split_records(inspect_files(files), by_date)
    validated = validate(records, carry=(*LINEAGE_COLUMNS, "problem", "raw_text"))
    return validated.withColumn("reason", F.coalesce("problem", "reason")).drop(
        "problem"
    )
