"""Reports on the landed CSV files. Each takes the result of `operators.records.csv_files`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.functions.names import sender
from tillbook.operators.joins import lookup_join
from tillbook.operators.records import (
    is_first_chunk,
    chunk_number,
    split_chunk_rows,
    validate_files,
    with_file_date,
    with_header,
)
from tillbook.schema import ARRIVAL_ORDER, UPLOAD_COLUMNS
from tillbook.scratch import checkpoint


def build_manifest(files: DataFrame) -> DataFrame:
    """List each file's date, size, record count and whether it is the only file in its folder."""
    single_file_flags = (
        files.filter(is_first_chunk())
        .groupBy("folder")
        .agg(
            F.min("upload_id").alias("upload_id"),
            (F.count("*") == 1).alias("alone_in_folder"),
        )
        .drop("folder")
    )
    file_stats = files.groupBy("upload_id", "folder", "file_name", "file_date").agg(
        F.sum(F.octet_length("file_text")).alias("size_bytes"),
        F.greatest(F.sum(F.size(split_chunk_rows())) - 1, F.lit(0)).alias(
            "record_count"
        ),
    )
    return file_stats.join(single_file_flags, "upload_id", "left").fillna(
        {"alone_in_folder": False}
    )


def check_columns(files: DataFrame) -> DataFrame:
    """Report each file's `status` and any missing, extra or duplicate header columns."""
    required_columns = F.lit(list(UPLOAD_COLUMNS))
    header_columns = F.col("found")

    def is_extra(field, index):
        return ~F.array_contains(required_columns, field) | (
            F.array_position(header_columns, field) <= index
        )

    return (
        with_header(files.filter(is_first_chunk()))
        .withColumn("found", F.coalesce("header", F.array()))
        .select(
            "upload_id",
            F.coalesce("problem", F.lit("ok")).alias("status"),
            F.array_except(required_columns, header_columns).alias("missing_columns"),
            F.filter(header_columns, is_extra).alias("extra_columns"),
        )
    )


def summarize_rejection_reasons(files: DataFrame) -> DataFrame:
    """Count validation failures per file and reason, and report the first failing record.

    A file-level rejection counts once, as record 0.
    """
    return (
        validate_files(files)
        .filter("reason IS NOT NULL AND row_no >= 0")
        .groupBy("upload_id", "file_name", "reason")
        .agg(F.count("*").alias("rejections"), F.min("row_no").alias("first_record"))
    )


def find_resent_files(files: DataFrame) -> DataFrame:
    """Find files with duplicate content and match each to the first upload of that content.

    A duplicate with a different file date would assign that date to the transactions if loaded
    first. Files are compared by SHA-256 chunk digests, so content is read once and never shuffled.
    """
    chunk_digests = F.sort_array(F.collect_list(F.struct("number", "digest")))["digest"]
    metadata_columns = [*ARRIVAL_ORDER, "file_name", "file_date"]
    file_digests = checkpoint(
        files.filter(F.col("file_text") != "")
        .withColumns({"number": chunk_number(), "digest": F.sha2("file_text", 256)})
        .groupBy(*metadata_columns)
        .agg(F.sha2(F.array_join(chunk_digests, ""), 256).alias("digest"))
    )
    first_upload = F.min(F.struct(*ARRIVAL_ORDER, "file_name", "file_date"))
    originals = (
        file_digests.groupBy("digest")
        .agg(first_upload.alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .select(
            "digest",
            F.col("original.upload_id").alias("original_upload_id"),
            F.col("original.file_name").alias("original_name"),
            F.col("original.file_date").alias("original_date"),
        )
    )
    return (
        lookup_join(file_digests, originals, ["digest"])
        .filter(F.col("upload_id") != F.col("original_upload_id"))
        .select(
            "upload_id",
            "original_upload_id",
            (F.col("file_name") == F.col("original_name")).alias("same_name"),
            F.col("file_date")
            .eqNullSafe(F.col("original_date"))
            .alias("same_file_date"),
        )
    )


def build_load_receipts(uploads: DataFrame, loaded: DataFrame) -> DataFrame:
    """Report the rows added, rows added after the first upload, and total amount per file name.

    `uploads` has one row per upload. `loaded` holds the added transactions with their `upload_id`.
    """
    amount = F.col("amount_inc_tax")
    row_count = F.coalesce("rows", F.lit(0))
    upload_totals = loaded.groupBy("upload_id").agg(
        F.count("*").alias("rows"), total(amount).alias("sum")
    )
    return (
        with_file_date(uploads)
        .join(upload_totals, "upload_id", "left")
        .groupBy("file_name", "file_date")
        .agg(
            F.sum(row_count).alias("rows_added"),
            (F.sum(row_count) - F.min_by(row_count, F.struct(*ARRIVAL_ORDER))).alias(
                "rows_added_later"
            ),
            total(F.col("sum")).alias("total_inc_tax"),
        )
    )


def missing_days(files: DataFrame) -> DataFrame:
    """Find gaps in each sender's file dates, up to the latest date across all files."""
    sender_dates = (
        files.filter(F.isnotnull("file_date")).select(sender(), "file_date").distinct()
    )
    max_file_date = sender_dates.agg(F.max("file_date")).scalar()
    next_file_date = F.lead("file_date").over(
        Window.partitionBy("sender").orderBy("file_date")
    )
    return (
        sender_dates.withColumn("next_covered", next_file_date)
        .select(
            "sender",
            F.date_add("file_date", 1).alias("gap_start"),
            F.coalesce(F.date_sub("next_covered", 1), max_file_date).alias("gap_end"),
        )
        .withColumn("missing_days", F.datediff("gap_end", "gap_start") + 1)
        .filter(F.col("missing_days") > 0)
    )
