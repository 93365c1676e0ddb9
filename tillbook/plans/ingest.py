"""Batch ingestion of landed CSV uploads into the archive and the transaction table.

An upload is marked as finished once its rows are in the table, and is never read again. Until then,
every write is idempotent, so a job can be rerun, or restarted after a failure at any point, with
the same arguments. Loading files together produces the same table as loading them one at a time in
arrival order.
"""

import logging
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.dedup import drop_duplicate_ids, select_new_transactions
from tillbook.operators.joins import lookup_join
from tillbook.operators.records import (
    csv_files,
    inspect_files,
    is_csv,
    validate_files,
    with_file_date,
)
from tillbook.operators.validation import to_transactions
from tillbook.schema import TRANSACTION_SCHEMA
from tillbook.scratch import checkpoint, checkpoint_with_sum
from tillbook.sources.archive import Archive, Extent
from tillbook.sources.id_index import StoredIds
from tillbook.sources.landing import LandingArea, open_landing
from tillbook.sources.transactions import TransactionTable, as_table

log = logging.getLogger(__name__)

_ADDED_SCHEMA = f"uploaded_at timestamp_ntz, upload_id bigint, {TRANSACTION_SCHEMA}"


def ingest(
    spark: SparkSession,
    landing_path: str,
    archive_path: str,
    table: TransactionTable | str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Run the full ingestion job on a landing area and return the inserted transactions.

    Raises `FileNotFoundError` if no CSV file has landed. With `strict`, there must be exactly one
    (`FileExistsError`) and it must be loadable (`ValueError`); nothing is written otherwise.
    """
    landing = open_landing(spark, landing_path)
    csv_listing = landing.listing().filter(is_csv())
    if not (sample_files := csv_listing.select("file_name").take(2)):
        raise FileNotFoundError(f"no CSV file has landed in {landing_path}")
    if strict:
        if len(sample_files) > 1:
            raise FileExistsError(
                f"more than one CSV file has landed in {landing_path}"
            )
        for (problem,) in (
            inspect_files(csv_files(landing.read(csv_listing)))
            .select("problem")
            .take(1)
        ):
            if problem:
                raise ValueError(
                    f"{sample_files[0].file_name} can't be loaded: {problem}"
                )
    return ingest_listed(
        landing, csv_listing, Archive(spark, archive_path), as_table(spark, table)
    )


def ingest_each_folder(
    spark: SparkSession,
    landing_path: str,
    archive_path: str,
    table: TransactionTable | str,
) -> DataFrame:
    """Ingest each folder as a separate strict run within one job, and return each run's outcome.

    `outcome` is `no_file`, `several_files`, the rejection reason of the folder's only file, or
    `loaded`. A failed run inserts no rows and doesn't stop the others.
    """
    landing = open_landing(spark, landing_path)
    archive = Archive(spark, archive_path)
    listing = landing.listing()
    folders = checkpoint(
        listing.groupBy("folder").agg(
            F.count_if(is_csv()).alias("csv_files"),
            F.max_by("upload_id", is_csv()).alias("upload_id"),
        )
    )
    multi_csv_folders = folders.filter(F.col("csv_files") > 1).select("folder")
    eligible_files = lookup_join(
        listing.filter(is_csv()), multi_csv_folders, ["folder"], "left_anti"
    )
    inserted_counts = (
        ingest_listed(landing, eligible_files, archive, as_table(spark, table))
        .groupBy("upload_id")
        .count()
    )

    rejected_files = (
        archive.quarantine.read()
        .filter(F.col("row_no") == 0)
        .select("upload_id", "reason")
    )
    folder_results = folders.join(rejected_files, "upload_id", "left").join(
        inserted_counts, "upload_id", "left"
    )
    outcome = (
        F.when(F.col("csv_files") == 0, "no_file")
        .when(F.col("csv_files") > 1, "several_files")
        .otherwise(F.coalesce("reason", F.lit("loaded")))
    )
    rows_added = F.coalesce("count", F.lit(0))
    return folder_results.select(
        "folder", "csv_files", outcome.alias("outcome"), rows_added.alias("rows_added")
    )


def rebuild(
    spark: SparkSession,
    archive_path: str,
    table: TransactionTable | str,
    *,
    all_uploads: bool = False,
) -> DataFrame:
    """Rebuild a table from the raw archive, e.g. after data loss, and return the inserted rows.

    Only the latest upload of each file name is read. With `all_uploads`, superseded uploads are
    read too, which recovers every row that ingestion originally inserted.
    """
    archive = Archive(spark, archive_path)
    files = archive.raw.read_all_uploads() if all_uploads else archive.raw.read()
    return ingest_files(
        csv_files(files), archive, as_table(spark, table), archived=True
    )


def ingest_listed(
    landing: LandingArea, listing: DataFrame, archive: Archive, table: TransactionTable
) -> DataFrame:
    """Ingest the listed uploads not yet marked as finished and return the inserted rows."""
    finished_uploads = archive.finished(table)
    pending_uploads, pending_count = checkpoint_with_sum(
        finished_uploads.lacking(listing), F.lit(1)
    )
    if not pending_count:
        return table.spark.createDataFrame([], _ADDED_SCHEMA)
    extent = Extent.of(with_file_date(pending_uploads))
    new_rows = ingest_files(
        csv_files(landing.read(pending_uploads)), archive, table, extent=extent
    )
    finished_uploads.append(pending_uploads)
    return new_rows


def ingest_files(
    files: DataFrame,
    archive: Archive,
    table: TransactionTable,
    archived: bool = False,
    extent: Extent | None = None,
) -> DataFrame:
    """Archive, validate and load CSV files. Return the inserted rows with their upload metadata.

    The files are parsed once for all outputs. The table is written last, so every row in it can be
    traced to the archive. Passing `extent` saves each output from scanning the files to compute it.
    """
    stored_ids = StoredIds(table)
    with _background_executor(files.sparkSession) as submit:
        if not archived:
            submit(archive.raw.add, files, extent)
        is_valid = F.isnull("reason").cast("int")
        validated, valid_count = checkpoint_with_sum(validate_files(files), is_valid)
        submit(archive.snapshots.add, validated, extent)
        submit(archive.quarantine.add, validated, extent)
        incoming = table.withdrawn.left_out_of(to_transactions(validated))
        new_rows = checkpoint(
            select_new_transactions(
                incoming, stored_ids.relevant_to(incoming), valid_count
            )
        )
    stored_ids.store(new_rows)
    return new_rows


def extract(files: DataFrame, archive: Archive) -> DataFrame:
    """Archive raw CSV files without loading. Undated files are quarantined and returned instead."""
    undated_files = files.filter(F.isnull("file_date"))
    with _background_executor(files.sparkSession) as submit:
        submit(archive.raw.add, files)
        if undated_count := undated_files.count():
            log.warning(
                "%d CSV files have no date in their name and go to the quarantine",
                undated_count,
            )
            archive.quarantine.add_files(undated_files, "no_date")
    return undated_files.select("upload_id", "folder", "file_name")


def transform(files: DataFrame, archive: Archive) -> DataFrame:
    """Parse CSV files into typed, dated rows with unique ids per upload, without loading them.

    Also writes valid records to the snapshots and quarantines the rest. A single shuffle of the
    records both parallelizes parsing and co-locates the records of each snapshot date.
    """
    validated = checkpoint(validate_files(files, by_date=True))
    with _background_executor(files.sparkSession) as submit:
        submit(archive.grouped_snapshots.add, validated)
        submit(archive.quarantine.add, validated)
    return drop_duplicate_ids(to_transactions(validated))


@contextmanager
def _background_executor(spark: SparkSession) -> Iterator[Callable]:
    """Yield a function that runs independent writes concurrently; wait for all of them on exit."""
    futures = []
    with ThreadPoolExecutor() as pool:
        with_spark_properties = inheritable_thread_target(spark)
        yield lambda write_fn, *args: futures.append(
            pool.submit(with_spark_properties(write_fn), *args)
        )
    for future in futures:
        future.result()
