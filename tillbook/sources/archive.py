"""Archive tables for each upload's raw file, valid records and rejected records."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.operators.dedup import get_earliest_rows, find_superseded_uploads
from tillbook.operators.joins import lookup_join
from tillbook.operators.records import (
    build_arrival_range_filter,
    is_first_chunk,
    chunk_number,
    with_file_date,
)
from tillbook.operators.validation import get_rejected_rows, get_valid_rows, validate
from tillbook.schema import ARRIVAL_ORDER, CLEAN_SCHEMA, FILE_SCHEMA, RAW_UPLOAD_SCHEMA
from tillbook.scratch import checkpoint
from tillbook.sources import filesystem
from tillbook.sources.folder import write_files
from tillbook.sources.tables import Commit, Table
from tillbook.sources.transactions import TransactionTable


class Extent(NamedTuple):
    """The dates and arrival range of a set of uploads, used to prune the scan for existing rows.

    Values are strings, which avoids time zone conversion and allows mistyped years such as 0022.
    """

    file_dates: list[str]
    arrival_dates: list[str]
    first_arrival: str | None
    last_arrival: str | None

    @classmethod
    def of(cls, df: DataFrame) -> "Extent":
        """Compute the extent of listed uploads, files or records in one pass.

        The `file_date` column is optional.
        """
        time_columns = df.to(
            StructType.fromDDL("file_date date, uploaded_at timestamp_ntz")
        )
        stats = time_columns.selectExpr(
            "cast(collect_set(file_date) AS array<string>)",
            "cast(collect_set(date(uploaded_at)) AS array<string>)",
            "string(min(uploaded_at))",
            "string(max(uploaded_at))",
        )
        return cls(*stats.first())

    def covers_arrival(self) -> Column:
        """Return a filter for `uploaded_at` between the first and last arrival, inclusive."""
        bounds = (self.first_arrival, self.last_arrival)
        return F.col("uploaded_at").between(
            *(F.lit(ts).cast("timestamp_ntz") for ts in bounds)
        )


class _UploadScopedTable(Table, ABC):
    """A table where each key belongs to one upload, and thus one partition and arrival time.

    Passing a precomputed `Extent` that covers the added rows avoids an extra scan to compute it.
    """

    @abstractmethod
    def _near(self, extent: Extent) -> Column:
        """Return a filter for the partitions that uploads in `extent` are written to."""

    def _add(self, df: DataFrame, keys: Sequence[str], extent: Extent | None) -> None:
        scan_filter = None
        if self.commits():
            extent = extent or Extent.of(df)
            scan_filter = self._near(extent) & extent.covers_arrival()
        self.append_unseen(df, keys, scan_filter)


class RawFiles(_UploadScopedTable):
    """Byte-for-byte copies of uploads, partitioned by the year, month and day in the file name."""

    schema = f"{FILE_SCHEMA}, file_year int, file_month int, file_day int"
    partition_by = ("file_year", "file_month", "file_day")

    def add(self, files: DataFrame, extent: Extent | None = None) -> None:
        """Archive the files that have a `file_date` and aren't archived yet."""
        dated_files = files.filter(F.isnotnull("file_date")).withColumns(
            {
                "file_year": F.year("file_date"),
                "file_month": F.month("file_date"),
                "file_day": F.dayofmonth("file_date"),
            }
        )
        self._add(dated_files, ["upload_id"], extent)

    def read(self) -> DataFrame:
        """Return the latest upload for each file name."""
        uploads = self.read_all_uploads()
        return lookup_join(
            uploads, find_superseded_uploads(uploads), ["upload_id"], "left_anti"
        )

    def read_all_uploads(self) -> DataFrame:
        """Return all archived uploads, including superseded ones."""
        return super().read()

    def restore(self, folder: str) -> None:
        """Export the archive as `<folder>/YYYY/MM/DD/<name>`. The folder must be new or empty."""
        if filesystem.list_children(self.spark, folder):
            raise FileExistsError(f"{folder} is not empty")
        date_path = F.format_string("%04d/%02d/%02d", *self.partition_by)
        write_files(self.read().withColumn("subfolder", date_path), folder)

    def _near(self, extent: Extent) -> Column:
        return F.make_date(*self.partition_by).cast("string").isin(extent.file_dates)


class Quarantine(_UploadScopedTable):
    """Raw rejected records with their rejection reason, partitioned by arrival date.

    Row 0 represents an entire file. Further chunks of a large file use rows -1, -2 and so on.
    """

    schema = (
        f"upload_id bigint, row_no bigint, file_name string, {RAW_UPLOAD_SCHEMA}, "
        "reason string, raw_text string, uploaded_at timestamp_ntz, arrived_on date"
    )
    partition_by = ("arrived_on",)

    def add(self, validated: DataFrame, extent: Extent | None = None) -> None:
        """Append the rejected rows in `validated` that aren't quarantined yet."""
        self._keep(get_rejected_rows(validated), extent)

    def add_files(self, files: DataFrame, reason: str) -> None:
        """Quarantine entire files, skipping those already quarantined."""
        cols = {
            "row_no": -chunk_number(),
            "reason": F.lit(reason),
            "raw_text": F.col("file_text"),
        }
        self._keep(files.withColumns(cols))

    def _keep(self, df: DataFrame, extent: Extent | None = None) -> None:
        dated_rows = df.withColumn("arrived_on", F.to_date("uploaded_at"))
        self._add(dated_rows, ["upload_id", "row_no"], extent)

    def _near(self, extent: Extent) -> Column:
        return F.col("arrived_on").cast("string").isin(extent.arrival_dates)


class UploadSnapshots(_UploadScopedTable):
    """Each upload's valid records, including duplicate ids. Append-only and partitioned by date."""

    schema = f"snapshot_date date, upload_id bigint, {CLEAN_SCHEMA}, uploaded_at timestamp_ntz"
    partition_by = ("snapshot_date",)

    def add(self, validated: DataFrame, extent: Extent | None = None) -> None:
        """Append the valid rows of uploads that have no snapshot yet."""
        valid_rows = get_valid_rows(validated).withColumn(
            "snapshot_date", F.col("file_date")
        )
        self._add(valid_rows, ["upload_id"], extent)

    def read_transactions(self) -> DataFrame:
        """Return the snapshot records with columns renamed to match the transaction table."""
        column_mapping = {"description": "name", "snapshot_date": "transaction_date"}
        return self.read().withColumnsRenamed(column_mapping)

    def _near(self, extent: Extent) -> Column:
        return F.col("snapshot_date").cast("string").isin(extent.file_dates)


class PrepartitionedSnapshots(UploadSnapshots):
    """`UploadSnapshots` for input already partitioned by date, which needs no shuffle on write."""

    def _arrange(self, df: DataFrame) -> DataFrame:
        return df

    def _merge_recent(self, commits: Sequence[Commit]) -> None:
        """Compact with a shuffle, since a date's rows from different commits aren't co-located."""
        UploadSnapshots(self.spark, self.location)._merge_recent(commits)


class FinishedUploads(Table):
    """Uploads that are fully ingested into a given table and never need to be read again."""

    schema = "upload_id bigint, uploaded_at timestamp_ntz"
    sort_by = ("uploaded_at",)

    def lacking(self, uploads: DataFrame) -> DataFrame:
        """Return the listed uploads that aren't marked as finished."""
        if not self.commits():
            return uploads
        return uploads.join(
            self.read().filter(build_arrival_range_filter(uploads)),
            "upload_id",
            "left_anti",
        )


class DailySnapshots(Table):
    """The valid records of each day's first upload. A day is written once and never overwritten.

    Each day also gets a marker row with a null id, hidden from readers. It blocks later uploads for
    that day even when the first upload had no valid records.
    """

    schema = f"snapshot_date date, upload_id bigint, {CLEAN_SCHEMA}"
    partition_by = ("snapshot_date",)

    def add(self, df: DataFrame) -> None:
        """Write snapshots from untyped upload rows for the days that don't have one yet."""
        existing_dates = (
            super().read().select(F.col("snapshot_date").alias("file_date")).distinct()
        )
        uploads = with_file_date(df.select("file_name", *ARRIVAL_ORDER).distinct())
        first_uploads = (
            checkpoint(get_earliest_rows(uploads, ["file_date"]))
            .filter(F.isnotnull("file_date"))
            .join(existing_dates, "file_date", "left_anti")
            .select("file_date", "upload_id")
        )
        matched = lookup_join(
            with_file_date(df), first_uploads, first_uploads.columns, "left_semi"
        )
        with_markers = first_uploads.unionByName(
            get_valid_rows(validate(matched)), allowMissingColumns=True
        )
        self.append(with_markers.withColumnRenamed("file_date", "snapshot_date"))

    def read(self) -> DataFrame:
        """Return the snapshot records for all days, excluding marker rows."""
        return super().read().filter(F.isnotnull("id"))


class Archive:
    """The tables that the ingest maintains under one root location."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location)
        self.raw = RawFiles(spark, f"{location}/raw")
        self.snapshots = UploadSnapshots(spark, f"{location}/snapshots")
        self.grouped_snapshots = PrepartitionedSnapshots(spark, self.snapshots.location)
        self.quarantine = Quarantine(spark, f"{location}/quarantine")

    def finished(self, table: TransactionTable) -> FinishedUploads:
        """Return the log of uploads both archived and loaded into `table`; empty if it is new."""
        return FinishedUploads(
            table.spark, f"{self.location}/finished/{table.identity()}"
        )

    def uploads(self) -> DataFrame:
        """Return each upload's file name, arrival time and id.

        Undated uploads exist only in the quarantine table.
        """
        dated = self.raw.read_all_uploads().filter(is_first_chunk())
        undated = self.quarantine.read().filter("row_no = 0 AND reason = 'no_date'")
        columns = ["file_name", *ARRIVAL_ORDER]
        return dated.select(*columns).union(undated.select(*columns))
