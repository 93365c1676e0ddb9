"""The transaction table used by loads and reports, and incremental tables derived from it."""

import copy
import datetime
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.operators.joins import lookup_join_materialized
from tillbook.schema import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from tillbook.sources import filesystem
from tillbook.sources.tables import Table

_HISTORY_VERSION = 1


class WithdrawnUploads(Table):
    """Uploads that are permanently excluded from a table."""

    schema = "upload_id bigint"

    def left_out_of(self, df: DataFrame) -> DataFrame:
        """Filter out rows that come from withdrawn uploads."""
        if not self.commits():
            return df
        return lookup_join_materialized(df, self.read(), ["upload_id"], "left_anti")


class TransactionTable(Table):
    """Transactions partitioned by month and sorted by date within each file.

    `history` is an existing Parquet dataset of transactions that seeds the table. It is read in
    place and never modified, so the table acts as a writable zero-copy clone. The first load saves
    the history location in the table metadata, so later runs need only the table location.
    """

    # Each row stores its upload id and original version, so both survive compaction.
    schema = f"{TRANSACTION_SCHEMA}, upload_id bigint, version bigint, month_start date"
    partition_by = ("month_start",)
    sort_by = ("transaction_date",)

    def __init__(self, spark: SparkSession, location: str, history: str | None = None):
        super().__init__(spark, location)
        self.withdrawn = WithdrawnUploads(spark, f"{self.location}/withdrawn")
        self._given_history = history and filesystem.qualify_path(spark, history)
        self._hidden_through = 0
        if history and self.history != self._given_history:
            raise ValueError(
                f"{location} started from {self.history or 'nothing'}, not {history}"
            )

    @property
    def history(self) -> str | None:
        """The location of the historical dataset that seeded the table."""
        return self._description().get("history", self._given_history)

    def exists(self) -> bool:
        """Return whether the table has a history or has ever been loaded."""
        return bool(self._given_history or self._description())

    def identity(self) -> str:
        """Return the unique table id, which differs even for a table recreated at this location.

        The first call persists the id and the history location in the table metadata.
        """
        if not (metadata := self._description()):
            metadata = {
                "identity": uuid.uuid4().hex[:16],
                "history": self._given_history,
            }
            filesystem.write_text_atomic(
                self.spark, self._description_path(), json.dumps(metadata)
            )
        return metadata["identity"]

    def lineage(self) -> str:
        """Return the lineage id, which is stable as long as rows are only appended."""
        commits = self.commits()
        return commits[-1].source if commits else self.identity()

    def version(self) -> int:
        """Return the current version. The history is version 1, and each append increments it."""
        return max(super().version(), _HISTORY_VERSION)

    def without_history(self) -> "TransactionTable":
        """Return a view of the table that excludes the historical dataset."""
        view = copy.copy(self)
        view._hidden_through = _HISTORY_VERSION
        return view

    def read(self) -> DataFrame:
        """Return all transactions."""
        return self.added_between(0, self.version())

    def added_between(self, after: int, through: int) -> DataFrame:
        """Return the transactions added in the version range `(after, through]`."""
        return self._between(max(after, self._hidden_through), through).select(
            *TRANSACTION_COLUMNS
        )

    def read_day(self, day: datetime.date) -> DataFrame:
        """Return one day's transactions, pruning to that month's partition."""
        predicate = (F.col("month_start") == day.replace(day=1)) & (
            F.col("transaction_date") == day
        )
        df = self._between(self._hidden_through, self.version())
        return df.filter(predicate).select(*TRANSACTION_COLUMNS)

    def read_uploaded(self) -> DataFrame:
        """Return the transactions loaded from uploads, with their `upload_id` and `version`."""
        return (
            self._rows_of(self.commits())
            .filter(F.isnotnull("upload_id"))
            .drop("month_start")
        )

    def append(self, df: DataFrame) -> None:
        """Append transactions as is. The jobs in `tillbook.plans` handle deduplication."""
        if df.select().take(1):
            version = self.version() + 1
            self._commit(
                _to_storage_format(df, version), version, source=self.lineage()
            )
        elif self._given_history:
            self.identity()

    def compact(self) -> None:
        """Compact the table in place, including its history, into a few files per month.

        Rows and versions are unchanged, so downstream incremental tables are unaffected.
        """
        commits, version = self.commits(), self.version()
        reads_history = bool(self.history) and not (commits and commits[0].since == 0)
        if reads_history or len(commits) > 1:
            self._commit(self._between(0, version), version, 0, self.lineage())

    def replace_all(self, df: DataFrame, lineage: str) -> None:
        """Replace the table contents with `df`, starting the given new lineage."""
        self.identity()
        version = self.version() + 1
        self._commit(_to_storage_format(df, version), version, 0, lineage)

    def replace_withdrawn(self, replacements_df: DataFrame, first_version: int) -> None:
        """Atomically replace rows of withdrawn uploads with `replacements_df`, in a new lineage.

        Commits that end before `first_version` contain no withdrawn rows and aren't rewritten.
        """
        commits = [
            commit for commit in self.commits() if commit.version >= first_version
        ]
        version = self.version() + 1
        retained_df = self.withdrawn.left_out_of(self._rows_of(commits))
        df = retained_df.unionByName(_to_storage_format(replacements_df, version))
        self._commit(df, version, commits[0].since, uuid.uuid4().hex[:16])

    def create_view(self, name: str = "transactions") -> None:
        """Register the current table snapshot as a Spark SQL temporary view."""
        self.read().createOrReplaceTempView(name)

    def _between(self, after: int, through: int) -> DataFrame:
        commits = [
            c for c in self.commits() if after < c.version and c.since <= through
        ]
        df = self._rows_of(commits).filter(F.col("version").between(after + 1, through))
        is_compacted = any(commit.since == 0 for commit in commits)
        if (
            after < _HISTORY_VERSION <= through
            and not is_compacted
            and (history := self.history)
        ):
            history_df = self.spark.read.schema(TRANSACTION_SCHEMA).parquet(history)
            df = _to_storage_format(history_df, _HISTORY_VERSION).unionByName(df)
        return df

    def _description_path(self) -> str:
        return f"{self.location}/_table.json"

    def _description(self) -> dict:
        return json.loads(
            filesystem.read_text_file(self.spark, self._description_path()) or "{}"
        )


def _to_storage_format(df: DataFrame, version: int) -> DataFrame:
    upload_id_expr = (
        "upload_id" if "upload_id" in df.columns else "bigint(NULL) AS upload_id"
    )
    versioned_df = df.selectExpr(
        *TRANSACTION_COLUMNS, upload_id_expr, f"{version}L AS version"
    )
    return versioned_df.withColumn("month_start", month_start())


def as_table(spark: SparkSession, table: TransactionTable | str) -> TransactionTable:
    """Resolve a table instance or location to a `TransactionTable`."""
    return (
        table if isinstance(table, TransactionTable) else TransactionTable(spark, table)
    )


class IncrementalTable(Table):
    """A table derived from an append-only source that commits its high-water mark with its rows.

    This ensures that replayed input, for example after a restart, is never applied twice.
    """

    def reached(self, lineage: str, version: int) -> int:
        """Return the last processed version of `lineage`, or 0 if a full rebuild is needed.

        Raises `ValueError` if it exceeds `version`, which means the source was rolled back.
        """
        tracked_lineage, processed_version = self._position()
        if tracked_lineage == lineage and processed_version > version:
            raise ValueError(
                f"{self.location} is at version {processed_version}, its source at {version}"
            )
        return processed_version if tracked_lineage == lineage else 0

    def _state_of(self, table: TransactionTable) -> tuple[str, int]:
        """Return the source lineage and version. A mistyped location must not reset progress."""
        if not table.exists() and (processed_version := self._position()[1]):
            raise ValueError(
                f"{self.location} is at version {processed_version}; {table.location} is absent"
            )
        return table.lineage(), table.version()

    def _position(self) -> tuple[str, int]:
        commits = self.commits()
        lineage, _, version = (commits[-1].source if commits else "").rpartition("_")
        return lineage, int(version or 0)

    def _next_commit(
        self, lineage: str, version: int, anew: bool
    ) -> tuple[int, int | None, str]:
        """Return `(version, since, source)` for the commit that records the given source state."""
        return self.version() + 1, 0 if anew else None, f"{lineage}_{version}"
