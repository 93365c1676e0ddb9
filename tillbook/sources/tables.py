"""Parquet tables with atomic writes that never overwrite or delete a file.

Each write goes to a new directory, `<location>/commit=<version>-<attempt>`, and is committed once
Spark writes its `_SUCCESS` marker. An interrupted job leaves a directory that readers ignore, so a
rerun needs no cleanup. A DataFrame reads a snapshot of the commits that existed when it was
created, so a task retried during an append sees the same rows as before. Concurrent writers are not
supported.
"""

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.operators.dedup import get_latest_rows
from tillbook.operators.joins import anti_join_history
from tillbook.sources import filesystem

_COMMIT_PATH = re.compile(r"(.*/commit=(\d+)-\w+(?:-since(\d+))?(?:-of(\w+))?)")


class Commit(NamedTuple):
    """A completed write that supersedes all other commits from version `since` up to its own.

    `source` holds provenance metadata whose format depends on the table type.
    """

    version: int
    since: int
    source: str
    path: str


class Table:
    """An append-only table. Subclasses declare its schema and layout."""

    schema: str
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()

    # Above this many commits, the most recent ones are compacted.
    max_commits = 16

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    def commits(self) -> list[Commit]:
        """Return the active commits, oldest first. All other commit directories can be expired.

        Superseded commits are identified by name, so their directories are never opened.
        """
        paths = filesystem.list_children(self.spark, self.location)
        parsed = (
            match.groups() for match in map(_COMMIT_PATH.fullmatch, paths) if match
        )
        commits = [
            Commit(int(v), int(since or v), src or "", path)
            for path, v, since, src in parsed
        ]
        active = []
        for commit in sorted(
            commits, key=lambda commit: (-commit.version, commit.since)
        ):
            is_superseded = active and commit.version >= active[-1].since
            if not is_superseded and filesystem.exists(
                self.spark, f"{commit.path}/_SUCCESS"
            ):
                active.append(commit)
        return active[::-1]

    def version(self) -> int:
        """Return the latest commit version, or 0 if the table doesn't exist yet."""
        return max((commit.version for commit in self.commits()), default=0)

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if the table doesn't exist yet."""
        return self._rows_of(self.commits())

    def append(self, df: DataFrame) -> None:
        """Append rows, resolving columns by name. Empty input writes nothing.

        The emptiness check runs before the write, so checkpoint input that involves a shuffle.
        """
        if df.select().take(1):
            self._commit(df, self.version() + 1)

    def append_unseen(
        self, df: DataFrame, keys: Sequence[str], pruning_filter: Column | None = None
    ) -> None:
        """Idempotently append the rows whose key isn't in the table yet.

        `pruning_filter` selects the existing rows that could share a key with `df`.
        """
        df = df.to(StructType.fromDDL(self.schema))
        if commits := self.commits():
            existing_df = self._rows_of(commits).filter(
                "true" if pruning_filter is None else pruning_filter
            )
            if existing_df.select().take(1):
                df = anti_join_history(df, existing_df, keys)
        self.append(df)

    def _rows_of(self, commits: Sequence[Commit]) -> DataFrame:
        return self._scan(commits).drop("commit")

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        schema = StructType.fromDDL(f"{self.schema}, commit string")
        if not commits:
            return self.spark.range(0).select().to(schema).filter("false")
        reader = self.spark.read.schema(schema).option("basePath", self.location)
        return reader.parquet(*(commit.path for commit in commits)).select(
            *schema.names
        )

    def _commit(
        self, df: DataFrame, version: int, since: int | None = None, source: str = ""
    ) -> None:
        name = f"{version:010d}-{uuid.uuid4().hex[:8]}"
        name += ("" if since is None else f"-since{since}") + (
            source and f"-of{source}"
        )
        writer = self._arrange(df.to(StructType.fromDDL(self.schema))).write
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*self.partition_by).parquet(f"{self.location}/commit={name}")
        if (
            version > self.max_commits
            and len(commits := self.commits()) > self.max_commits
        ):
            self._merge_recent(commits)

    def _arrange(self, rows: DataFrame) -> DataFrame:
        """Rebalance to coalesce small partitions and split skewed ones, then apply `sort_by`."""
        rows = rows.hint("rebalance", *self.partition_by)
        sort_columns = [*self.partition_by, *self.sort_by]
        return rows.sortWithinPartitions(*sort_columns) if self.sort_by else rows

    def _merge_recent(self, commits: Sequence[Commit]) -> None:
        """Compact recent commits, skipping a large one until later commits add up to its size."""
        sizes = [filesystem.total_bytes(self.spark, commit.path) for commit in commits]
        eligible_indices = (
            i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
        )
        to_compact = commits[next(eligible_indices, -2) :]
        latest = commits[-1]
        self._commit(
            self._rows_of(to_compact),
            latest.version,
            to_compact[0].since,
            latest.source,
        )


class KeyedTable(Table):
    """A table with one row per key, where the row from the latest commit takes precedence."""

    keys: Sequence[str]

    def upsert(
        self, df: DataFrame, version: int, since: int | None = None, source: str = ""
    ) -> None:
        """Upsert `df` as the given table version. Keys must be unique within `df`."""
        self._commit(df, version, since, source)

    def _rows_of(self, commits: Sequence[Commit]) -> DataFrame:
        return self._current(self._scan(commits), commits)

    def _current(self, df: DataFrame, commits: Sequence[Commit]) -> DataFrame:
        latest_df = (
            get_latest_rows(df, self.keys, order=["commit"]) if len(commits) > 1 else df
        )
        return latest_df.drop("commit")
