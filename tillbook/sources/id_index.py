"""Check which incoming ids already exist without scanning or shuffling all stored ids.

Each table keeps a Bloom filter and an index of its ids in its own directory. Building them requires
shuffling the ids, which costs more than it saves on a single load, so they are refreshed only every
few loads. Rows added since the last refresh are scanned directly.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import FILTER_KEYS, bloom_semi_join
from tillbook.scratch import checkpoint
from tillbook.sources.id_screen import IdBloomFilter
from tillbook.sources.transactions import IncrementalTable, TransactionTable

LOADS_PER_REFRESH = 8

_DIVISIONS = 2**16


def _division() -> Column:
    return F.pmod(F.hash("id"), _DIVISIONS).alias("division")


class IdIndex(IncrementalTable):
    """An index of a table's ids, sorted by hash bucket so that scans can skip most files."""

    schema = "id string, division int"

    def refresh(self, table: TransactionTable) -> None:
        """Index the ids added since the last refresh, or rebuild if the source lineage changed."""
        lineage, version = self._state_of(table)
        if (indexed_version := self.reached(lineage, version)) < version:
            ids = table.added_between(indexed_version, version).select(
                "id", _division()
            )
            self._commit(
                ids, *self._next_commit(lineage, version, anew=not indexed_version)
            )

    def candidates(self, ids: DataFrame) -> Iterator[DataFrame]:
        """Yield batches of indexed ids matching the given distinct ids, with a few false positives.

        Each batch reads only its own buckets and is sized to fit its Bloom filter. The index is
        therefore read at most once and never shuffled, regardless of how many ids are looked up.
        """
        lookup_df = ids.select("id", _division())
        bucket_groups = {}
        running_count = 0
        for bucket, count in sorted(lookup_df.groupBy("division").count().collect()):
            bucket_groups.setdefault(running_count // FILTER_KEYS, []).append(
                str(bucket)
            )
            running_count += count
        for buckets in bucket_groups.values():
            predicate = f"division IN ({', '.join(buckets)})"
            yield bloom_semi_join(
                self.read().filter(predicate), lookup_df.filter(predicate), ["id"]
            )

    def _arrange(self, rows: DataFrame) -> DataFrame:
        return (
            rows.distinct()
            .repartitionByRange("division")
            .sortWithinPartitions("division")
        )


class StoredIds:
    """Id lookup and index maintenance for loads into a transaction table."""

    def __init__(self, table: TransactionTable):
        self.table = table
        self.screen = IdBloomFilter(table.spark, f"{table.location}/id_screen")
        self.index = IdIndex(table.spark, f"{table.location}/id_index")

    def relevant_to(self, rows: DataFrame) -> DataFrame:
        """Return a subset of the stored ids that includes every one also present in `rows`."""
        version = self.table.version()
        indexed_version = self._indexed_version()
        candidate_dfs = [
            self.table.added_between(indexed_version, version).select("id")
        ]
        if indexed_version:
            ids = checkpoint(rows.select(F.col("id").cast("string")).distinct())
            hits_df = checkpoint(self.screen.screen(ids).filter("maybe_stored"))
            candidate_dfs += [
                checkpoint(df.select("id")) for df in self.index.candidates(hits_df)
            ]
        return reduce(DataFrame.unionByName, candidate_dfs)

    def store(self, rows: DataFrame) -> None:
        """Append new transactions to the table, and refresh the Bloom filter and index when due."""
        self.table.append(rows)
        if self.table.version() - self._indexed_version() >= LOADS_PER_REFRESH:
            self.refresh()

    def refresh(self) -> None:
        """Refresh the Bloom filter and then the index, so the filter never lags the index."""
        self.screen.refresh(self.table)
        self.index.refresh(self.table)

    def _indexed_version(self) -> int:
        if not self.index.commits():
            return 0
        return self.index.reached(self.table.lineage(), self.table.version())
