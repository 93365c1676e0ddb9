"""Materialized transaction aggregates that are updated incrementally."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import is_sale, total
from tillbook.operators.joins import bloom_semi_join
from tillbook.reports.balances import compute_balance_changes, compute_daily_balances
from tillbook.schema import TOTAL_TYPE
from tillbook.scratch import checkpoint
from tillbook.sources.tables import Commit, KeyedTable
from tillbook.sources.transactions import IncrementalTable, TransactionTable


class SummaryTable(KeyedTable, IncrementalTable, ABC):
    """A keyed table maintained incrementally from one append-only source of transactions."""

    @abstractmethod
    def changes(self, commits: Sequence[Commit], new_df: DataFrame) -> DataFrame:
        """Return the rows to upsert on top of `commits` for the new transactions."""

    def add(
        self, new_df: DataFrame, version: int, lineage: str = "stream"
    ) -> DataFrame:
        """Apply transactions as source `version` unless already processed. Return the changes."""
        processed_version = self.reached(lineage, version)
        if processed_version == version:
            return self.changes([], new_df.filter("false"))
        changes_df = checkpoint(
            self.changes(self.commits() if processed_version else [], new_df)
        )
        self.upsert(
            changes_df, *self._next_commit(lineage, version, anew=not processed_version)
        )
        return changes_df

    def refresh(self, table: TransactionTable) -> DataFrame:
        """Apply the transactions added since the last refresh and return the changes.

        The summary is rebuilt if the source is a different table or has had rows deleted.
        """
        lineage, version = self._state_of(table)
        new_df = table.added_between(self.reached(lineage, version), version)
        return self.add(new_df, version, lineage)


class BalanceTable(SummaryTable):
    """Daily and cumulative balances per product, partitioned by a hash of the product name."""

    schema = (
        f"name string, transaction_date date, balance {TOTAL_TYPE}, cumulated_balance {TOTAL_TYPE}, "
        "division int"
    )
    keys = ("name", "transaction_date")
    partition_by = ("division",)
    sort_by = keys
    divisions = 16

    def read(self) -> DataFrame:
        """Return the current balances."""
        return super().read().drop("division")

    def changes(self, commits: Sequence[Commit], new_df: DataFrame) -> DataFrame:
        """Compute balance updates, reading `new_df` once and only the affected stored partitions.

        A Bloom filter drops nearly all rows of unaffected products before the shuffle.
        """
        existing_df = self._scan(commits)
        increments_df = compute_daily_balances(new_df)
        if commits:
            increments_df = checkpoint(increments_df)
            partitions, num_products = increments_df.agg(
                F.collect_set(self._division()), F.approx_count_distinct("name")
            ).first()
            existing_df = existing_df.filter(F.col("division").isin(partitions))
            existing_df = bloom_semi_join(
                existing_df, increments_df, ["name"], num_products
            )
        return compute_balance_changes(
            self._current(existing_df, commits).drop("division"), increments_df
        )

    def _arrange(self, rows: DataFrame) -> DataFrame:
        return super()._arrange(rows.withColumn("division", self._division()))

    def _division(self) -> Column:
        return F.pmod(F.xxhash64("name"), self.divisions).cast("int")


class DailyTotalsTable(SummaryTable):
    """Transaction count, total amount and sales total per date."""

    schema = f"transaction_date date, row_count bigint, total_inc_tax {TOTAL_TYPE}, sell_total {TOTAL_TYPE}"
    keys = ("transaction_date",)

    def changes(self, commits: Sequence[Commit], new_df: DataFrame) -> DataFrame:
        amount = F.col("amount_inc_tax")
        increments_df = new_df.select(
            "transaction_date",
            F.lit(1).alias("row_count"),
            amount.alias("total_inc_tax"),
            F.when(is_sale(), amount).alias("sell_total"),
            F.lit(True).alias("changed"),
        )
        return (
            increments_df.unionByName(self._rows_of(commits), allowMissingColumns=True)
            .groupBy("transaction_date")
            .agg(
                F.sum("row_count").alias("row_count"),
                total(F.col("total_inc_tax")).alias("total_inc_tax"),
                total(F.col("sell_total")).alias("sell_total"),
                F.bool_or("changed").alias("changed"),
            )
            .filter("changed")
            .drop("changed")
        )
