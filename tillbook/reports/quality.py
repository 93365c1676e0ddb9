"""Data quality checks for stored rows that other reports would skip, double-count or split."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import is_trade, total
from tillbook.functions.names import normalise_name
from tillbook.operators.batches import with_typed_dates
from tillbook.operators.joins import lookup_join
from tillbook.operators.sampling import sample_per_group
from tillbook.schema import TRANSACTION_COLUMNS
from tillbook.scratch import checkpoint


def _is_blank(column: str) -> Column:
    return F.isnull(column) | (F.col(column) == "")


def compute_daily_quality(transactions: DataFrame) -> DataFrame:
    """Count the transactions per date that fail each quality check, and those that fail any.

    `other_category_total` is the amount included in the overall total but excluded from balances.
    """
    failure_conditions = {
        "missing_id": _is_blank("id"),
        "missing_name": _is_blank("name"),
        "other_category": F.isnull("category") | ~is_trade(),
        "missing_amount": F.isnull("amount_inc_tax"),
    }
    other_category_amount = F.when(
        failure_conditions["other_category"], F.col("amount_inc_tax")
    )
    return transactions.groupBy("transaction_date").agg(
        F.count("*").alias("row_count"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
        F.count_if(F.greatest(*failure_conditions.values())).alias("flawed_rows"),
        total(other_category_amount).alias("other_category_total"),
    )


def find_duplicate_ids(transactions: DataFrame) -> DataFrame:
    """Return ids stored more than once. `distinct_rows` is 1 for exact duplicates.

    The full-table shuffle uses only 8-byte hashes; whole rows are shuffled only for candidates.
    """
    hashed = transactions.filter(F.isnotnull("id")).withColumn(
        "id_hash", F.xxhash64("id")
    )
    candidate_hashes = (
        hashed.groupBy("id_hash").count().filter(F.col("count") > 1).select("id_hash")
    )
    return (
        lookup_join(hashed, candidate_hashes, ["id_hash"], "left_semi")
        .groupBy(*TRANSACTION_COLUMNS)
        .agg(F.count("*").alias("copies"), F.sum("amount_inc_tax").alias("amount"))
        .groupBy("id")
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("distinct_rows"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
            total(F.col("amount")).alias("total_inc_tax"),
        )
        .filter(F.col("copies") > 1)
    )


def find_name_variants(transactions: DataFrame) -> DataFrame:
    """Return names that differ only in Unicode form, case or whitespace, with their `usual_name`.

    `usual_name` is the most frequent spelling. Ties go to the spelling that sorts first.
    """
    name_counts = checkpoint(
        transactions.filter(F.isnotnull("name"))
        .groupBy("name")
        .agg(F.count("*").alias("row_count"))
        .withColumn("folded", normalise_name())
    )
    most_frequent_name = F.min_by("name", F.struct(-F.col("row_count"), "name"))
    canonical = (
        name_counts.groupBy("folded")
        .agg(most_frequent_name.alias("usual_name"), F.count("*").alias("spellings"))
        .filter(F.col("spellings") > 1)
    )
    return lookup_join(name_counts, canonical, ["folded"]).select(
        "name", "usual_name", "row_count"
    )


def reconcile(legacy: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compare the legacy export with the table: row counts and matched/unmatched ids per date."""

    def tag_source(df: DataFrame, is_legacy: bool) -> DataFrame:
        return df.select("transaction_date", "id", F.lit(is_legacy).alias("is_legacy"))

    id_counts = (
        tag_source(with_typed_dates(legacy), True)
        .unionByName(tag_source(transactions, False))
        .groupBy("transaction_date", "id")
        .agg(
            F.count_if("is_legacy").alias("legacy"),
            F.count_if(~F.col("is_legacy")).alias("stored"),
        )
    )
    has_id = F.isnotnull("id")
    in_legacy = F.col("legacy") > 0
    in_table = F.col("stored") > 0
    return id_counts.groupBy("transaction_date").agg(
        F.sum("legacy").alias("legacy_rows"),
        F.sum("stored").alias("stored_rows"),
        F.count_if(has_id & in_legacy & in_table).alias("ids_in_both"),
        F.count_if(has_id & ~in_table).alias("ids_only_legacy"),
        F.count_if(has_id & ~in_legacy).alias("ids_only_stored"),
    )


def sample_for_audit(
    transactions: DataFrame, rows_per_day: int = 5, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of each date's transactions for manual review."""
    sample = sample_per_group(transactions, "transaction_date", rows_per_day, seed)
    return sample.withColumnRenamed("group_rows", "date_row_count")
