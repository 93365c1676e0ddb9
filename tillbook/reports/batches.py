"""Pre-load checks on typed batches. Each batch is checked against the current table state."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.batches import with_typed_dates
from tillbook.operators.joins import lookup_join, find_common_keys
from tillbook.schema import TRANSACTION_COLUMNS
from tillbook.scratch import checkpoint

_VALUE_COLUMNS = [column for column in TRANSACTION_COLUMNS if column != "id"]


def check_batch_dates(batches: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count total and new rows per batch, and check that every new row has a parseable date."""
    stored_ids = find_common_keys(batches, transactions, ["id"]).withColumn(
        "stored", F.lit(True)
    )
    is_new = F.isnull("stored")
    return (
        lookup_join(with_typed_dates(batches), stored_ids, ["id"], "left")
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_new).alias("new_rows"),
            F.count_if(is_new & F.isnull("transaction_date")).alias("undated_new_rows"),
        )
        .withColumn("accepted", F.col("undated_new_rows") == 0)
    )


def _position_value_pairs() -> Column:
    """Explode a row into (`position`, `value`) pairs: its JSON at 0, then each value column."""
    values = [F.col(column).cast("string").alias(column) for column in _VALUE_COLUMNS]
    return F.posexplode(F.array(F.to_json(F.struct(*values)), *values)).alias(
        "position", "value"
    )


def find_conflicting_resends(batches: DataFrame, transactions: DataFrame) -> DataFrame:
    """Find incoming rows that a load would skip but that differ from all stored rows with their id.

    `differing_columns` lists the columns whose value matches no stored copy. Rows are compared as
    (id, position, value) tuples, which avoids a many-to-many join on duplicate ids.
    """
    incoming = with_typed_dates(batches).filter(F.isnotnull("id"))
    resent_ids = find_common_keys(incoming, transactions, ["id"])
    stored = checkpoint(
        lookup_join(transactions, resent_ids, ["id"], "left_semi")
        .groupBy(*TRANSACTION_COLUMNS)
        .count()
    )
    stored_counts = stored.groupBy("id").agg(F.sum("count").alias("stored_copies"))

    group_keys = ["batch_id", "row_no", "id", "stored_copies"]
    incoming_values = lookup_join(incoming, stored_counts, ["id"]).select(
        *group_keys, _position_value_pairs()
    )
    stored_values = stored.select("id", _position_value_pairs()).distinct()
    differing_columns = F.transform(
        F.array_remove("positions", 0),
        lambda pos: F.element_at(F.lit(_VALUE_COLUMNS), pos),
    )
    return (
        lookup_join(incoming_values, stored_values, stored_values.columns, "left_anti")
        .groupBy(*group_keys)
        .agg(F.sort_array(F.collect_list("position")).alias("positions"))
        .filter(F.array_contains("positions", 0))
        .select(*group_keys, differing_columns.alias("differing_columns"))
    )
