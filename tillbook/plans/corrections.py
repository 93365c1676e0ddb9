"""Correct a table after ingestion: replay quarantined records and roll back uploads.

Both jobs are idempotent and use the archive as their only source.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.dedup import (
    drop_duplicate_ids,
    get_earliest_rows,
    select_new_transactions,
)
from tillbook.operators.joins import lookup_join
from tillbook.operators.records import (
    csv_files,
    split_records,
    with_file_date,
    with_header,
)
from tillbook.operators.validation import (
    AMOUNT_COLUMNS,
    LINEAGE_COLUMNS,
    to_transactions,
    validate,
)
from tillbook.schema import TRANSACTION_COLUMNS, UPLOAD_COLUMNS
from tillbook.scratch import checkpoint
from tillbook.sources.archive import Archive
from tillbook.sources.id_index import StoredIds
from tillbook.sources.transactions import TransactionTable, as_table


def replay_quarantine(
    spark: SparkSession,
    archive: str,
    table: TransactionTable | str,
    *,
    extra_columns: bool = False,
    decimal_commas: bool = False,
) -> DataFrame:
    """Repair quarantined records, load those that become valid, and return the inserted rows.

    With `extra_columns`, files with more than the six expected columns are reparsed, ignoring the
    extras. With `decimal_commas`, commas in amounts become decimal points. The usual rules for
    duplicate and existing ids apply. The quarantine is left unchanged as a record of the raw input.
    """
    archive_store = Archive(spark, archive)
    table = as_table(spark, table)
    rejected = archive_store.quarantine.read()
    columns = [*LINEAGE_COLUMNS, *UPLOAD_COLUMNS]
    records = with_file_date(rejected.filter(F.isnull("raw_text"))).select(*columns)
    if extra_columns:
        bad_header_ids = rejected.filter(
            "row_no = 0 AND reason = 'wrong_columns'"
        ).select("upload_id")
        files = csv_files(
            lookup_join(
                archive_store.raw.read_all_uploads(),
                bad_header_ids,
                ["upload_id"],
                "left_semi",
            )
        )
        reparsed = split_records(with_header(files, extra_columns=True)).filter(
            F.isnull("problem")
        )
        records = records.unionByName(reparsed.select(*columns))
    if decimal_commas:
        records = records.withColumns(
            {name: F.translate(name, ",", ".") for name in AMOUNT_COLUMNS}
        )

    repaired = to_transactions(validate(records.filter(F.isnotnull("file_date"))))
    repaired = table.withdrawn.left_out_of(checkpoint(repaired))
    stored_ids = StoredIds(table)
    new_rows = checkpoint(
        select_new_transactions(repaired, stored_ids.relevant_to(repaired))
    )
    stored_ids.store(new_rows)
    return new_rows


def withdraw(
    uploads: DataFrame, archive: str, table: TransactionTable | str
) -> DataFrame:
    """Permanently roll back the given `upload_id` values, as if they had never been ingested.

    Returns one row per id that was loaded from a withdrawn upload (`withdrawn_upload_id`). If
    another upload (`new_upload_id`) now provides the id, this is the replacement row, with
    `change_kind` set to `same` or `update`. Otherwise it is the removed row, marked `delete`.
    """
    spark = uploads.sparkSession
    table = as_table(spark, table)
    upload_ids = checkpoint(uploads.select("upload_id").dropna().distinct())
    table.withdrawn.append_unseen(upload_ids, ["upload_id"])
    # Process all withdrawn uploads so that any interrupted earlier withdrawal is completed too.
    withdrawn = table.withdrawn.read()
    removed = checkpoint(
        lookup_join(table.read_uploaded(), withdrawn, ["upload_id"], "left_semi")
    )

    archived = Archive(spark, archive).snapshots.read_transactions()
    candidates = lookup_join(
        archived, removed.select("id").distinct(), ["id"], "left_semi"
    )
    remaining = checkpoint(table.withdrawn.left_out_of(candidates))
    replacements = checkpoint(get_earliest_rows(drop_duplicate_ids(remaining), ["id"]))
    if (first_version := removed.agg(F.min("version")).first()[0]) is not None:
        table.replace_withdrawn(replacements, first_version)

    def prepare_join_side(rows: DataFrame, name: str) -> DataFrame:
        values = F.struct(*TRANSACTION_COLUMNS).alias(name)
        return rows.select("id", values, F.col("upload_id").alias(f"{name}_upload_id"))

    change_kind = "CASE WHEN new IS NULL THEN 'delete' WHEN new = withdrawn THEN 'same' ELSE 'update' END"
    return (
        prepare_join_side(removed, "withdrawn")
        .join(prepare_join_side(replacements, "new"), "id", "left")
        .withColumns(
            {"row": F.coalesce("new", "withdrawn"), "change_kind": F.expr(change_kind)}
        )
        .select("row.*", "change_kind", "withdrawn_upload_id", "new_upload_id")
    )
