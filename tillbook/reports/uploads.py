"""Reports on uploads that are already parsed into rows of six untyped fields."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import file_date
from tillbook.operators.components import connected_components
from tillbook.operators.dedup import get_earliest_rows, flag_conflicting_ids
from tillbook.operators.joins import lookup_join, anti_join_history
from tillbook.operators.validation import validate
from tillbook.schema import ARRIVAL_ORDER
from tillbook.scratch import checkpoint

_LOAD_OUTCOMES = (
    "undated",
    "invalid",
    "repeated",
    "already_stored",
    "sent_earlier",
    "loaded",
)


def build_rejection_report(upload_rows: DataFrame) -> DataFrame:
    """Return read and rejected counts and rejected ids in row order for uploads with rejections.

    Only the ids of rejected rows are shuffled. If an upload has too many to fit in one report row,
    read the quarantine table instead, which has one row per rejected record.
    """
    is_rejected = F.isnotnull("reason")
    rejected_entry = F.when(is_rejected & F.isnotnull("id"), F.struct("row_no", "id"))
    return (
        validate(upload_rows)
        .groupBy("upload_id")
        .agg(
            F.count("*").alias("rows_read"),
            F.count_if(is_rejected).alias("rows_rejected"),
            F.sort_array(F.collect_list(rejected_entry))["id"].alias("bad_ids"),
        )
        .filter(F.col("rows_rejected") > 0)
    )


def compute_arrival_delays(upload_rows: DataFrame) -> DataFrame:
    """Return upload count, row count and cumulative row share per file date and delay in days."""
    delay = F.datediff("arrived_on", "file_date")
    delays = (
        upload_rows.groupBy(
            "upload_id", "file_name", F.to_date("uploaded_at").alias("arrived_on")
        )
        .count()
        .withColumn("file_date", file_date())
        .groupBy("file_date", delay.alias("delay_days"))
        .agg(
            F.count_distinct("upload_id").alias("upload_count"),
            F.sum(F.when(F.isnotnull("file_date"), F.col("count"))).alias("row_count"),
        )
        # Filter on the sum to avoid predicate pushdown, which would parse file names once per row.
        .filter(F.isnotnull("row_count"))
    )
    date_window = Window.partitionBy("file_date")
    arrived_count = F.sum("row_count").over(date_window.orderBy("delay_days"))
    return delays.withColumn(
        "arrived_share", arrived_count / F.sum("row_count").over(date_window)
    )


def build_load_audit(upload_rows: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count each upload's rows by load outcome, using the first ingest rule that excludes them.

    A row is undated, invalid, duplicated within its upload, already stored, sent in an earlier
    upload, or otherwise loaded. The six counts add up to `rows_read`.
    """
    outcome = F.when(file_date().isNull(), "undated").when(
        F.isnotnull("reason"), "invalid"
    )
    labelled = checkpoint(
        validate(upload_rows).select(*ARRIVAL_ORDER, "id", outcome.alias("fate"))
    )
    conflicting_id = F.expr("if(fate IS NULL AND stored IS NOT NULL, id, NULL) AS id")
    groups = checkpoint(
        flag_conflicting_ids(labelled, transactions)
        .groupBy("upload_id", "fate", "stored", conflicting_id)
        .agg(F.count("*").alias("rows"), F.min("uploaded_at").alias("uploaded_at"))
    )
    candidates = groups.filter("id IS NOT NULL AND rows = 1 AND NOT stored").select(
        "id", *ARRIVAL_ORDER
    )
    earliest = get_earliest_rows(candidates, ["id"]).selectExpr(
        "upload_id", "id", "true AS won"
    )
    outcome = F.coalesce(
        "fate",
        F.when(F.isnull("stored") | F.col("won"), "loaded")
        .when(F.col("rows") > 1, "repeated")
        .when(F.col("stored"), "already_stored")
        .otherwise("sent_earlier"),
    )
    counts = [
        F.expr(f"sum(if(fate = '{name}', rows, 0)) AS rows_{name}")
        for name in _LOAD_OUTCOMES
    ]
    return (
        groups.join(earliest, ["upload_id", "id"], "left")
        .withColumn("fate", outcome)
        .groupBy("upload_id")
        .agg(F.sum("rows").alias("rows_read"), *counts)
    )


def find_never_loaded_ids(upload_rows: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return uploaded ids that no upload loads into the table, so they can be requested again.

    Each id has its row and upload counts, plus the upload id, file name and exclusion reason of its
    latest row: `undated`, `invalid`, or `repeated` within the upload.
    """
    outcome = F.when(file_date().isNull(), "undated").when(
        F.isnotnull("reason"), "invalid"
    )
    attempt = F.struct(
        *ARRIVAL_ORDER, "row_no", "file_name", outcome.alias("fate")
    ).alias("sent")
    never_loaded = checkpoint(
        validate(upload_rows)
        .filter(F.isnotnull("id"))
        .select("id", "upload_id", attempt)
        .groupBy("id", "upload_id")
        .agg(
            F.count("*").alias("rows"),
            (F.count_if(F.isnull("sent.fate")) == 1).alias("loads"),
            F.max("sent").alias("last"),
        )
        .groupBy("id")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("upload_count"),
            F.bool_or("loads").alias("loads"),
            F.max("last").alias("last"),
        )
        .filter("NOT loads")
    )
    return anti_join_history(never_loaded, transactions).select(
        "id",
        "row_count",
        "upload_count",
        F.col("last.upload_id").alias("last_upload_id"),
        F.col("last.file_name").alias("last_file_name"),
        F.coalesce("last.fate", F.lit("repeated")).alias("last_reason"),
    )


def group_overlapping_uploads(upload_rows: DataFrame) -> DataFrame:
    """Group uploads into connected components, linked by shared transaction ids.

    Load order determines which duplicate is stored, so a group must be replayed together. For each
    shared id, edges link only to the lowest upload id rather than between every pair of uploads.
    """
    occurrences = upload_rows.filter(F.col("id") != "").select(
        "id", F.col("upload_id").alias("node")
    )
    shared_ids = (
        occurrences.groupBy("id")
        .agg(F.min("node").alias("leader"), F.max("node").alias("last"))
        .filter(F.col("leader") < F.col("last"))
        .drop("last")
    )
    edges = lookup_join(occurrences, shared_ids, ["id"]).filter(
        F.col("node") != F.col("leader")
    )
    components = connected_components(edges.select("node", "leader"))
    group_sizes = components.groupBy(F.col("leader").alias("group_id")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    members = (
        upload_rows.select("upload_id")
        .distinct()
        .join(components.withColumnRenamed("node", "upload_id"), "upload_id", "left")
        .select("upload_id", F.coalesce("leader", "upload_id").alias("group_id"))
    )
    return lookup_join(members, group_sizes, ["group_id"], "left").fillna(
        {"group_size": 1}
    )
