"""Data quality monitors for a stream of untyped upload rows, which may arrive out of order.

Both monitors are streaming aggregations without a watermark, so late rows are never dropped.
Spark's state store holds the counts, and each micro-batch upserts only the updated aggregates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.validation import validate
from tillbook.schema import ARRIVAL_ORDER
from tillbook.session import get_local_defaults, use_default_settings
from tillbook.sources.tables import KeyedTable
from tillbook.streaming.feeds import start

ROWS_PER_RUN = 65_536

# Per-id state is never evicted, so use RocksDB to let it grow beyond the heap.
_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class HourlyRejections(KeyedTable):
    """Counts of rows read and rejected per upload hour."""

    schema = (
        "upload_date date, upload_hour int, rows_read bigint, rows_rejected bigint, "
        "rejected_share double"
    )
    keys = ("upload_date", "upload_hour")


class ResentIdAlerts(KeyedTable):
    """Alerts for ids that appear in more than one upload."""

    schema = (
        "id string, upload_count bigint, row_count bigint, first_upload_id bigint, "
        "last_upload_id bigint"
    )
    keys = ("id",)


def _start_upserts(
    aggregates_df: DataFrame, table: KeyedTable, progress: str, every: str | None
) -> StreamingQuery:
    """Start a query that upserts updated aggregates into `table`.

    Batches contain totals rather than increments, so replays are idempotent.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(batch_df, table.version() + 1)

    with use_default_settings(
        aggregates_df.sparkSession,
        get_local_defaults(aggregates_df.sparkSession.sparkContext),
    ):
        return start(aggregates_df, upsert_batch, progress, every)


def start_rejection_monitor(
    upload_rows: DataFrame,
    table: HourlyRejections,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that counts validation failures per upload hour to detect faulty senders early."""
    hourly_counts_df = (
        validate(upload_rows)
        .groupBy(
            F.to_date("uploaded_at").alias("upload_date"),
            F.hour("uploaded_at").alias("upload_hour"),
        )
        .agg(F.count("*").alias("rows_read"), F.count("reason").alias("rows_rejected"))
        .withColumn("rejected_share", F.col("rows_rejected") / F.col("rows_read"))
    )
    return _start_upserts(hourly_counts_df, table, progress, every)


def _deduplicate_id_upload_pairs(rows: DataFrame) -> DataFrame:
    """Return the first occurrence of each (`id`, `upload_id`) pair.

    Streaming deduplication happens only after the shuffle, so a large upload of a single id would
    go to one task. To avoid this skew, each upload is split into runs of `ROWS_PER_RUN` rows, and
    every run except the first is pre-deduplicated with the run number as a salt.
    """
    salted_df = rows.selectExpr("id", "upload_id", f"row_no DIV {ROWS_PER_RUN} AS run")
    partially_deduplicated_df = salted_df.filter("run = 0").unionByName(
        salted_df.filter("run != 0").dropDuplicates()
    )
    return partially_deduplicated_df.drop("run").dropDuplicates()


def start_resent_id_alerts(
    upload_rows: DataFrame,
    table: ResentIdAlerts,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that flags each id as soon as it appears in a second upload.

    Ids from invalid rows are included. Streaming aggregations don't support distinct counts, and a
    set of uploads per id would grow without bound for a placeholder id, so (`id`, `upload_id`)
    pairs are deduplicated and then counted.
    """
    rows = upload_rows.filter(F.col("id") != "")
    occurrences_df = rows.select("id", F.struct(*ARRIVAL_ORDER).alias("arrival"))
    alerts_df = (
        occurrences_df.unionByName(
            _deduplicate_id_upload_pairs(rows), allowMissingColumns=True
        )
        .groupBy("id")
        .agg(
            F.count("upload_id").alias("upload_count"),
            F.count("arrival").alias("row_count"),
            F.min("arrival")["upload_id"].alias("first_upload_id"),
            F.max("arrival")["upload_id"].alias("last_upload_id"),
        )
        .filter(F.col("upload_count") > 1)
    )
    with use_default_settings(alerts_df.sparkSession, _STATE_ON_DISK):
        return _start_upserts(alerts_df, table, progress, every)
