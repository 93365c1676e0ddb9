"""Streaming ingestion of uploads from the landing area."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.ranks import with_position
from tillbook.operators.records import is_csv
from tillbook.plans.ingest import ingest_listed
from tillbook.schema import ARRIVAL_ORDER
from tillbook.sources.archive import Archive
from tillbook.sources.landing import LandingArea, open_landing
from tillbook.sources.transactions import TransactionTable, as_table
from tillbook.streaming.feeds import start, read_trigger_stream


def start_ingest(
    spark: SparkSession,
    landing: str,
    archive: str,
    table: TransactionTable | str,
    progress: str,
    *,
    every: str | None = None,
    bytes_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a query that lists the landing area and ingests pending uploads in each micro-batch.

    Spark's file source isn't used because it processes each path only once and would miss a file
    re-uploaded under the same name. Ids are deduplicated against the table itself, without a
    watermark or state store, so they never expire, late files are accepted, and batch replays are
    idempotent. If `bytes_per_batch` is set, a backlog is committed in batches of that average size,
    oldest first.
    """
    landing_area = open_landing(spark, landing)
    upload_archive = Archive(spark, archive)
    table = as_table(spark, table)

    def ingest_pending_uploads(_trigger_df: DataFrame, _batch_id: int) -> None:
        batches = [landing_area.listing().filter(is_csv())]
        if bytes_per_batch:
            batches = _split_by_size(
                landing_area,
                upload_archive.finished(table).lacking(batches[0]),
                bytes_per_batch,
            )
        for listing_df in batches:
            ingest_listed(landing_area, listing_df, upload_archive, table)

    return start(read_trigger_stream(spark), ingest_pending_uploads, progress, every)


def _split_by_size(
    landing_area: LandingArea, listing_df: DataFrame, bytes_per_batch: int
) -> Iterator[DataFrame]:
    """Split the listing into batches averaging `bytes_per_batch` bytes.

    Batches follow the arrival order used for deduplication, so splitting cannot change which
    upload takes precedence.
    """
    ordered_df = with_position(listing_df, ARRIVAL_ORDER)
    file_count = ordered_df.count()
    files_per_batch = max(
        file_count * bytes_per_batch // (landing_area.total_bytes(ordered_df) or 1), 1
    )
    for offset in range(0, file_count, files_per_batch):
        yield ordered_df.filter(
            F.col("position").between(offset, offset + files_per_batch - 1)
        ).drop("position")
