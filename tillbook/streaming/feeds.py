"""Helpers for starting streaming queries and replaying table data into them."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

# By default a file stream ignores files that are a week older than the newest it has seen.
STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "365000d"}


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Stream rows from Parquet files that arrive at any depth under `folder`."""
    return (
        spark.readStream.options(**STREAM_OPTIONS).schema(schema).parquet(str(folder))
    )


def read_trigger_stream(spark: SparkSession) -> DataFrame:
    """Stream one row per trigger, for jobs that discover their own input in each micro-batch."""
    return spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )


def start(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call `batch_handler` with each micro-batch and its number, counted from 1 across restarts.

    An interrupted batch is retried with the same number. With a `trigger_interval` such as
    `"1 minute"`, the query keeps running; otherwise it stops after processing all available data.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_handler(batch_df, batch_id + 1)

    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", str(checkpoint_dir))
        .trigger(**trigger)
        .start()
    )


def split_into_batches(
    df: DataFrame, arrival: Column, num_batches: int
) -> Iterator[DataFrame]:
    """Split `df` into similarly sized batches in `arrival` order, keeping ties in one batch."""
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    # Collect the boundaries as strings to avoid time zone conversion.
    (boundaries,) = df.agg(
        F.percentile_approx(arrival, quantiles).cast("array<string>")
    ).first()
    is_remaining = F.lit(True)
    for boundary in (boundaries or [])[:-1]:
        yield df.filter(is_remaining & (arrival <= boundary))
        is_remaining = arrival.isNull() | (arrival > boundary)
    yield df.filter(is_remaining)


def replay(
    batches: Iterator[DataFrame],
    input_dir: str,
    start_query: Callable[[], StreamingQuery],
) -> None:
    """Backfill a stream: write each batch to `input_dir`, then run the query to completion."""
    for i, batch_df in enumerate(batches):
        batch_df.write.parquet(f"{input_dir}/delivery-{i}")
        start_query().awaitTermination()
