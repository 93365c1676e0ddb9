"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.scratch import checkpoint

# Each log-scale bucket (`band`) has a relative width of about 0.1%, so 45,000 cover all of bigint.
_BANDS_PER_LOG_UNIT = 1024


def lower_medians(rows: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return each group's `row_count` and `median`, using the lower median for even counts.

    Keys must be non-null, and values non-null and non-negative. Spark's built-in exact median holds
    all of a group's distinct values in one task. This instead uses a fine-grained histogram to find
    the bucket containing the median, and only sorts the distinct values within a bucket.
    """
    count = F.col("count")
    bucket = F.floor(F.log1p(value_column) * _BANDS_PER_LOG_UNIT)
    value_counts = checkpoint(
        rows.groupBy(*keys, value_column).count().withColumn("band", bucket)
    )

    group_window = Window.partitionBy(*keys)
    row_count = F.sum(count).over(group_window)
    preceding_count = F.sum(count).over(group_window.orderBy("band")) - count
    median_bucket = (
        value_counts.groupBy(*keys, "band")
        .agg(F.sum(count).alias("count"))
        .withColumns(
            {"row_count": row_count, "rank": F.ceil(row_count / 2) - preceding_count}
        )
        .filter(F.col("rank").between(1, count))
        .drop("count")
    )

    cumulative_count = F.sum(count).over(
        Window.partitionBy(*keys, "band").orderBy(value_column)
    )
    return (
        value_counts.join(median_bucket, [*keys, "band"])
        .withColumn("rank", F.col("rank") - (cumulative_count - count))
        .filter(F.col("rank").between(1, count))
        .select(*keys, "row_count", F.col(value_column).alias("median"))
    )
