"""Count the work that a job does."""

from pyspark import Accumulator
from pyspark.sql import DataFrame


def with_read_counter(rows: DataFrame) -> tuple[DataFrame, Accumulator]:
    """The same rows, and a count that grows by one whenever one of them is read."""
    rows_read = rows.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return rows.mapInArrow(count, rows.schema), rows_read
