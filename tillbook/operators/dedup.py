"""Deduplicate rows by key.

All steps use aggregations rather than window functions, so duplicates of a hot key are partially
aggregated before the shuffle instead of all being sent to one task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup_join, match_keys
from tillbook.schema import ARRIVAL_ORDER

_DUPLICATE_KEYS = ("upload_id", "id")


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_columns = [column for column in rows.columns if column not in (*keys, *order)]
    selected = rows.groupBy(*keys).agg(
        agg_func(F.struct(*order, *other_columns)).alias("_row")
    )
    return selected.select(*keys, "_row.*").select(*rows.columns)


def get_earliest_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the first row for each key when sorted by `order`."""
    return _select_row_per_key(rows, keys, order, F.min)


def get_latest_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the last row for each key when sorted by `order`."""
    return _select_row_per_key(rows, keys, order, F.max)


def drop_duplicate_ids(rows: DataFrame) -> DataFrame:
    """Drop all rows whose id occurs more than once in the same upload.

    There is no way to tell which duplicate is correct, so all are dropped, even if identical. Only
    the keys are shuffled for counting, and `rows` is read twice.
    """
    duplicate_keys = (
        rows.groupBy(*_DUPLICATE_KEYS).count().filter("count > 1").drop("count")
    )
    return lookup_join(rows, duplicate_keys, _DUPLICATE_KEYS, "left_anti")


def flag_conflicting_ids(
    rows: DataFrame, history: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Add `stored`: true if the id is in `history`, false if it is new but duplicated, else null.

    Most ids are new and unique. Their rows need no further comparison, which avoids a shuffle.
    """
    matched = match_keys(rows, history, ["id"], row_count)
    conflicting_ids = matched.filter("stored OR copies > 1").drop("copies")
    return lookup_join(rows, conflicting_ids, ["id"], "left")


def select_new_transactions(
    uploaded: DataFrame, history: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Return the uploaded rows to insert. Pass an approximate `row_count` to avoid counting them.

    An id is skipped if it exists in `history` on any date. If an id is duplicated within an upload,
    all its rows there are dropped. Of the remaining uploads with that id, the earliest is used.
    """
    flagged = flag_conflicting_ids(uploaded, history, row_count)
    # Conflicting rows are rare, so sorting them once is cheaper than reading them twice.
    unique_in_upload = (
        flagged.filter("NOT stored")
        .groupBy(*_DUPLICATE_KEYS)
        .agg(
            F.count("*").alias("copies"),
            F.first(F.struct(*flagged.columns)).alias("row"),
        )
        .filter("copies = 1")
        .select("row.*")
    )
    return (
        flagged.filter("stored IS NULL")
        .unionByName(get_earliest_rows(unique_in_upload, ["id"]))
        .drop("stored")
    )


def find_superseded_uploads(files: DataFrame) -> DataFrame:
    """Return the `upload_id` of each upload superseded by a later one with the same file name."""
    uploads = files.select("file_name", *ARRIVAL_ORDER)
    return uploads.select("upload_id").subtract(
        get_latest_rows(uploads, ["file_name"]).select("upload_id")
    )


def with_upload_arrival(rows: DataFrame) -> DataFrame:
    """Set `uploaded_at` to its minimum per upload, so an upload's rows sort together."""
    arrival_times = rows.groupBy("upload_id").agg(
        F.min("uploaded_at").alias("uploaded_at")
    )
    return lookup_join(rows.drop("uploaded_at"), arrival_times, ["upload_id"]).select(
        *rows.columns
    )
