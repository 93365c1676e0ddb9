"""Isolate input columns from an operator's working columns, and assign document keys."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import configure_arrow_batch_size

# Composite key that identifies and orders documents. Neither column is ever null.
DOCUMENT_KEY = ["doc", "variant"]

MAX_BIGINT = 2**63 - 1


def stash_columns(input_df: DataFrame, **working_columns: Column) -> DataFrame:
    """Select `working_columns`, followed by all input columns renamed to avoid collisions."""
    stashed_names = [f"given_{index}" for index in range(len(input_df.columns))]
    aliased_columns = [column.alias(name) for name, column in working_columns.items()]
    return input_df.select(*aliased_columns, "*").toDF(*working_columns, *stashed_names)


def restore(
    stashed_df: DataFrame, input_df: DataFrame, result_columns: Mapping[str, Column]
) -> DataFrame:
    """Undo `stash_columns` and add `result_columns`, replacing same-named columns in place."""
    result_names = {name.lower() for name in result_columns}
    pending_results = {
        name.lower(): column.alias(name) for name, column in result_columns.items()
    }
    columns = []
    for index, name in enumerate(input_df.columns):
        if name.lower() in pending_results:
            columns.append(pending_results.pop(name.lower()))
        elif name.lower() not in result_names:
            columns.append(F.col(f"given_{index}").alias(name))
    return stashed_df.select(*columns, *pending_results.values())


def with_document_key(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Stash the input columns and add the `text` and `DOCUMENT_KEY` columns.

    Documents are ordered by integer id, nulls last. Rows with the same id and text count as one
    document. Different texts with the same id are variants, ordered by a hash of the text.
    """
    configure_arrow_batch_size()
    stashed_df = stash_columns(
        documents,
        doc=F.coalesce(F.col(id_column).cast("bigint"), F.lit(MAX_BIGINT)),
        text=F.col(text_column).cast("string"),
    )
    # If ids are unique, a constant variant is sufficient and adds no shuffle overhead.
    has_unique_ids = stashed_df.groupBy("doc").count().filter("count > 1").isEmpty()
    return stashed_df.withColumn(
        "variant", F.lit(0).cast("bigint") if has_unique_ids else F.xxhash64("text")
    )


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")
