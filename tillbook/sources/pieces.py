"""Split large CSV files at row boundaries without reading a whole file in one task.

A line break ends a row only outside quotes, and whether a byte range starts inside quotes depends
on all preceding bytes. Each range is therefore scanned independently, once per initial quote state,
and a window over these small scan results selects the actual state.

An unclosed quote is treated as a literal, as when reading a file whole. Only a file's last quote
can be unclosed, so each range also reports its result assuming that no later quote follows.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A file with a longer row is archived as usual, and quarantined as `row_too_long`.
MAX_ROW_BYTES = 64 * 2**20

# Matches a row as in `functions.csv_text`, but allows an unterminated quoted field (group 1).
_ROW = re.compile(rb'(?:[^"\r\n]+|(?<![^,\r\n])(?:"[^"]*(?:"|(\Z)))+|")+')
_LINE_BREAK = re.compile(rb"[\r\n]")
_LOOKAHEAD_BYTES = 2**16

_SCAN = (
    "struct<rows: bigint, first_start: bigint, first_end: bigint, ends_quoted: boolean>"
)
_CASES = {"unquoted": False, "quoted": True}
_SCANS = ", ".join(f"{state} {_SCAN}, {state}_if_last {_SCAN}" for state in _CASES)
_REPORT = (
    f"upload_id bigint, offset bigint, is_utf8 boolean, has_quote boolean, {_SCANS}"
)


def read_bytes(fs: FileSystem, path: str, start: int, end: int) -> bytes:
    """Read a byte range. May return fewer bytes if the file shrank or was deleted after listing."""
    try:
        with fs.open_input_file(path) as file:
            return file.read_at(end - start, start)
    except FileNotFoundError:
        return b""


def compute_file_chunks(
    listing_df: DataFrame, uri: str, chunk_bytes: int, num_tasks: int
) -> DataFrame:
    """Return the `upload_id` and the `start` and `end` offsets of each chunk of the listed files.

    Each chunk also has its `number`, `rows_before`, and the file's `header_end` and `problem`.
    A chunk starts at the first row in a range of `chunk_bytes`. Files with no rows, or with an
    oversized row, are split at the range offsets instead.
    """
    max_row_bytes = MAX_ROW_BYTES
    schema = to_arrow_schema(StructType.fromDDL(_REPORT))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = FileSystem.from_uri(uri)
        for batch in batches:
            results = [
                _scan_byte_range(fs, r, chunk_bytes, max_row_bytes)
                for r in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(results, schema)

    offsets = F.explode(F.expr(f"sequence(0L, size_bytes - 1, {chunk_bytes})")).alias(
        "offset"
    )
    ranges_df = listing_df.select("upload_id", "path", "size_bytes", offsets)
    scans_df = ranges_df.repartition(num_tasks, "upload_id", "offset").mapInArrow(
        scan_partition, _REPORT
    )

    file_window = Window.partitionBy("upload_id")
    offset_window = file_window.orderBy("offset")
    preceding_window = offset_window.rowsBetween(Window.unboundedPreceding, -1)
    has_last_quote = F.col("offset") == F.max(
        F.when(F.col("has_quote"), F.col("offset"))
    ).over(file_window)
    scans_by_state = {
        s: F.when(has_last_quote, F.col(f"{s}_if_last")).otherwise(F.col(s))
        for s in _CASES
    }
    # Each range preserves the quote state, toggles it, or resets it to a fixed value.
    toggle_count = F.count_if(F.expr("unquoted.ends_quoted > quoted.ends_quoted")).over(
        preceding_window
    )
    reset_state = "if(unquoted.ends_quoted = quoted.ends_quoted, int(quoted.ends_quoted) + swaps, NULL)"
    state_changes = F.coalesce(
        F.last(F.expr(reset_state), True).over(preceding_window), F.lit(0)
    ) + F.col("swaps")
    last_start = F.coalesce(F.max("scan.first_start").over(offset_window), F.lit(0))
    span_bytes = F.when(F.isnotnull("scan"), F.col("offset") - last_start)
    use_fixed_offsets = F.expr("problem IN ('row_too_long', 'empty_file')")
    problem = (
        F.when(F.bool_or("too_long").over(file_window), "row_too_long")
        .when(F.sum("scan.rows").over(file_window) == 0, "empty_file")
        .when(~F.bool_and("is_utf8").over(file_window), "not_utf8")
    )
    start = F.when(use_fixed_offsets, F.col("offset")).otherwise(
        F.expr("if(rows_before > 0, first, 0)")
    )
    return (
        scans_df.join(listing_df.select("upload_id", "size_bytes"), "upload_id")
        .withColumns(scans_by_state)
        .withColumn("swaps", toggle_count)
        .withColumn(
            "scan",
            F.when(state_changes % 2 == 1, F.col("quoted")).otherwise(
                F.col("unquoted")
            ),
        )
        .withColumn(
            "too_long",
            F.coalesce(span_bytes > max_row_bytes + chunk_bytes, F.lit(True)),
        )
        .withColumns(
            {
                "problem": problem,
                "first": F.col("scan.first_start"),
                "rows_before": F.coalesce(
                    F.sum("scan.rows").over(preceding_window), F.lit(0)
                ),
                "header_end": F.min("scan.first_end").over(file_window),
            }
        )
        .where(use_fixed_offsets | F.isnotnull("first"))
        .withColumn("start", start)
        .select(
            "upload_id",
            "start",
            F.coalesce(F.lead("start").over(offset_window), "size_bytes").alias("end"),
            (F.row_number().over(offset_window) - 1).alias("number"),
            "rows_before",
            F.when(use_fixed_offsets, None)
            .otherwise(F.col("header_end"))
            .alias("header_end"),
            "problem",
        )
    )


def _scan_byte_range(
    fs: FileSystem, byte_range: dict, chunk_bytes: int, max_row_bytes: int
) -> dict:
    """Scan the lines starting in a byte range. Return it unscanned if no line boundary is found."""

    def find_line_start(offset: int) -> int | None:
        for pos in range(offset - 1, offset + max_row_bytes, _LOOKAHEAD_BYTES):
            lookahead = read_bytes(fs, byte_range["path"], pos, pos + _LOOKAHEAD_BYTES)
            if match := _LINE_BREAK.search(lookahead):
                return pos + match.end()
            if len(lookahead) < _LOOKAHEAD_BYTES:
                return byte_range["size_bytes"]
        return None

    offset = byte_range["offset"]
    start = offset and find_line_start(offset)
    end = find_line_start(offset + chunk_bytes)
    if start is None or end is None:
        return byte_range
    data = read_bytes(fs, byte_range["path"], start, max(start, end))
    if start == 0:
        data = data.removeprefix("\N{BYTE ORDER MARK}".encode())
    result = {
        "is_utf8": data.decode(errors="ignore").encode() == data,
        "has_quote": b'"' in data,
    }
    for state, starts_quoted in _CASES.items():
        result[state] = result[f"{state}_if_last"] = _scan(data, end, starts_quoted)
        if result["has_quote"] and result[state]["ends_quoted"]:
            without_last_quote = b" ".join(data.rsplit(b'"', 1))
            result[f"{state}_if_last"] = _scan(without_last_quote, end, starts_quoted)
    return byte_range | result


def _scan(data: bytes, end: int, starts_quoted: bool) -> dict:
    """Summarize the CSV rows that start in `data`, which ends at file offset `end`."""
    text = b'"' * starts_quoted + data
    rows = list(_ROW.finditer(text))
    result = {"ends_quoted": bool(rows) and rows[-1][1] is not None}
    if new_rows := rows[starts_quoted:]:
        result["first_start"], result["first_end"] = (
            end - len(text) + pos for pos in new_rows[0].span()
        )
    return result | {"rows": len(new_rows)}
