"""A directory tree of plain files that executors list, read and write through Arrow.

Spark's built-in file sources are unsuitable: they skip names starting with `_` or `.`, return no
row for an empty file, and either read a file whole or split it regardless of quoted line breaks.
"""

import os
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup_join
from tillbook.scratch import checkpoint
from tillbook.session import use_default_settings
from tillbook.sources import filesystem
from tillbook.sources.pieces import compute_file_chunks, read_bytes

CHUNK_BYTES_SETTING = "spark.tillbook.pieceBytes"
DEFAULT_CHUNK_BYTES = 2**20

_TASK_BYTES = 128 * 2**20
# Batch limits bound Python worker memory regardless of file count and size.
_BATCH_BYTES = 2**20
_BATCH_ROWS = 2**10
_FILE_ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "modified_ns": pa.int64(), "size_bytes": pa.int64()}
)


class LandingFolder:
    """A directory of uploads keyed by path, mtime and size, so a rewritten file is a new upload."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.uri = filesystem.to_arrow_uri(spark, location)

    def listing(self) -> DataFrame:
        """List all files of any name or size, scanning each level's directories in parallel."""
        uri = self.uri

        def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)
            entries = (
                (
                    {
                        "path": info.path,
                        "modified_ns": info.mtime_ns,
                        "size_bytes": info.size,
                    }
                    if info.is_file
                    else {"path": info.path}
                )
                for folder in _iter_rows(batches)
                for info in _iter_children(fs, folder["path"] or root)
                if info.type in (FileType.File, FileType.Directory)
            )
            for entry_batch in batched(entries, _BATCH_ROWS):
                yield pa.RecordBatch.from_pylist(entry_batch, _FILE_ENTRY_SCHEMA)

        level_dfs = []
        folders_df = self.spark.range(1, numPartitions=1).selectExpr("'' AS path")
        while True:
            schema = "path string, modified_ns bigint, size_bytes bigint"
            level_dfs.append(checkpoint(folders_df.mapInArrow(list_folders, schema)))
            subfolders_df = level_dfs[-1].filter(F.isnull("size_bytes")).select("path")
            if subfolders_df.isEmpty():
                break
            folders_df = subfolders_df.repartition(
                self.spark.sparkContext.defaultParallelism, "path"
            )
        files_df = reduce(DataFrame.union, level_dfs).filter(F.isnotnull("size_bytes"))
        uploaded_at = "timestampadd(MICROSECOND, modified_ns DIV 1000, TIMESTAMP_NTZ '1970-01-01')"
        return files_df.select(
            F.xxhash64(*files_df.columns).alias("upload_id"),
            F.regexp_replace("path", r"/[^/]*\z", "").alias("folder"),
            F.substring_index("path", "/", -1).alias("file_name"),
            F.expr(uploaded_at).alias("uploaded_at"),
            *files_df.columns,
        )

    def total_bytes(self, listing_df: DataFrame) -> int:
        """Return the total size of the listed files in bytes."""
        return listing_df.agg(F.sum("size_bytes")).first()[0] or 0

    def read(self, listing_df: DataFrame | None = None) -> DataFrame:
        """Read the listed files (all by default) once, chunking large files at row boundaries.

        Files modified since they were listed are skipped and reappear in the next listing.
        """
        listing_df = self.listing() if listing_df is None else listing_df
        chunk_bytes = int(
            self.spark.conf.get(CHUNK_BYTES_SETTING, str(DEFAULT_CHUNK_BYTES))
        )
        total_size, max_size = listing_df.agg(
            F.sum("size_bytes"), F.max("size_bytes")
        ).first()
        num_tasks = max(
            (total_size or 0) // _TASK_BYTES, self.spark.sparkContext.defaultParallelism
        )
        is_large = (
            F.col("size_bytes") > chunk_bytes
            if (max_size or 0) > chunk_bytes
            else "false"
        )
        chunks_df = compute_file_chunks(
            listing_df.filter(is_large), self.uri, chunk_bytes, num_tasks
        )
        ranges_df = listing_df.join(chunks_df, "upload_id", "left").repartition(
            num_tasks, "upload_id", "number"
        )

        chunk_struct = "struct(number, rows_before, string(header) AS header, problem)"
        files_df = checkpoint(
            self._with_content(ranges_df).selectExpr(
                "upload_id",
                "folder",
                "file_name",
                "uploaded_at",
                "string(content) AS file_text",
                f"if(number IS NULL, NULL, {chunk_struct}) AS piece",
            )
        )
        modified_df = files_df.filter(F.isnull("file_text")).select("upload_id")
        if modified_df.isEmpty():
            return files_df
        return lookup_join(files_df, modified_df.distinct(), ["upload_id"], "left_anti")

    def _with_content(self, ranges_df: DataFrame) -> DataFrame:
        uri = self.uri

        def read_chunk(
            fs: FileSystem, chunk: dict
        ) -> tuple[bytes | None, bytes | None]:
            path = chunk["path"]
            content = read_bytes(
                fs, path, chunk["start"] or 0, chunk["end"] or chunk["size_bytes"]
            )
            header = chunk["header_end"] and read_bytes(
                fs, path, 0, chunk["header_end"]
            )
            info = fs.get_file_info(path)
            is_unchanged = (info.mtime_ns, info.size) == (
                chunk["modified_ns"],
                chunk["size_bytes"],
            )
            return content if is_unchanged else None, header

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, _ = FileSystem.from_uri(uri)
            for batch in batches:
                buffer, buffered_bytes = [], 0
                for rows_read, chunk in enumerate(_iter_rows([batch]), 1):
                    buffer.append(read_chunk(fs, chunk))
                    buffered_bytes += sum(len(value or b"") for value in buffer[-1])
                    if buffered_bytes >= _BATCH_BYTES or rows_read == len(batch):
                        output = batch[rows_read - len(buffer) : rows_read]
                        for name, values in zip(("content", "header"), zip(*buffer)):
                            output = output.append_column(
                                name, pa.array(values, pa.binary())
                            )
                        yield output
                        buffer, buffered_bytes = [], 0

        template_df = ranges_df.selectExpr(
            "*", "binary(NULL) AS content", "binary(NULL) AS header"
        )
        return ranges_df.mapInArrow(read_partition, template_df.schema)


def write_files(files_df: DataFrame, folder: str) -> None:
    """Write each upload in chunks to `<folder>/<subfolder>/<file_name>` from the executors.

    Task retries are idempotent. On a mounted file system, each file's modification time is set to
    its `uploaded_at`.
    """
    uri = filesystem.to_arrow_uri(files_df.sparkSession, folder)
    fs, root = FileSystem.from_uri(uri)
    fs.create_dir(root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        upload_key = itemgetter("subfolder", "name", "arrived_us")
        for (subfolder, name, arrived_us), chunks in groupby(
            _iter_rows(batches), upload_key
        ):
            fs.create_dir(f"{root}/{subfolder}")
            with fs.open_output_stream(
                path := f"{root}/{subfolder}/{name}", None
            ) as file:
                for chunk in chunks:
                    file.write(chunk["content"])
            if isinstance(fs, LocalFileSystem):
                os.utime(path, ns=(arrived_us * 1000,) * 2)
        return iter(())

    sorted_df = files_df.repartition("subfolder", "file_name").sortWithinPartitions(
        "subfolder", "file_name", "piece.number"
    )
    uploaded_at_us = F.expr(
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', uploaded_at)"
    )
    chunk_starts = F.expr(f"sequence(1, greatest(length(content), 1), {_BATCH_BYTES})")
    chunks_df = (
        sorted_df.select(
            "subfolder",
            # File names are untrusted input, so escape slashes to prevent path traversal.
            F.replace("file_name", F.lit("/"), F.lit("%2F")).alias("name"),
            uploaded_at_us.alias("arrived_us"),
            F.col("file_text").cast("binary").alias("content"),
        )
        .withColumn("start", F.explode(chunk_starts))
        .withColumn("content", F.expr(f"substring(content, start, {_BATCH_BYTES})"))
    )
    # Avoid `foreachPartition`, which would keep a second pool of Python workers on each executor.
    batch_settings = {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES)}
    with use_default_settings(files_df.sparkSession, batch_settings):
        chunks_df.mapInArrow(write_partition, "nothing int").collect()


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting one slice at a time to limit memory use."""
    for batch in batches:
        for offset in range(0, len(batch), _BATCH_ROWS):
            yield from batch.slice(offset, _BATCH_ROWS).to_pylist()


def _iter_children(fs: FileSystem, folder: str) -> Iterator[FileInfo]:
    """Yield a directory's immediate children, or nothing if it no longer exists.

    Arrow materializes the full listing, so mounted directories are scanned lazily instead.
    """
    if not isinstance(fs, LocalFileSystem):
        yield from fs.get_file_info(FileSelector(folder, True))
        return
    with suppress(FileNotFoundError), os.scandir(folder) as entries:
        yield from (fs.get_file_info(entry.path) for entry in entries)
