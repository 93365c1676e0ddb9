"""List the landing area without reading file contents, or read it as rows of `FILE_SCHEMA`.

The landing area is a directory tree of uploaded CSV files. A location ending in `.parquet` is
instead a table that stores the files as rows, which avoids listing millions of files in storage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup_join
from tillbook.operators.records import build_arrival_range_filter, is_first_chunk
from tillbook.schema import FILE_SCHEMA
from tillbook.sources import filesystem
from tillbook.sources.folder import LandingFolder


class LandingTable:
    """Uploads packed into Parquet files at any depth under one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location)

    def listing(self) -> DataFrame:
        """Return the id, folder, file name and timestamp of every upload."""
        return self.read().filter(is_first_chunk()).drop("file_text", "piece")

    def total_bytes(self, listing_df: DataFrame) -> int:
        """Return the total size of the listed uploads in bytes."""
        return (
            self.read(listing_df).agg(F.sum(F.octet_length("file_text"))).first()[0]
            or 0
        )

    def read(self, listing_df: DataFrame | None = None) -> DataFrame:
        """Read the listed uploads (all by default), pruning data outside their time range."""
        reader = self.spark.read.schema(FILE_SCHEMA).option(
            "recursiveFileLookup", "true"
        )
        files_df = reader.parquet(self.location)
        if listing_df is None:
            return files_df
        pruned_df = files_df.filter(build_arrival_range_filter(listing_df))
        return lookup_join(
            pruned_df, listing_df.select("upload_id"), ["upload_id"], "left_semi"
        )


LandingArea = LandingFolder | LandingTable


def is_packed(location: str) -> bool:
    """Return whether the location is a Parquet landing table rather than a folder of raw files."""
    return str(location).rstrip("/").endswith(".parquet")


def open_landing(spark: SparkSession, location: str) -> LandingArea:
    """Open the landing area at `location`. Raises `FileNotFoundError` if it doesn't exist."""
    if not filesystem.exists(spark, location):
        raise FileNotFoundError(f"there is no landing area at {location}")
    return (LandingTable if is_packed(location) else LandingFolder)(spark, location)


def read_landing(spark: SparkSession, location: str) -> DataFrame:
    """Read all files in the landing area."""
    return open_landing(spark, location).read()


def pack(spark: SparkSession, folder: str, location: str) -> None:
    """Copy the files of a landing folder into a new Parquet landing table."""
    if not is_packed(location):
        raise ValueError(f"{location} must end in .parquet")
    read_landing(spark, folder).hint("rebalance").write.parquet(str(location))
