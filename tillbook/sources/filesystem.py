"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """List a directory's immediate children, including hidden ones; empty if it doesn't exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    statuses = fs.listStatus(path) if fs.exists(path) else ()
    return [status.getPath().toString() for status in statuses]


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at exactly this path."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def to_arrow_uri(spark: SparkSession, location: str) -> str:
    """Return a URI that tasks can use to access the location through Arrow's file systems."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString().replace("s3a://", "s3://", 1)


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def read_text_file(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a small text file, or None if it doesn't exist."""
    fs, path = _resolve_hadoop_path(spark, location)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file atomically by writing a temporary file and renaming it."""
    fs, path = _resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, path):
        raise OSError(f"{location} could not be written")
