"""SparkSession setup and default configuration for the jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# These only take effect if set at Spark startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Streams checkpoint every micro-batch, so have Spark delete unreferenced checkpoint files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One ingest batch generates more classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. `settings` override `STARTUP_SETTINGS`.

    The library also works with any other session, regardless of its time zone or ANSI mode.
    """
    conf = SparkConf().setAppName("tillbook")
    conf.setAll(list((STARTUP_SETTINGS | (settings or {})).items()))
    if master:
        conf.setMaster(master)
    sc = SparkContext.getOrCreate(conf)

    # Values from `spark-submit` or `spark-defaults.conf` take precedence over these defaults.
    defaults = {"spark.sql.session.timeZone": "UTC"} | get_local_defaults(sc)
    active_conf = sc.getConf()
    unset = {
        key: value for key, value in defaults.items() if not active_conf.contains(key)
    }
    return SparkSession.builder.config(map=unset).getOrCreate()


def get_local_defaults(sc: SparkContext) -> dict[str, str]:
    """Return local-mode defaults: one shuffle partition per core outperforms Spark's 200."""
    if not sc.master.startswith("local"):
        return {}
    return {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)}


def get_advisory_partition_bytes(spark: SparkSession) -> int:
    """Return the target shuffle partition size for adaptive query execution, in bytes."""
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


@contextmanager
def use_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session.

    A streaming query copies the session's settings at startup, so it keeps them after the block.
    """
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
