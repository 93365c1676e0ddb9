"""Checkpoints and scratch data, kept on shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.session import use_default_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A DataFrame created with this setting has its shuffle files deleted right after execution.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SETTINGS_LOCK = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise `df` in the shared checkpoint directory and truncate its lineage.

    Upstream shuffle files are no longer needed, so they are deleted to free disk space.
    """
    return _with_shuffle_cleanup(df).checkpoint()


def checkpoint_with_sum(df: DataFrame, value: Column) -> tuple[DataFrame, int]:
    """Checkpoint `df` like `checkpoint`, summing the integer column `value` in the same pass."""
    observed = _with_shuffle_cleanup(
        df.observe("totals", F.coalesce(F.sum(value), F.lit(0)).alias("sum"))
    )
    saved = observed.checkpoint()
    metrics = observed._jdf.queryExecution().observedMetrics().get("totals")
    # Spark may optimise away the observation when the plan turns out to be empty.
    total = (
        metrics.get().getLong(0)
        if metrics.isDefined()
        else saved.agg(F.sum(value)).first()[0]
    )
    return saved, total or 0


def _with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    with _SETTINGS_LOCK, use_default_settings(
        df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS
    ):
        get_shared_folder(df.sparkSession)
        return df.select("*")
