"""Helpers for temporarily overriding the Spark session configuration."""

from contextlib import contextmanager

from tillbook.operators.joins import BROADCAST_SETTING

# Force small inputs through the code paths for data too large to broadcast or fit in one partition.
LARGE_DATA_CONF = {
    BROADCAST_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def temporary_conf(spark, settings: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
