"""Spark session helpers."""

from __future__ import annotations

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "lifecart", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and a fixed time zone."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Shared folder for checkpoints and materialised intermediates.

    The cluster names it in ``spark.checkpoint.dir``; ``fallback`` is only used
    when the session leaves it unset (local runs and tests).
    """
    directory = spark.conf.get(CHECKPOINT_KEY, None)
    if not directory:
        if fallback is None:
            raise RuntimeError(f"{CHECKPOINT_KEY} is not set and no fallback folder was given")
        spark.conf.set(CHECKPOINT_KEY, fallback)
        directory = fallback
    spark.sparkContext.setCheckpointDir(directory)
    return directory
