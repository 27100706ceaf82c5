"""Spark session setup."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Defaults, applied only if the caller has not already set them.
PREFERRED_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    # Unlike the default encoding, this one has statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM won't JIT-compile larger methods, which parsing many string columns would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# These can only be set at session startup. A load runs many short queries, so it helps to cache
# their generated code, and to skip the per-session class loader and per-expression call sites.
STARTUP_SETTINGS = {
    "spark.app.name": "starmill",
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def _partition_size_settings(spark: SparkSession) -> dict[str, str]:
    """Return the AQE size settings for splitting skewed partitions, which also size fact files.

    A hot key's rows compress so well that Spark's defaults assign tens of millions of them to one
    task. The shuffle partition count is a proxy for data volume: small sessions get small
    partitions to keep their cores busy, and large ones get large partitions to limit file counts.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_size = f"{min(max(num_partitions // 16, 8), 256)}m"
    return {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": target_size,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": target_size,
    }


def configure(spark: SparkSession) -> SparkSession:
    """Apply defaults to a session and set its time zone to UTC to match all stored timestamps."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for name, value in (PREFERRED_SETTINGS | _partition_size_settings(spark)).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session, or create one sized by ``spark-submit`` or ``settings``."""
    defaults = {} if SparkSession.getActiveSession() else STARTUP_SETTINGS
    builder = SparkSession.Builder().config(map=defaults | dict(settings or {}))
    return configure(builder.getOrCreate())
