"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import itertools
import math
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.scratch import materialize_measured

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_temp_column_counter = itertools.count()


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write ``df`` to shared storage and return a scan of it with its row count and ``metrics``.

    Shuffle files are deleted immediately rather than at a later garbage collection, so a
    pipeline only needs enough disk for its largest step instead of for all steps combined.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_measured(df, **metrics)
    finally:
        if previous_value != "true":
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize(df: DataFrame) -> DataFrame:
    """Like :func:`materialize_with_metrics`, but return only the DataFrame."""
    return materialize_with_metrics(df)[0]


def temp_column_name() -> str:
    """Return a unique temporary column name with this package's reserved prefix."""
    return f"_starmill_spare_{next(_temp_column_counter)}"


def utf8(text_col: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))


def digest(value: Column) -> Column:
    """Return a 128-bit content hash that identifies a text regardless of corpus size or row ids."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2.0**53


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any of the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join ``df`` to a materialized lookup table whose first column is the join key.

    Returns the joined DataFrame and the name of a temporary struct column holding the lookup
    values. Spark broadcasts the table if it is small enough; otherwise it splits skewed partitions.
    """
    value_col = temp_column_name()
    key_col = temp_column_name()
    packed = lookup_df.select(
        F.col(lookup_df.columns[0]), F.struct(*lookup_df.columns[1:])
    )
    joined = df.withColumn(key_col, key).join(
        packed.toDF(key_col, value_col), key_col, how
    )
    return joined.drop(key_col), value_col


def _num_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def shard_count(df: DataFrame, total_size: int | None, shard_size: int) -> int:
    """Return the number of shards needed, rounded up to a multiple of the shuffle partitions."""
    return _num_shuffle_partitions(df) * max(
        math.ceil((total_size or 0) / shard_size / _num_shuffle_partitions(df)), 1
    )


def shard_id(num_shards: int, *columns: Column | str) -> Column:
    """Hash ``columns`` to a shard id in ``[0, num_shards)``."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_shards)).cast("int")


def group_by_shard(df: DataFrame, shard_col: str = "shard"):
    """Group by shard id, assigning shards to partitions round-robin to avoid hash skew."""
    return df.repartitionById(_num_shuffle_partitions(df), F.col(shard_col)).groupBy(
        shard_col
    )
