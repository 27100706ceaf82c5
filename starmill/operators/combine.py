"""Union and skew-aware join helpers for DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROWS_PER_BLOCK = 100


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, because Spark's size estimates ignore rows added by explode."""
    return df.hint("merge")


def join_summary(
    df: DataFrame, summary: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a summary that was just aggregated by the join key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come
    directly from a shuffle. The aggregate is already partitioned by the key and would be joined
    without one, sending all rows of a hot key to one task. Rebalancing re-enables skew handling.
    """
    return df.join(summary.hint("rebalance"), on, how)


def skewed_left_join(df: DataFrame, details: DataFrame, key: str) -> DataFrame:
    """Left join ``df`` to ``details`` when the join key may be skewed on either side.

    AQE can split only the left side of a left outer join, but either side of an inner join.
    """
    df = df.hint("rebalance")
    unmatched = join_summary(df, details.select(key).distinct(), key, "left_anti")
    return union_all([df.join(details, key), unmatched])


def block_count(group_size: Column) -> Column:
    """Compute the ``blocks`` value (salt bucket count) of a group for :func:`join_in_blocks`."""
    return F.ceil(group_size / _ROWS_PER_BLOCK).cast("int")


def join_in_blocks(
    left: DataFrame, right: DataFrame, keys: list[str], left_id: str
) -> DataFrame:
    """Perform a salted inner join for keys that have many rows on both sides.

    AQE can't predict the fan-out of a many-to-many join from its small inputs. Each key's left
    rows are therefore salted into ``blocks`` buckets and the right rows are replicated per bucket,
    using a fixed number of partitions. Both sides must have a matching ``blocks`` column.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = F.col("blocks")
    join_keys = [*keys, "blocks", "_block"]
    salted = left.withColumn("_block", F.pmod(F.hash(left_id), num_blocks))
    replicated = right.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    return (
        salted.repartition(num_partitions, *join_keys)
        .join(disable_broadcast(replicated), join_keys)
        .drop("_block")
    )
