"""Scalable row numbering and running totals.

An ordered window processes an entire group, or the entire table, in a single task. These
operators range-partition the rows instead, count within each partition and add the offset of the
preceding partitions. The partitions are materialized first, because Spark resamples the range
boundaries each time a plan runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.scratch import materialize

# monotonically_increasing_id() stores a row's position within its partition in this many bits.
_POSITION_BITS = 33
_BLOCK_BITS = 12


def _position() -> Column:
    return F.monotonically_increasing_id().bitwiseAND(2**_POSITION_BITS - 1)


def with_unique_ids(df: DataFrame, output_column: str, after: int = 0) -> DataFrame:
    """Add unique IDs greater than ``after`` in a single pass. The IDs may have gaps.

    Each task allocates IDs in blocks, and Cantor pairing of the partition ID and block index
    prevents collisions. Spark's built-in IDs reserve 2**33 values per task, so frequent large
    loads would exhaust the ID space.
    """
    partition_id = F.col("_task")
    position = F.col("_position")
    diagonal = partition_id + F.shiftright(position, _BLOCK_BITS)
    block_id = F.shiftright(diagonal * (diagonal + 1), 1) + partition_id
    return (
        df.withColumns({"_task": F.spark_partition_id(), "_position": _position()})
        .withColumn(
            output_column,
            block_id * 2**_BLOCK_BITS + position % 2**_BLOCK_BITS + (after + 1),
        )
        .drop("_task", "_position")
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``after + 1``, sorted by ``order_by``.

    Only one row count per shuffle partition is collected to the driver.
    """
    position_columns = {"_range": F.spark_partition_id(), "_position": _position()}
    partitioned_df = materialize(df.orderBy(*order_by).withColumns(position_columns))
    partition_sizes = dict(partitioned_df.groupBy("_range").count().collect())
    ordered_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets = F.expr(
        f"array({', '.join(map(str, accumulate(ordered_sizes, initial=after + 1)))})"
    )
    row_number = offsets[F.col("_range")] + F.col("_position")
    return partitioned_df.withColumn(output_column, row_number).drop(
        "_range", "_position"
    )


def with_cumulative_counts(
    histogram: DataFrame, group_columns: Sequence[str], value_column: str
) -> DataFrame:
    """Add cumulative counts per group, used to compute exact ranks and quantiles.

    ``histogram`` must have one row per group and value, with no nulls and the value's frequency in
    ``tied``. The added ``below`` and ``above`` columns count the group's smaller and larger values.
    """
    partitioned_df = materialize(
        histogram.repartitionByRange(*group_columns, value_column).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = [*group_columns, "_range"]
    group_window = Window.partitionBy(*group_columns)
    offsets = (
        partitioned_df.groupBy(*range_keys)
        .agg(F.sum("tied").alias("_size"))
        .select(
            *range_keys,
            (
                F.sum("_size").over(group_window.orderBy("_range")) - F.col("_size")
            ).alias("_offset"),
            F.sum("_size").over(group_window).alias("_total"),
        )
    )
    running_total = F.col("_offset") + F.sum("tied").over(
        Window.partitionBy(*range_keys).orderBy(value_column)
    )
    return (
        partitioned_df.join(offsets, range_keys)
        .withColumns(
            {
                "below": running_total - F.col("tied"),
                "above": F.col("_total") - running_total,
            }
        )
        .select(*histogram.columns, "below", "above")
    )
