"""Count null, duplicate and orphaned values in integer key columns.

Child and parent values are compared in one aggregation instead of a join per key. Any number of
keys takes one scan per DataFrame and two shuffles, and skewed values are aggregated map-side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.money import sum_count
from starmill.operators.combine import union_all


@dataclass(frozen=True)
class KeyColumn:
    """A key column to check and, for a foreign key, the parent DataFrame and column it references.

    ``labels`` become the first columns of the key's result row. All keys must use the same names.
    """

    labels: Mapping[str, str]
    rows: DataFrame
    column: str
    parent: DataFrame | None = None
    parent_column: str | None = None


def _stack_key_values(keys: Sequence[KeyColumn]) -> DataFrame:
    """Unpivot all child and parent key columns, tagging each value with the index of its key."""
    exprs_by_df: dict[DataFrame, list[str]] = {}
    for index, key in enumerate(keys):
        for df, column, is_child in (
            (key.rows, key.column, True),
            (key.parent, key.parent_column, False),
        ):
            if df is not None:
                exprs_by_df.setdefault(df, []).append(
                    f"{index}, bigint(`{column}`), {is_child}"
                )
    return union_all(
        df.selectExpr(
            f"stack({len(exprs)}, {', '.join(exprs)}) AS (index, value, is_child)"
        )
        for df, exprs in exprs_by_df.items()
    )


def _aggregate_per_key(
    keys: Sequence[KeyColumn], groups: DataFrame, **metrics: Column
) -> DataFrame:
    """Sum ``metrics`` over ``groups`` into one labelled row per key, even for keys with no data."""
    key_indexes = groups.sparkSession.range(0, len(keys), numPartitions=1).select(
        F.col("id").cast("int").alias("index")
    )
    labels = (
        F.lit([key.labels[name] for key in keys])[F.col("index")].alias(name)
        for name in keys[0].labels
    )
    return (
        union_all([groups, key_indexes])
        .groupBy("index")
        .agg(*(sum_count(expr).alias(name) for name, expr in metrics.items()))
        .select(*labels, *metrics)
    )


def profile_keys(keys: Sequence[KeyColumn]) -> DataFrame:
    """Return one row of data quality counts per key column.

    ``row_count`` counts all rows, ``null_rows`` rows with a null key, ``surplus_rows`` duplicates
    beyond the first row of each value, ``orphan_rows`` rows with no match in the parent, and
    ``orphan_keys`` the distinct orphaned values.
    """
    row_count = F.col("rows")
    is_not_null = F.isnotnull("value")
    is_orphan = is_not_null & ~F.col("listed")
    value_counts = (
        _stack_key_values(keys)
        .groupBy("index", "value")
        .agg(
            F.count_if("is_child").alias("rows"),
            F.bool_or(~F.col("is_child")).alias("listed"),
        )
    )
    return _aggregate_per_key(
        keys,
        value_counts,
        row_count=row_count,
        null_rows=F.when(~is_not_null, row_count),
        surplus_rows=F.when(is_not_null & (row_count > 1), row_count - 1),
        orphan_rows=F.when(is_orphan, row_count),
        orphan_keys=F.when(is_orphan, 1),
    )


def count_key_violations(keys: Sequence[KeyColumn]) -> DataFrame:
    """Compute exact ``null_rows``, ``surplus_rows`` and ``orphan_keys`` counts using bitmaps.

    Each bitmap covers 64 consecutive values. Generated keys form long contiguous ranges, so
    this aggregates and shuffles up to 64 times fewer groups than :func:`profile_keys`.
    """
    bit = F.expr("shiftleft(1L, int(value & 63))")
    row_count = F.col("rows")
    is_not_null = F.isnotnull("word")
    child_bitmap = F.col("own")
    bitmaps = (
        _stack_key_values(keys)
        .groupBy("index", F.shiftright("value", 6).alias("word"))
        .agg(
            F.count_if("is_child").alias("rows"),
            F.bit_or(F.when(F.col("is_child"), bit).otherwise(0)).alias("own"),
            F.bit_or(F.when(~F.col("is_child"), bit).otherwise(0)).alias("listed"),
        )
    )
    return _aggregate_per_key(
        keys,
        bitmaps,
        null_rows=F.when(~is_not_null, row_count),
        surplus_rows=F.when(is_not_null, row_count - F.bit_count(child_bitmap)),
        orphan_keys=F.bit_count(child_bitmap.bitwiseAND(F.bitwise_not("listed"))),
    )
