"""Deduplicate DataFrames to one complete row per key.

These operators use aggregations rather than window functions. With map-side partial aggregation,
even a heavily skewed key shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nulls_last(*columns: str) -> Column:
    """Build an ascending, nulls-last sort key over ``columns`` for :func:`keep_first`."""
    return F.struct(
        *(expr for name in columns for expr in (F.isnull(name), F.col(name)))
    )


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: Column | str, **aggregates: Column
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` per key, never mixing values from different rows.

    ``aggregates`` are computed over all rows of each key and add or replace columns.
    """
    value_cols = [
        name for name in rows.columns if name not in keys and name not in aggregates
    ]
    return (
        rows.groupBy(*keys)
        .agg(
            F.min_by(F.struct(*value_cols), order_by).alias("_first"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .select(*keys, "_first.*", *aggregates)
    )


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate deterministically by ``key``, keeping the first row in non-key column order."""
    return keep_first(
        rows, [key], nulls_last(*(name for name in rows.columns if name != key))
    )
