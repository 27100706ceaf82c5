"""Merge operators that keep no history, and diffs between two snapshots of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from starmill.functions.money import sum_count
from starmill.operators.combine import union_all
from starmill.scratch import materialize

# Small enough to broadcast the bucket IDs regardless of input size.
_BUCKETS = 1024


def diff_by_key(
    old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Compare two snapshots that each have one row per key.

    Returns the key, the structs ``old`` and ``new`` with each side's full row, and ``change``:
    ``inserted``, ``absent`` (from the new snapshot), ``updated`` if any of ``columns`` differs, or
    ``unchanged``. Values are compared with null-safe equality.
    """
    before, after = (
        F.struct(*(f"{side}.{name}" for name in columns)) for side in ("old", "new")
    )
    change_type = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "absent")
        .when(before.eqNullSafe(after), "unchanged")
        .otherwise("updated")
    )
    return (
        old.select(key, F.struct("*").alias("old"))
        .join(new.select(key, F.struct("*").alias("new")), key, "full")
        .withColumn("change", change_type)
    )


def upsert(
    target: DataFrame, source: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Insert new keys and overwrite ``columns`` for existing keys, even with nulls.

    ``source`` must have one row per key. Other columns keep their target values and are null for
    inserted rows. Keys missing from ``source`` are retained. See :func:`diff_by_key` for the
    ``change`` column.
    """
    in_source = F.isnotnull("new")
    merged_cols = {name: F.col(f"old.{name}") for name in target.columns if name != key}
    for name in columns:
        merged_cols[name] = F.when(in_source, F.col(f"new.{name}")).otherwise(
            merged_cols[name]
        )
    return diff_by_key(target, source, key, columns).select(
        key, *(expr.alias(name) for name, expr in merged_cols.items()), "change"
    )


def insert_missing(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Return the target rows unchanged, plus source rows with new keys, flagged by ``is_new``."""
    new_rows = source.join(target, key, "left_anti").withColumn("is_new", F.lit(True))
    return target.withColumn("is_new", F.lit(False)).unionByName(new_rows)


def _tagged_union(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union two DataFrames, adding a ``_first`` flag that identifies each row's source."""
    tagged = first.withColumn("_first", F.lit(True))
    return tagged.unionByName(second.withColumn("_first", F.lit(False)))


def _count_occurrences(combined: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each distinct value of ``columns`` on each side, as ``_before`` and ``_after``."""
    return combined.groupBy(*columns).agg(
        F.count_if("_first").alias("_before"),
        F.count_if(~F.col("_first")).alias("_after"),
    )


def _find_mismatched_groups(combined: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each ``_group`` whose two sides differ in row count or 96-bit checksum.

    Checksums are aggregated map-side, so only the partial sums are shuffled.
    """
    # Spark's hash functions skip nulls, so hash a null indicator for each column too.
    nested_cols = (
        name
        for name in columns
        if not isinstance(combined.schema[name].dataType, AtomicType)
    )
    hash_cols = [
        *columns,
        *map(F.isnull, columns),
        *(F.col(name).cast("string") for name in nested_cols),
    ]
    terms = [
        F.lit(1),
        *(F.shiftright(F.xxhash64(F.lit(seed), *hash_cols), 32) for seed in range(3)),
    ]
    sign = F.when(F.col("_first"), -1).otherwise(1)
    differs = F.greatest(*(F.sum(sign * term) != 0 for term in terms))
    return (
        combined.groupBy("_group")
        .agg(differs.alias("differs"))
        .filter("differs")
        .select("_group")
    )


def compute_net_changes(
    first: DataFrame, second: DataFrame, group: Column | None = None
) -> DataFrame:
    """Return distinct rows with a nonzero ``delta``: their count in ``second`` minus ``first``.

    If most rows are unchanged, set ``group`` to an integer expression shared by rows that change
    together. Only groups with mismatched checksums are then compared row by row.
    """
    combined = _tagged_union(first, second)
    columns = first.columns
    if group is not None:
        combined = combined.withColumn("_group", F.coalesce(group, F.lit(0)))
        combined = combined.join(
            materialize(_find_mismatched_groups(combined, columns)),
            "_group",
            "left_semi",
        )
    delta = (F.col("_after") - F.col("_before")).alias("delta")
    return (
        _count_occurrences(combined, columns)
        .select(*columns, delta)
        .filter("delta != 0")
    )


def count_differences(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compare two DataFrames as multisets of rows, without requiring a key.

    Returns one row: ``rows_first``, ``rows_second``, and ``changed_rows``, the number of unmatched
    rows on either side. Rows are hashed into buckets by value, and only rows in buckets with
    mismatched checksums are shuffled for row-level comparison.
    """
    columns = first.columns
    combined = _tagged_union(first, second).withColumn(
        "_group", F.pmod(F.hash(*columns), F.lit(_BUCKETS))
    )
    candidates = combined.join(
        F.broadcast(_find_mismatched_groups(combined, columns)), "_group", "left_semi"
    )
    unmatched_count = F.abs(F.col("_before") - F.col("_after")).alias("_unpaired")
    counts = [
        _count_occurrences(combined, []),
        _count_occurrences(candidates, columns).select(unmatched_count),
    ]
    return union_all(counts).agg(
        sum_count("_before").alias("rows_first"),
        sum_count("_after").alias("rows_second"),
        sum_count("_unpaired").alias("changed_rows"),
    )
