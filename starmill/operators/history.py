"""Operators for slowly changing dimensions (SCD Type 2).

A *snapshot* is the state of one key in one extract, with the extract timestamp as ``start_date``.
A *version* is valid from ``start_date`` (inclusive) to ``end_date`` (exclusive). Callers first
deduplicate their input to one snapshot per key and extract, so window partitions hold at most one
row per extract, however often a key is repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.datatypes import TEXT
from starmill.functions.text import null_as_empty
from starmill.operators.combine import join_summary, union_all

_OPEN_END = 2**63 - 1


def fingerprint(attributes: Sequence[str]) -> Column:
    """Build a struct of tracked attributes for change detection, with nulls as empty strings."""
    return F.struct(
        *(null_as_empty(F.col(name).cast(TEXT)).alias(name) for name in attributes)
    )


def mark_changes(
    snapshots: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Add ``status`` (``new``, ``changed`` or ``same``) relative to the key's previous snapshot."""
    values = fingerprint(attributes)
    previous = F.lag(values).over(Window.partitionBy(key).orderBy("start_date"))
    status = (
        F.when(previous.isNull(), "new")
        .when(previous != values, "changed")
        .otherwise("same")
    )
    return snapshots.withColumn("status", status)


def _set_end_dates(versions: DataFrame, key: str, *order_by: Column | str) -> DataFrame:
    next_start = F.lead("start_date").over(Window.partitionBy(key).orderBy(*order_by))
    return versions.withColumn("end_date", next_start).withColumn(
        "is_current", F.isnull("end_date")
    )


def build_history(
    snapshots: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Create a version for each key's first snapshot and for every subsequent change."""
    versions = mark_changes(snapshots, key, attributes).filter(
        F.col("status") != "same"
    )
    return _set_end_dates(versions.drop("status"), key, "start_date")


def extend_history(
    current: DataFrame,
    snapshots: DataFrame,
    key: str,
    attributes: Sequence[str],
    skipped: str | None = None,
) -> DataFrame:
    """Merge any number of extracts into the current versions with a single shuffle.

    Returns every row of ``current``, end-dated if superseded, plus the new versions. Columns found
    only in ``current``, such as a surrogate key, are null in new versions. Snapshots older than a
    key's current version are ignored, which makes the merge idempotent. If ``skipped`` is given,
    a column of that name holds the number of ignored snapshots on that version's row.
    """
    is_stored = F.col("_stored")
    timeline = union_all(
        [
            current.withColumn("_stored", F.lit(True)),
            snapshots.withColumn("_stored", F.lit(False)),
        ]
    )
    order_by = ("start_date", is_stored.desc())
    window = Window.partitionBy(key).orderBy(*order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    values = fingerprint(attributes)
    current_start = F.max(F.when(is_stored, F.col("start_date"))).over(unbounded_window)
    is_recent = F.coalesce(F.col("start_date") >= current_start, F.lit(True))
    has_changed = ~F.lag(values).over(window).eqNullSafe(values)
    if skipped:
        timeline = timeline.withColumn(
            skipped, F.when(is_stored, F.row_number().over(window) - 1)
        )
    versions = timeline.withColumn(
        "_opens", is_stored | (is_recent & has_changed)
    ).filter("_opens")
    return _set_end_dates(versions, key, *order_by).drop("_stored", "_opens")


def join_as_of(
    df: DataFrame, history: DataFrame, key: str, timestamp_col: str
) -> DataFrame:
    """Left join each row to the version of its key that was valid at ``timestamp_col``."""
    versions = history.withColumnRenamed(key, "_key")
    join_condition = (
        (F.col(key) == F.col("_key"))
        & (F.col("start_date") <= F.col(timestamp_col))
        & (F.isnull("end_date") | (F.col(timestamp_col) < F.col("end_date")))
    )
    return join_summary(df, versions, join_condition, "left").drop("_key")


def find_version_violations(
    history: DataFrame, key: str, surrogate_key: str
) -> DataFrame:
    """Return one row per version and violation: ``null_key``, ``several_current`` or ``overlap``.

    Versions with identical validity periods are grouped before comparison, and periods are
    compared in time order rather than pairwise, so keys with many versions stay cheap to check.
    Periods that only share a boundary don't overlap, and an empty period overlaps nothing.
    """
    start = F.col("_start")
    end = F.col("_end")
    version_count = F.col("count")
    period_cols = [key, "_start", "_end", "_current"]
    versions = history.select(
        surrogate_key,
        key,
        F.coalesce(F.unix_micros("start_date"), F.lit(-_OPEN_END)).alias("_start"),
        F.coalesce(F.unix_micros("end_date"), F.lit(_OPEN_END)).alias("_end"),
        F.col("is_current").eqNullSafe(True).alias("_current"),
    )
    keyed_rows = versions.filter(F.isnotnull(key))

    is_nonempty = start < end
    window = Window.partitionBy(key).orderBy(is_nonempty.desc(), start, end, "_current")
    max_prev_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    next_start = F.lead(F.when(is_nonempty, start)).over(window)
    current_count = F.sum(F.when(F.col("_current"), version_count)).over(
        Window.partitionBy(key)
    )
    violations = F.array(
        F.when(F.col("_current") & (current_count > 1), "several_current"),
        F.when(
            is_nonempty
            & ((version_count > 1) | (max_prev_end > start) | (next_start < end)),
            "overlap",
        ),
    )
    invalid_periods = (
        keyed_rows.groupBy(*period_cols)
        .count()
        .withColumn("_broken", violations)
        .select(*period_cols, F.explode("_broken").alias("violation"))
        .filter(F.isnotnull("violation"))
    )
    null_key_rows = versions.filter(F.isnull(key)).withColumn(
        "violation", F.lit("null_key")
    )
    return union_all(
        [join_summary(keyed_rows, invalid_periods, period_cols), null_key_rows]
    ).select(surrogate_key, "violation", key)
