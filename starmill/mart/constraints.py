"""Validate unique, not-null and foreign key constraints before a draft is published."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.mart.model import DIM_DATE, FACTS, STAR_TABLES, Table
from starmill.mart.store import Draft, Release
from starmill.operators.keys import KeyColumn, profile_keys, count_key_violations


class ConstraintViolation(RuntimeError):
    """Raised when a draft violates a mart constraint and cannot be published."""


def _get_key_columns(
    release: Release, scope: dict[Table, list[str]]
) -> list[KeyColumn]:
    """Return the key columns to validate for each table in ``scope``, limited to its listed folders.

    Dimension rows from other folders are included only if their key matches a row in scope.
    """

    @cache
    def scan(table: Table, *folders: str) -> DataFrame:
        return release.scan(table, folders)

    def scan_for_keys(table: Table, column: str, keys_df: DataFrame) -> DataFrame:
        in_scope = scope.get(table, [])
        out_of_scope = sorted(set(release.folders(table)) - set(in_scope))
        if table in FACTS or not out_of_scope:
            return scan(table, *in_scope)
        if table is DIM_DATE:
            # The date dimension doesn't grow with sales, so a full scan is cheaper than a semi join.
            return scan(table, *release.folders(table))
        matched_df = scan(table, *out_of_scope).join(
            keys_df.select(column), column, "left_semi"
        )
        return scan(table, *in_scope).unionByName(matched_df)

    key_columns = []
    for table, folders in scope.items():
        df, rules = scan(table, *folders), []
        if table.surrogate:
            rules.append(
                (
                    "unique",
                    scan_for_keys(table, table.surrogate, df),
                    table.surrogate,
                    None,
                )
            )
        if table.key:
            dim_df = scan_for_keys(table, table.key, df)
            dim_df = dim_df.filter("is_current") if table.keeps_history else dim_df
            rules.append(("unique", dim_df, table.key, None))
        for column in table.required:
            null_check_df = df.select(F.when(F.isnotnull(column), 0).alias(column))
            rules.append(("not_null", null_check_df, column, None))
        for parent in table.parents:
            dim_df = scan_for_keys(
                parent, parent.member_key, df.select(parent.member_key).distinct()
            )
            rules.append(("foreign_key", df, parent.member_key, dim_df))
        for rule, checked_df, column, dim_df in rules:
            labels = {"table_name": table.name, "key_column": column, "rule": rule}
            key_columns.append(KeyColumn(labels, checked_df, column, dim_df, column))
    return key_columns


def _violation_count(orphans: str) -> Column:
    rule = F.col("rule")
    null_count = F.col("null_rows")
    return (
        F.when(rule == "foreign_key", F.col(orphans))
        .when(rule == "unique", null_count + F.col("surplus_rows"))
        .otherwise(null_count)
    )


def build_constraint_report(
    release: Release, tables: Iterable[Table] = STAR_TABLES
) -> DataFrame:
    """Return the checked and violating row counts for each table, column and rule.

    ``unique`` requires distinct, non-null values (among current rows for an SCD Type 2 natural
    key). ``not_null`` requires a value. ``foreign_key`` requires null or an existing dimension key.
    """
    key_columns = _get_key_columns(
        release, {table: release.folders(table) for table in tables}
    )
    exempt_rows = F.when(F.col("rule") == "foreign_key", F.col("null_rows")).otherwise(
        0
    )
    violations = _violation_count(orphans="orphan_rows")
    return profile_keys(key_columns).select(
        "table_name",
        "key_column",
        "rule",
        (F.col("row_count") - exempt_rows).alias("checked_rows"),
        violations.alias("violations"),
        (violations == 0).alias("passed"),
    )


def enforce(draft: Draft, members_kept: bool = False) -> None:
    """Raise :class:`ConstraintViolation` if the draft violates any constraint.

    Set ``members_kept`` if no dimension members were deleted and no fact rows were copied.
    Published facts then remain valid, so validation is incremental: only newly written rows
    and the dimension members they reference are checked.
    """
    scope = {
        table: draft.folders(table) for table in STAR_TABLES if draft.folders(table)
    }
    if members_kept:
        scope = {table: draft.written(table) for table in scope if draft.written(table)}
    if not scope:
        return
    counts = count_key_violations(_get_key_columns(draft, scope))
    failed = counts.withColumn(
        "faults", _violation_count(orphans="orphan_keys")
    ).filter("faults > 0")
    if violations := failed.collect():
        raise ConstraintViolation(
            "; ".join(
                f"{row.table_name}.{row.key_column}: {row.faults} values break {row.rule}"
                for row in sorted(violations)
            )
        )


def validate_and_publish(draft: Draft, members_kept: bool = False) -> Release:
    """Publish the draft if it passes :func:`enforce`."""
    enforce(draft, members_kept)
    return draft.publish()
