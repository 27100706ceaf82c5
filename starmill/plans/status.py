"""Inspect the tables in a release."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.mart.model import MART_TABLES, Table
from starmill.mart.store import Release
from starmill.operators.combine import union_all
from starmill.plans.facts import sales_lines, sales_orders


def row_count(release: Release, table: Table) -> Column:
    """Return the row count of ``table`` as a scalar subquery."""
    return release.read(table).agg(F.count("*")).scalar()


def create_views(release: Release) -> None:
    """Register the release's tables, ``sales_lines`` and ``sales_orders`` as temporary views."""
    for table in MART_TABLES:
        release.read(table).drop(*table.bookkeeping).createOrReplaceTempView(table.name)
    sales_lines(release).createOrReplaceTempView("sales_lines")
    sales_orders(release).createOrReplaceTempView("sales_orders")


def build_table_inventory(release: Release) -> DataFrame:
    """Return the business column count and row count of each existing mart table."""

    def describe_table(table: Table) -> DataFrame:
        df = release.read(table).drop(*table.bookkeeping)
        return df.agg(
            F.lit(table.name).alias("table_name"),
            F.lit(len(df.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
        )

    table_exists = F.col("table_name").isin(list(release.tables))
    return union_all(map(describe_table, MART_TABLES)).filter(table_exists)
