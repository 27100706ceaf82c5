"""Reseller and salesperson performance reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.functions.dates import month_number
from starmill.functions.money import ratio, sum_money
from starmill.operators.combine import join_summary
from starmill.operators.ordering import with_cumulative_counts
from starmill.plans import extracts
from starmill.plans.dimensions import to_salesperson_members
from starmill.reports.basis import aggregate_line_totals, coalesce_unknown
from starmill.scratch import materialize
from starmill.sources.tables import HISTORY_START, ParquetSource


def reseller_ranking(
    spark: SparkSession, data_dir: str, since: datetime = HISTORY_START
) -> DataFrame:
    """Compute each store's revenue, rank and share by year and territory; ties share a rank."""
    source = ParquetSource(spark, data_dir).dated(since)
    group_keys = ["year", "territory"]
    revenues = materialize(
        extracts.with_territory(source, extracts.extract_orders(source), "store_id")
        .filter(F.isnotnull("store_id"))
        .join(aggregate_line_totals(source), "order_id")
        .withColumns(
            {"year": F.year("order_date"), "territory": coalesce_unknown("territory")}
        )
        .groupBy(*group_keys, "store_id")
        .agg(sum_money("revenue").alias("revenue"))
    )
    histogram = revenues.groupBy(*group_keys, "revenue").agg(F.count("*").alias("tied"))
    ranked = revenues.join(
        with_cumulative_counts(histogram, group_keys, "revenue"),
        [*group_keys, "revenue"],
    )
    totals = revenues.groupBy(*group_keys).agg(F.sum("revenue").alias("market_revenue"))
    return (
        join_summary(ranked, totals, group_keys)
        .join(source.table("stores"), "store_id", "left")
        .select(
            *group_keys,
            "store_id",
            "store_name",
            "revenue",
            (F.col("above") + 1).alias("revenue_rank"),
            ratio(F.col("revenue"), F.col("market_revenue")).alias("share"),
        )
    )


def salesperson_performance(
    spark: SparkSession, data_dir: str, since: datetime = HISTORY_START
) -> DataFrame:
    """Compute quarterly orders, customers and sales per salesperson, with prior-quarter sales."""
    source = ParquetSource(spark, data_dir).dated(since)
    quarterly = (
        extracts.extract_orders(source)
        .groupBy(
            F.col("sales_person_id").alias("salesperson_pk"),
            F.trunc("order_date", "quarter").alias("quarter"),
        )
        .agg(
            F.count("*").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            sum_money("subtotal").alias("sales"),
        )
    )
    quarter_window = Window.partitionBy("salesperson_pk").orderBy(
        month_number("quarter")
    )
    salespersons = to_salesperson_members(extracts.sales_staff(source))
    return quarterly.join(salespersons, "salesperson_pk").select(
        "salesperson_pk",
        "quarter",
        "salesperson_name",
        "orders",
        "customers",
        "sales",
        F.max("sales")
        .over(quarter_window.rangeBetween(-3, -3))
        .alias("previous_sales"),
    )
