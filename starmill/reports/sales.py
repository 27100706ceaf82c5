"""Sales reports by period and geography."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.functions.dates import month_start
from starmill.functions.money import line_amount, sum_count, sum_money
from starmill.functions.text import empty_as_null
from starmill.mart.model import INTERNET
from starmill.operators.combine import union_all
from starmill.plans import extracts
from starmill.plans.facts import explode_channels
from starmill.reports.basis import (
    explode_periods,
    aggregate_line_totals,
    coalesce_unknown,
)
from starmill.scratch import materialize_measured
from starmill.sources.landed import get_latest_records
from starmill.sources.tables import HISTORY_START, ParquetSource


def sales_rollup(
    spark: SparkSession, data_dir: str, since: datetime = HISTORY_START
) -> DataFrame:
    """Build the dashboard cube of lines, orders and revenue by channel, period and category.

    Periods are months, quarters, years and ``all``. Rows where ``by_category`` is false are
    totals across all product categories.
    """
    source = ParquetSource(spark, data_dir).dated(since)
    categories = extracts.build_product_catalog(source).select("product_id", "category")
    # Each window partition has one row per category. Flag one so totals count the order once.
    is_first = (
        F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    )
    monthly = (
        extracts.source_lines(source)
        .join(categories, "product_id", "left")
        .groupBy("order_id", coalesce_unknown("category").alias("category"))
        .agg(
            F.count("*").alias("line_count"), sum_money(line_amount()).alias("revenue")
        )
        .withColumn("is_first", is_first)
        .join(explode_channels(extracts.order_headers(source)), "order_id")
        .groupBy("channel", month_start("order_date").alias("month"), "category")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count("*").alias("orders"),
            F.count_if("is_first").alias("whole_orders"),
            F.sum("revenue").alias("revenue"),
        )
    )
    # Each order belongs to one month, so distinct order counts are also additive across months.
    by_category = F.col("by_category")
    return (
        monthly.withColumn(
            "period", explode_periods("month", "year", "quarter", "month")
        )
        .withColumn("by_category", F.explode(F.lit([True, False])))
        .withColumn(
            "category", F.when(by_category, F.col("category")).otherwise("(all)")
        )
        .withColumn(
            "orders",
            F.when(by_category, F.col("orders")).otherwise(F.col("whole_orders")),
        )
        .groupBy("channel", "period", "by_category", "category")
        .agg(*(F.sum(name).alias(name) for name in ("line_count", "orders", "revenue")))
    )


def internet_sales_by_geography(
    spark: SparkSession, data_dir: str, since: datetime = HISTORY_START
) -> DataFrame:
    """Aggregate online orders that have lines by year and current customer location."""
    source = ParquetSource(spark, data_dir).dated(since)
    landed_df = source.table("landed_customers").drop(*extracts.NAME_COLUMNS, "email")
    customer_sales = (
        extracts.extract_orders(source)
        .filter(INTERNET.condition)
        .join(aggregate_line_totals(source), "order_id")
        .groupBy(F.year("order_date").alias("year"), "customer_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum("line_count").alias("line_count"),
            sum_money("totaldue").alias("total"),
        )
    )
    geo_columns = (
        coalesce_unknown(empty_as_null(name)).alias(name)
        for name in ("country", "state", "city")
    )
    return (
        customer_sales.join(
            get_latest_records(landed_df, "customer_id"), "customer_id", "left"
        )
        .groupBy("year", *geo_columns)
        .agg(
            F.sum("orders").alias("orders"),
            F.count("customer_id").alias("customers"),
            F.sum("line_count").alias("line_count"),
            F.sum("total").alias("total"),
        )
    )


def daily_sales_calendar(
    spark: SparkSession, data_dir: str, since: datetime = HISTORY_START
) -> DataFrame:
    """Compute daily sales per territory, with a rolling 28-day total.

    Every day from the first order to the last is included, even if it has no sales.
    """
    source = ParquetSource(spark, data_dir).dated(since)
    daily_sales, bounds = materialize_measured(
        extracts.with_territory(source, extracts.extract_orders(source))
        .groupBy(
            coalesce_unknown("territory").alias("territory"),
            F.to_date("order_date").alias("day"),
        )
        .agg(F.count("*").alias("orders"), sum_money("subtotal").alias("sales")),
        first=F.min("day").cast("string"),
        last=F.max("day").cast("string"),
    )
    calendar = F.sequence(
        F.lit(bounds["first"]).cast("date"), F.lit(bounds["last"]).cast("date")
    )
    date_spine = (
        daily_sales.select("territory")
        .distinct()
        .withColumn("day", F.explode(calendar))
    )
    rolling_window = Window.partitionBy("territory").orderBy("day").rowsBetween(-27, 0)
    return (
        union_all([daily_sales, date_spine])
        .groupBy("territory", "day")
        .agg(sum_count("orders").alias("orders"), sum_money("sales").alias("sales"))
        .withColumn("sales_28_days", F.sum("sales").over(rolling_window))
    )
