"""Product sales and pricing reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.functions.dates import month_number
from starmill.functions.money import line_amount, ratio, sum_money
from starmill.operators.ordering import with_cumulative_counts
from starmill.plans import extracts
from starmill.plans.summaries import aggregate_monthly_product_sales
from starmill.reports.basis import get_channel_lines, coalesce_unknown
from starmill.sources.tables import HISTORY_START, ParquetSource


def top_products(
    spark: SparkSession, data_dir: str, since: datetime = HISTORY_START, count: int = 10
) -> DataFrame:
    """Return the top products by revenue per channel, year and category; lower ids win ties."""
    source = ParquetSource(spark, data_dir).dated(since)
    group_keys = ("channel", "year", "category")
    # Spark applies the per-group limit within each task before the shuffle.
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("revenue"), "product_id"
    )
    return (
        get_channel_lines(source)
        .groupBy("channel", F.year("order_date").alias("year"), "product_id")
        .agg(sum_money(line_amount()).alias("revenue"))
        .join(extracts.build_product_catalog(source), "product_id")
        .withColumn("category", coalesce_unknown("category"))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= count)
        .select(*group_keys, "position", "product_id", "product_name", "revenue")
    )


def product_monthly_growth(
    spark: SparkSession, data_dir: str, since: datetime = HISTORY_START
) -> DataFrame:
    """Compute monthly revenue per product, with year-to-date totals and year-over-year growth."""
    monthly = aggregate_monthly_product_sales(
        ParquetSource(spark, data_dir).dated(since)
    )
    revenue = F.col("revenue")
    prior_revenue = F.col("prior_year")
    month_window = Window.partitionBy("product_id").orderBy(month_number("month"))
    ytd_window = Window.partitionBy("product_id", F.year("month")).orderBy("month")
    return (
        monthly.withColumn(
            "prior_year", F.max(revenue).over(month_window.rangeBetween(-12, -12))
        )
        .withColumn("year_to_date", F.sum(revenue).over(ytd_window))
        .withColumn("growth", ratio(revenue - prior_revenue, prior_revenue))
        .select(
            "product_id", "month", "revenue", "year_to_date", "prior_year", "growth"
        )
    )


def price_realization(
    spark: SparkSession, data_dir: str, since: datetime = HISTORY_START
) -> DataFrame:
    """Compare each product's realized price per channel with its list price.

    ``mean_price`` is weighted by quantity. ``median_price`` is the exact median over order lines
    (the lower median for an even count). Returns and lines with a null price are excluded.
    """
    source = ParquetSource(spark, data_dir).dated(since)
    group_keys = ["channel", "product_id"]
    price = F.col("unit_price")
    histogram = (
        get_channel_lines(source)
        .filter((F.col("order_qty") > 0) & price.isNotNull())
        .groupBy(*group_keys, price)
        .agg(F.count("*").alias("tied"), F.sum("order_qty").alias("sold"))
    )
    is_at_or_above_median = F.col("below") + F.col("tied") >= F.col("above")
    return (
        with_cumulative_counts(histogram, group_keys, "unit_price")
        .groupBy(*group_keys)
        .agg(
            F.sum("sold").alias("quantity"),
            ratio(F.sum(F.col("sold") * price), F.sum("sold")).alias("mean_price"),
            F.min(F.when(is_at_or_above_median, price)).alias("median_price"),
        )
        .join(source.table("products"), "product_id")
        .withColumn("list_ratio", ratio(F.col("mean_price"), F.col("list_price")))
        .select(*group_keys, "quantity", "mean_price", "median_price", "list_ratio")
    )
