"""Reconcile order headers with their lines, and the source with the mart."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.datatypes import MONEY_TOTAL
from starmill.functions.dates import month_of_key, month_start
from starmill.functions.money import sum_count, sum_money
from starmill.jobs.timeline import FINAL_RUN
from starmill.mart.model import CHANNELS, INTERNET, RESELLER
from starmill.mart.store import Mart, Release
from starmill.operators.merge import diff_by_key
from starmill.plans import extracts
from starmill.plans.facts import union_facts, explode_channels
from starmill.plans.load import FACTS_ONLY, load_mart
from starmill.reports.basis import aggregate_line_totals
from starmill.sources.landed import get_latest_headers
from starmill.sources.schemas import HEADERS_SCHEMA
from starmill.sources.tables import HISTORY_START, ParquetSource, Source

ONE_CENT = Decimal("0.01")


def reconcile_order_amounts(
    spark: SparkSession, data_dir: str, tolerance: Decimal = ONE_CENT
) -> DataFrame:
    """List the orders whose amounts are inconsistent with their lines or with each other.

    ``problem`` is the first failed check out of ``no_lines``, ``null_amount``, ``subtotal`` (not
    the sum of the lines) and ``total`` (not subtotal plus tax plus freight).
    """
    source = ParquetSource(spark, data_dir)
    line_sum = F.coalesce("line_sum", F.lit(0))
    expected_total = F.col("subtotal") + F.col("taxamt") + F.col("freight")
    subtotal_gap = F.col("subtotal") - line_sum
    total_gap = F.col("totaldue") - expected_total
    problem = (
        F.when(F.isnull("line_count"), "no_lines")
        .when(total_gap.isNull(), "null_amount")
        .when(F.abs(subtotal_gap) > tolerance, "subtotal")
        .when(F.abs(total_gap) > tolerance, "total")
    )
    return (
        extracts.extract_orders(source)
        .join(aggregate_line_totals(source), "order_id", "left")
        .select(
            F.col("order_id").alias("sales_order_id"),
            problem.alias("problem"),
            F.coalesce("line_count", F.lit(0)).alias("line_count"),
            line_sum.cast(MONEY_TOTAL).alias("line_sum"),
            subtotal_gap.cast(MONEY_TOTAL).alias("subtotal_gap"),
            total_gap.cast(MONEY_TOTAL).alias("total_gap"),
        )
        .filter(F.isnotnull("problem"))
    )


def reconcile_landed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders that a rebuild from landed extracts would load differently from the source.

    ``status`` is ``unlisted`` if an order's latest landed header is missing from the source, or
    ``differs`` if the values in ``differing_columns`` don't match.
    """
    source = ParquetSource(spark, data_dir)
    key, *value_columns = HEADERS_SCHEMA.names
    landed_headers = get_latest_headers(source.table("landed_headers"))
    exists_in_source = F.isnotnull("old")
    differing_columns = (
        F.when(
            exists_in_source & ~F.col("old")[name].eqNullSafe(F.col("new")[name]), name
        )
        for name in value_columns
    )
    return (
        diff_by_key(extracts.order_headers(source), landed_headers, key, value_columns)
        .filter(F.col("change").isin("inserted", "updated"))
        .select(
            key,
            F.when(exists_in_source, "differs").otherwise("unlisted").alias("status"),
            F.concat_ws(",", *differing_columns).alias("differing_columns"),
        )
    )


def reconcile_monthly_counts(source: Source, release: Release) -> DataFrame:
    """Compare monthly source line counts with the row counts of each fact table.

    If the mart is complete, ``source_lines`` equals the rows of both facts, minus the lines that
    belong to both channels, plus those that belong to neither.
    """
    is_internet, is_reseller = (
        F.expr(channel.condition).eqNullSafe(True) for channel in (INTERNET, RESELLER)
    )
    in_both = is_internet & is_reseller
    in_neither = ~is_internet & ~is_reseller
    line_count = F.col("line_count")
    revenue = F.col("revenue")
    source_totals = (
        extracts.order_headers(source)
        .join(aggregate_line_totals(source), "order_id")
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            sum_count(line_count).alias("source_lines"),
            sum_count(F.when(in_both, line_count)).alias("both_lines"),
            sum_count(F.when(in_neither, line_count)).alias("neither_lines"),
            sum_money(F.when(in_both, revenue)).alias("doubled_amount"),
            sum_money(F.when(in_neither, revenue)).alias("lost_amount"),
        )
    )
    channel_filters = {
        f"{channel.name}_rows": F.col("channel") == channel.name for channel in CHANNELS
    }
    fact_counts = (
        union_facts(release)
        .groupBy(month_of_key(F.col("date_key")).alias("month"))
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in channel_filters.items()
            )
        )
    )
    return (
        source_totals.join(fact_counts, "month", "left")
        .fillna(0, list(channel_filters))
        .select("month", "source_lines", *channel_filters, *source_totals.columns[2:])
    )


def reconcile_source_to_mart(
    spark: SparkSession, data_dir: str, cutoff: datetime = HISTORY_START
) -> DataFrame:
    """Load the fact tables, then reconcile their monthly row counts with the source lines."""
    source = ParquetSource(spark, data_dir)
    release = load_mart(
        source, Mart.temporary(spark), FINAL_RUN, cutoff, FACTS_ONLY
    ).release
    return reconcile_monthly_counts(source.dated(cutoff), release)


def fact_orphan_lookup(
    spark: SparkSession, data_dir: str, cutoff: datetime = HISTORY_START
) -> DataFrame:
    """List product and customer ids that would fail a dimension lookup, with the affected sales."""
    source = ParquetSource(spark, data_dir).dated(cutoff)

    def find_orphans(
        df: DataFrame, key: str, parent_table: str, dimension: str
    ) -> DataFrame:
        orphans = df.filter(F.isnotnull(key)).join(
            source.table(parent_table), key, "left_anti"
        )
        return orphans.withColumns(
            {"dimension": F.lit(dimension), "natural_key": F.col(key)}
        )

    product_orphans = (
        find_orphans(extracts.source_lines(source), "product_id", "products", "product")
        .groupBy("order_id", "dimension", "natural_key")
        .agg(F.count("*").alias("line_count"))
        .join(explode_channels(extracts.order_headers(source)), "order_id")
    )
    internet_orders = extracts.extract_orders(source).filter(INTERNET.condition)
    customer_orphans = (
        find_orphans(internet_orders, "customer_id", "customer_accounts", "customer")
        .join(aggregate_line_totals(source), "order_id")
        .withColumn("channel", F.lit(INTERNET.name))
    )
    return (
        product_orphans.unionByName(customer_orphans, allowMissingColumns=True)
        .groupBy("channel", "dimension", "natural_key")
        .agg(
            F.sum("line_count").alias("fact_rows"),
            F.count("*").alias("orders"),
            F.to_date(F.min("order_date")).alias("first_day"),
            F.to_date(F.max("order_date")).alias("last_day"),
        )
    )
