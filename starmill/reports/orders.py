"""Order and line reports with additive measures or point-in-time attributes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.mart.model import DIM_CUSTOMER, INTERNET
from starmill.operators.allocation import allocate
from starmill.operators.history import build_history, join_as_of
from starmill.plans import extracts
from starmill.plans.dimensions import CUSTOMER_ATTRIBUTES, landed_sightings
from starmill.plans.facts import ORDER_AMOUNTS, explode_channels, to_fact_columns
from starmill.reports.basis import aggregate_line_totals
from starmill.sources.tables import HISTORY_START, ParquetSource


def fact_order_grain(
    spark: SparkSession, data_dir: str, since: datetime = HISTORY_START
) -> DataFrame:
    """Return one fact row per channel and order, so order amounts are not double-counted."""
    source = ParquetSource(spark, data_dir).dated(since)
    orders = explode_channels(
        extracts.order_headers(source).join(aggregate_line_totals(source), "order_id")
    )
    totals = ("line_count", "quantity", F.col("revenue").alias("line_amount"))
    return to_fact_columns(orders).select(
        "channel", "sale_pk", "date_key", *totals, *ORDER_AMOUNTS
    )


def fact_amount_allocation(
    spark: SparkSession, data_dir: str, since: datetime = HISTORY_START
) -> DataFrame:
    """Allocate tax and freight to lines by line total; shares sum exactly to the order amounts."""
    source = ParquetSource(spark, data_dir).dated(since)
    share_columns = {"tax_amt": "tax_share", "freight": "freight_share"}
    return allocate(
        source.table("order_details"),
        source.table("order_headers"),
        group_key="sales_order_id",
        member_key="sales_order_detail_id",
        weight="line_total",
        amounts=list(share_columns),
    ).withColumnsRenamed(share_columns)


def fact_customer_as_of(
    spark: SparkSession, data_dir: str, since: datetime = HISTORY_START
) -> DataFrame:
    """Join each online order to the customer version valid as of its order date, if any."""
    source = ParquetSource(spark, data_dir).dated(since)
    snapshots = landed_sightings(source.table("landed_customers"))
    history = build_history(snapshots, DIM_CUSTOMER.key, CUSTOMER_ATTRIBUTES)
    orders = (
        extracts.extract_orders(source)
        .filter(INTERNET.condition)
        .selectExpr("order_id AS sale_pk", "customer_id AS customer_pk", "order_date")
    )
    return join_as_of(orders, history, DIM_CUSTOMER.key, "order_date").select(
        "sale_pk", "start_date", "city", "country", "is_current"
    )
