"""DataFrames and column expressions shared by several reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.money import line_amount, sum_count, sum_money
from starmill.mart.model import INTERNET
from starmill.plans import extracts
from starmill.plans.facts import explode_channels
from starmill.scratch import materialize_measured
from starmill.sources.tables import Source

UNKNOWN = "(none)"

# The date format pattern for each period grain.
PERIOD_FORMATS = {"year": "yyyy", "quarter": "yyyy-'Q'Q", "month": "yyyy-MM"}


def coalesce_unknown(column: Column | str) -> Column:
    """Replace nulls in ``column`` with the ``UNKNOWN`` placeholder."""
    return F.coalesce(column, F.lit(UNKNOWN))


def explode_periods(date_column: str, *grains: str) -> Column:
    """Explode ``date_column`` into an ``all`` row plus one period label row per grain."""
    labels = (F.date_format(date_column, PERIOD_FORMATS[grain]) for grain in grains)
    return F.explode(F.array(F.lit("all"), *labels))


def aggregate_line_totals(source: Source) -> DataFrame:
    """Aggregate ``line_count``, ``quantity``, ``revenue`` and ``line_sum`` per order.

    ``revenue`` is before discount and ``line_sum`` is after discount. Joining these totals instead
    of the lines shuffles one row per order, regardless of order size.
    """
    return (
        extracts.source_lines(source)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            sum_count("order_qty").alias("quantity"),
            sum_money(line_amount()).alias("revenue"),
            sum_money("line_total").alias("line_sum"),
        )
    )


def get_channel_lines(source: Source) -> DataFrame:
    """Return order lines joined to their headers, with one row per line and channel."""
    orders = explode_channels(extracts.order_headers(source))
    return extracts.source_lines(source).join(orders, "order_id")


def get_internet_orders(source: Source) -> DataFrame:
    """Return the online orders with a non-null ``customer_id``."""
    orders = extracts.extract_orders(source)
    return orders.filter(INTERNET.condition).filter(F.isnotnull("customer_id"))


def compute_customer_rfm(source: Source) -> DataFrame:
    """Compute recency, order count and total spend (RFM) for each internet customer.

    Recency is the number of days from a customer's last order to the latest order by any of them.
    """
    customer_totals = (
        get_internet_orders(source)
        .groupBy("customer_id")
        .agg(
            F.unix_date(F.to_date(F.max("order_date"))).alias("last_day"),
            F.count("*").alias("orders"),
            sum_money("totaldue").alias("spent"),
        )
    )
    customers, metrics = materialize_measured(
        customer_totals, last_day=F.max("last_day")
    )
    recency = F.lit(metrics["last_day"]) - F.col("last_day")
    return customers.select(
        "customer_id", recency.alias("recency_days"), "orders", "spent"
    )
