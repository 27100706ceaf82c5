"""Summary tables that are updated incrementally with each batch instead of being recomputed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.datatypes import BIGINT, DATE, MONEY_TOTAL, schema_of
from starmill.functions.dates import month_start
from starmill.functions.money import line_amount, sum_count, sum_money
from starmill.mart.model import Table
from starmill.mart.store import Draft, Mart, Release
from starmill.plans import extracts
from starmill.scratch import materialize
from starmill.sources.tables import Source

MONTHLY_PRODUCT_SALES = Table(
    "monthly_product_sales",
    schema_of(
        month=DATE,
        product_id=BIGINT,
        line_count=BIGINT,
        orders=BIGINT,
        quantity=BIGINT,
        revenue=MONEY_TOTAL,
        last_batch=BIGINT,
    ),
    cluster="month",
    bookkeeping=("last_batch",),
)


def add_to_summary(
    draft: Draft,
    summary: Table,
    keys: Sequence[str],
    batch_totals: DataFrame,
    batch_number: int,
) -> None:
    """Add ``batch_totals`` to the stored totals. Every column other than ``keys`` is summed.

    The first key is the period, and only files containing one of the batch's periods are
    rewritten. ``last_batch`` records which batch last updated a row.
    """
    sum_exprs = [
        F.sum(name).alias(name) for name in batch_totals.columns if name not in keys
    ]
    batch_totals = batch_totals.withColumn("last_batch", F.lit(batch_number))
    if not draft.folders(summary):
        draft.append(summary, batch_totals)
        return
    batch_totals = materialize(batch_totals)

    def merge_totals(stored_totals: DataFrame) -> DataFrame:
        groups = stored_totals.unionByName(batch_totals).groupBy(*keys)
        return groups.agg(*sum_exprs, F.max("last_batch").alias("last_batch"))

    draft.revise(summary, batch_totals.select(keys[0]).distinct(), merge_totals)


def aggregate_monthly_product_sales(source: Source) -> DataFrame:
    """Aggregate line count, order count, quantity and revenue by month and product."""
    lines = extracts.source_lines(source).filter(F.isnotnull("product_id"))
    return (
        extracts.order_items(lines, extracts.extract_orders(source))
        .groupBy(month_start("order_date").alias("month"), "product_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("order_id").alias("orders"),
            sum_count("order_qty").alias("quantity"),
            sum_money(line_amount()).alias("revenue"),
        )
    )


def refresh_product_summary(
    new_orders: Source, mart: Mart, batch_number: int
) -> Release:
    """Add a batch to the monthly product summary exactly once, even if it is redelivered.

    Batch numbers must increase, and no order may appear in more than one batch. Late-arriving
    orders count towards the month of their order date.
    """

    def apply_batch(draft: Draft) -> None:
        batch_totals = aggregate_monthly_product_sales(new_orders)
        add_to_summary(
            draft,
            MONTHLY_PRODUCT_SALES,
            ["month", "product_id"],
            batch_totals,
            batch_number,
        )

    return mart.apply_once(MONTHLY_PRODUCT_SALES.name, batch_number, apply_batch)
