"""Build the sales fact tables from a staged batch and query them with their dimensions."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.dates import date_key, timestamp_literal
from starmill.functions.money import sum_count, sum_money
from starmill.mart.model import (
    CHANNELS,
    DIM_DATE,
    DIM_PRODUCT,
    INTERNET,
    RESELLER,
    Channel,
    Table,
)
from starmill.mart.store import Draft, Release
from starmill.operators.combine import union_all
from starmill.operators.merge import compute_net_changes
from starmill.plans.staging import Batch

log = logging.getLogger(__name__)

# Order-level amounts, which the fact tables repeat on every order line.
ORDER_AMOUNTS = ("subtotal", "tax", "freight", "total")

_BUYER_NAME_COLUMNS = {INTERNET: "customer_name", RESELLER: "reseller_name"}


def explode_channels(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``channel`` that its order belongs to."""
    channel_names = F.array(
        *(F.when(F.expr(channel.condition), channel.name) for channel in CHANNELS)
    )
    return df.withColumn("channel", F.explode(channel_names)).filter(
        F.isnotnull("channel")
    )


def with_surrogate_key(
    release: Release, df: DataFrame, join_key: str, dimension: Table
) -> DataFrame:
    """Add the current dimension row's surrogate key by ``join_key``, or null if unmatched."""
    dimension_df = release.current_members(dimension)
    key_lookup = dimension_df.select(
        F.col(dimension.key).alias(join_key), dimension.surrogate
    )
    return df.join(key_lookup, join_key, "left")


def with_dimension_attributes(
    release: Release, facts: DataFrame, dimension: Table, *columns: str
) -> DataFrame:
    """Add ``columns`` from the dimension row that each fact row references."""
    dimension_df = release.read(dimension).select(dimension.member_key, *columns)
    return facts.join(dimension_df, dimension.member_key, "left")


def to_fact_columns(df: DataFrame) -> DataFrame:
    """Rename header and line columns to match the fact schema, and add ``date_key``."""
    renames = {
        "order_id": "sale_pk",
        "order_qty": "quantity",
        "taxamt": "tax",
        "totaldue": "total",
    }
    return df.withColumnsRenamed(renames).withColumn("date_key", date_key("order_date"))


def fact_rows(
    release: Release, channel: Channel, batch: Batch, run_ts: datetime
) -> DataFrame:
    """Build the channel's fact rows for a batch, without assigning ``sale_sk``.

    Buyer keys are looked up once per order, before the join to order lines fans out the rows.
    """
    orders = batch.orders.rows.filter(channel.condition)
    orders = with_surrogate_key(release, orders, channel.buyer_id, channel.buyers)
    lines = batch.items.filter(channel.condition).select(
        "order_id", "product_id", "order_qty", "unit_price"
    )
    lines = with_surrogate_key(release, lines, "product_id", DIM_PRODUCT)
    facts = to_fact_columns(lines.join(orders, "order_id")).withColumn(
        "load_ts", timestamp_literal(run_ts)
    )
    return facts.select(
        *(name for name in channel.fact.schema.names if name != "sale_sk")
    )


def load_fact(draft: Draft, channel: Channel, batch: Batch, run_ts: datetime) -> int:
    """Replace the batch's orders in the channel's fact table and return the inserted row count.

    Fact rows have no line-level key, so each order is replaced in full. This also handles orders
    whose date changed, whose lines were deleted or that no longer belong to the channel.
    """
    order_keys = batch.orders.rows.select(F.col("order_id").alias("sale_pk"))
    facts = fact_rows(draft, channel, batch, run_ts)
    write_metrics = draft.replace(channel.fact, facts, order_keys, batch.orders.ids)
    log.info("%s: inserted %d rows", channel.fact.name, write_metrics["new_keys"])
    return write_metrics["new_keys"]


def union_facts(release: Release, channels: Iterable[Channel] = CHANNELS) -> DataFrame:
    """Union the channels' fact tables, adding a ``channel`` column to identify each."""
    return union_all(
        release.read(channel.fact).withColumn("channel", F.lit(channel.name))
        for channel in channels
    )


def sales_lines(release: Release, *extra_columns: str) -> DataFrame:
    """Join both fact tables to their dimensions to build a denormalized reporting view.

    ``extra_columns`` selects additional fact or buyer columns, null for channels that lack them.
    """

    def read_facts_with_buyer(channel: Channel) -> DataFrame:
        renames = {
            channel.buyers.key: "buyer_pk",
            _BUYER_NAME_COLUMNS[channel]: "buyer_name",
        }
        facts = union_facts(release, [channel])
        buyer_columns = (
            name for name in extra_columns if name in channel.buyers.schema.names
        )
        joined_df = with_dimension_attributes(
            release, facts, channel.buyers, *renames, *buyer_columns
        )
        return joined_df.withColumnsRenamed(renames)

    product_columns = ("product_pk", "product_name", "product_category")
    lines = union_all(read_facts_with_buyer(channel) for channel in CHANNELS)
    lines = with_dimension_attributes(release, lines, DIM_DATE, "date_actual")
    return with_dimension_attributes(
        release, lines, DIM_PRODUCT, *product_columns
    ).select(
        "channel",
        "sale_pk",
        "date_key",
        "date_actual",
        *product_columns,
        "buyer_pk",
        "buyer_name",
        "quantity",
        "unit_price",
        "total",
        *extra_columns,
    )


def diff_facts(old: Release, new: Release) -> DataFrame:
    """Return changed sales lines, with ``delta`` as their count in ``new`` minus that in ``old``.

    Files shared by both releases are skipped. Lines reloaded with the same values are ignored.
    """

    def read_unshared_lines(release: Release, other: Release) -> DataFrame:
        return union_all(
            release.unshared_rows(channel.fact, other).withColumn(
                "channel", F.lit(channel.name)
            )
            for channel in CHANNELS
        ).drop("sale_sk", "load_ts")

    return compute_net_changes(
        read_unshared_lines(old, new),
        read_unshared_lines(new, old),
        group=F.col("sale_pk"),
    )


def sales_orders(release: Release) -> DataFrame:
    """Aggregate both fact tables to one row per channel and order, so amounts are additive."""
    orders = union_facts(release).groupBy("channel", "sale_pk", "date_key")
    return orders.agg(
        F.count("*").alias("line_count"),
        sum_count("quantity").alias("quantity"),
        sum_money(F.col("quantity") * F.col("unit_price")).alias("line_amount"),
        *(F.max(name).alias(name) for name in ORDER_AMOUNTS),
    )
