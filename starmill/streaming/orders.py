"""Streaming feeds for orders from the order-entry system. Late orders are never dropped."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmill.datatypes import BIGINT, DATE, INT, MONEY_TOTAL, TEXT, schema_of
from starmill.functions.dates import date_key
from starmill.functions.money import sum_count, sum_money
from starmill.mart.control import recording_failure
from starmill.mart.model import MART_TABLES, Table
from starmill.mart.store import Draft, Mart
from starmill.operators.combine import union_all
from starmill.plans import extracts
from starmill.plans.facts import explode_channels
from starmill.plans.load import (
    WHOLE_MART,
    LoadOptions,
    finish_run,
    load_facts,
    stage_and_merge_dimensions,
)
from starmill.plans.summaries import add_to_summary
from starmill.scratch import materialize
from starmill.sources.tables import HISTORY_START, Source
from starmill.streaming.feeds import read_inbox, start_feed

FACT_FEED = "sales_feed"

DAILY_SALES = Table(
    "daily_sales",
    schema_of(
        channel=TEXT,
        day=DATE,
        orders=BIGINT,
        total=MONEY_TOTAL,
        late_orders=BIGINT,
        last_batch=BIGINT,
    ),
    bookkeeping=("last_batch",),
)

ORDER_MATCHES = Table(
    "order_matches",
    schema_of(
        sales_order_id=BIGINT,
        status=TEXT,
        date_key=INT,
        line_count=BIGINT,
        line_sum=MONEY_TOTAL,
    ),
    key="sales_order_id",
    cluster="date_key div 100",
)

# An order is late if it reaches the source more than this long after it was placed.
LATENESS_THRESHOLD = timedelta(days=7)


def start_fact_feed(
    inbox: str,
    source: Source,
    mart: Mart,
    cutoff: datetime = HISTORY_START,
    options: LoadOptions = WHOLE_MART,
    interval: str | None = None,
) -> StreamingQuery:
    """Load incoming order headers into the dimensions and then into both fact tables.

    Order lines, customers and products are read from the current state of ``source`` for each
    batch. The ``FACT_FEED`` control row records the status of the last batch.
    """

    def load_batch(draft: Draft, incoming: DataFrame, _: int) -> None:
        with recording_failure(mart, FACT_FEED):
            batch_source = (
                source.reopened().with_tables(order_headers=incoming).dated(cutoff)
            )
            headers = extracts.order_headers(batch_source)
            now = datetime.now(timezone.utc)
            batch, _ = stage_and_merge_dimensions(
                draft, batch_source, headers, now, options
            )
            loaded = load_facts(draft, batch, now, options.channels)
            finish_run(draft, FACT_FEED, batch, batch.counts, loaded)

    mart.create_missing(MART_TABLES)
    orders = read_inbox(mart.spark, "order_headers", inbox)
    return start_feed(mart, FACT_FEED, orders, load_batch, interval)


def start_daily_sales_feed(
    inbox: str,
    source: Source,
    mart: Mart,
    cutoff: datetime = HISTORY_START,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally aggregate incoming order headers into totals by channel and order date."""

    def update_totals(draft: Draft, headers: DataFrame, batch_id: int) -> None:
        batch_source = (
            source.reopened().with_tables(order_headers=headers).dated(cutoff)
        )
        orders = extracts.with_account(
            batch_source, extracts.extract_orders(batch_source), "store_id"
        )
        is_late = F.col("created_at") > F.col("order_date") + F.lit(LATENESS_THRESHOLD)
        totals = (
            explode_channels(orders)
            .groupBy("channel", F.to_date("order_date").alias("day"))
            .agg(
                F.count("*").alias("orders"),
                sum_money("totaldue").alias("total"),
                F.count_if(is_late).alias("late_orders"),
            )
        )
        add_to_summary(draft, DAILY_SALES, ["day", "channel"], totals, batch_id)

    headers = read_inbox(mart.spark, "order_headers", inbox)
    return start_feed(mart, DAILY_SALES.name, headers, update_totals, interval)


def _aggregate_partial_matches(halves: DataFrame) -> DataFrame:
    """Aggregate partial rows with the ``ORDER_MATCHES`` schema into one row per order."""
    line_count = sum_count("line_count")
    status = (
        F.when(F.bool_and(F.col("status") == "no_header"), "no_header")
        .when(line_count == 0, "no_lines")
        .otherwise("matched")
    )
    return halves.groupBy(ORDER_MATCHES.key).agg(
        status.alias("status"),
        F.max("date_key").alias("date_key"),
        line_count.alias("line_count"),
        sum_money("line_sum").alias("line_sum"),
    )


def _upsert_order_matches(draft: Draft, halves: DataFrame, _: int) -> None:
    incoming = materialize(_aggregate_partial_matches(halves))
    draft.revise(
        ORDER_MATCHES,
        incoming.select(ORDER_MATCHES.key),
        lambda existing: _aggregate_partial_matches(existing.unionByName(incoming)),
    )


def start_order_match_feed(
    header_inbox: str, line_inbox: str, mart: Mart, interval: str | None = None
) -> StreamingQuery:
    """Track which orders are ``matched`` and which still have ``no_lines`` or ``no_header``.

    Headers and lines may arrive in either order, with any delay. The target table is the only
    state (one small row per order), whereas an unbounded stream-stream join would retain every line.
    """
    headers = read_inbox(mart.spark, "order_headers", header_inbox).select(
        ORDER_MATCHES.key,
        F.lit("no_lines").alias("status"),
        date_key("order_date").alias("date_key"),
    )
    lines = read_inbox(mart.spark, "order_details", line_inbox).selectExpr(
        ORDER_MATCHES.key,
        "'no_header' AS status",
        "1 AS line_count",
        "line_total AS line_sum",
    )
    partial_matches = union_all([headers, lines])
    return start_feed(
        mart, ORDER_MATCHES.name, partial_matches, _upsert_order_matches, interval
    )
