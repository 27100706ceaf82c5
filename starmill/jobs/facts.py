"""Load, correct and reshape the sales facts."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.dates import timestamp_literal, month_of_key
from starmill.functions.money import sum_count, sum_money
from starmill.jobs.timeline import FINAL_RUN, MIDDLE_RUN, split_at
from starmill.mart.model import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_INTERNET_SALES,
    INTERNET,
    RESELLER,
    Channel,
)
from starmill.mart.store import Mart, Release
from starmill.plans import corrections, extracts
from starmill.plans.dimensions import landed_sightings, merge_customers
from starmill.plans.facts import (
    ORDER_AMOUNTS,
    union_facts,
    diff_facts,
    with_dimension_attributes,
)
from starmill.plans.line_keys import LINE_KEYS, assign_line_keys
from starmill.plans.load import FACTS_ONLY, LoadOptions, load_mart
from starmill.plans.summaries import MONTHLY_PRODUCT_SALES, refresh_product_summary
from starmill.sources.landed import get_latest_headers
from starmill.sources.tables import HISTORY_START, ParquetSource, Source

_MEASURES = ("quantity", "unit_price", *ORDER_AMOUNTS)


def _load_channel(
    source: Source,
    channel: Channel,
    cutoff: datetime,
    run_ts: datetime,
    zero_fill: bool = False,
) -> DataFrame:
    """Load a channel's facts and dimensions; return the facts with surrogate and natural keys."""
    options = LoadOptions(
        export_csv=False,
        zero_fill=zero_fill,
        dimensions=channel.fact.parents,
        channels=(channel,),
    )
    release = load_mart(
        source, Mart.temporary(source.spark), run_ts, cutoff, options
    ).release
    facts = release.read(channel.fact)
    buyer_dim = channel.buyers
    for dimension in (buyer_dim, DIM_PRODUCT):
        facts = with_dimension_attributes(release, facts, dimension, dimension.key)
    keys = (buyer_dim.surrogate, DIM_PRODUCT.surrogate, buyer_dim.key, DIM_PRODUCT.key)
    return facts.select("sale_sk", "sale_pk", "date_key", *keys, *_MEASURES, "load_ts")


def fact_internet_sales_load(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = HISTORY_START,
    run_ts: datetime = FINAL_RUN,
) -> DataFrame:
    """Load the internet sales fact: online order lines with date, customer and product keys."""
    return _load_channel(ParquetSource(spark, data_dir), INTERNET, cutoff, run_ts)


def fact_reseller_sales_load(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = HISTORY_START,
    run_ts: datetime = FINAL_RUN,
) -> DataFrame:
    """Load the reseller sales fact: store order lines with date, reseller and product keys."""
    return _load_channel(ParquetSource(spark, data_dir), RESELLER, cutoff, run_ts)


def fact_reseller_zero_fill(
    spark: SparkSession, data_dir: str, cutoff: datetime = HISTORY_START
) -> DataFrame:
    """Load the reseller fact with missing ids staged as 0, to compare with zero-filled marts."""
    source = ParquetSource(spark, data_dir)
    return _load_channel(source, RESELLER, cutoff, FINAL_RUN, zero_fill=True).select(
        "sale_pk",
        "date_key",
        "reseller_pk",
        "product_pk",
        "quantity",
        "unit_price",
        "total",
    )


def _load_and_revise(
    source: Source, cutoff: datetime, options: LoadOptions = FACTS_ONLY
) -> tuple[Release, Release]:
    """Load the facts, apply the landed headers as corrections and return both releases."""
    mart = Mart.temporary(source.spark)
    initial_release = load_mart(source, mart, MIDDLE_RUN, cutoff, options).release
    headers = get_latest_headers(source.table("landed_headers"))
    return initial_release, corrections.apply_revisions(
        source, mart, headers, FINAL_RUN, options
    )


def fact_apply_revisions(
    spark: SparkSession, data_dir: str, cutoff: datetime = HISTORY_START
) -> DataFrame:
    """Apply the landed headers as corrections to the loaded orders.

    Returns one row per channel and order; ``revised`` flags orders written by a correction.
    """
    _, revised_release = _load_and_revise(ParquetSource(spark, data_dir), cutoff)
    return (
        union_facts(revised_release)
        .groupBy("channel", "sale_pk", "date_key", "total")
        .agg(
            F.count("*").alias("fact_rows"),
            F.bool_and(F.col("load_ts") == timestamp_literal(FINAL_RUN)).alias(
                "revised"
            ),
        )
    )


def fact_restatement(
    spark: SparkSession, data_dir: str, cutoff: datetime = HISTORY_START
) -> DataFrame:
    """Report how the landed corrections restate previously published sales.

    Returns one row per channel and day with added or removed lines, along with the net change in
    quantity and revenue. A line counts as both removed and added if its order's date, channel,
    buyer or any amount changed.
    """
    source = ParquetSource(spark, data_dir)
    options = LoadOptions(export_csv=False)
    changes = diff_facts(*_load_and_revise(source, cutoff, options))
    delta = F.col("delta")
    return changes.groupBy("channel", "date_key").agg(
        F.sum(F.greatest(delta, F.lit(0))).alias("added_rows"),
        F.sum(F.greatest(-delta, F.lit(0))).alias("removed_rows"),
        sum_count(delta * F.col("quantity")).alias("quantity_change"),
        sum_money(delta * F.col("quantity") * F.col("unit_price")).alias(
            "revenue_change"
        ),
    )


def fact_period_backfill(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2012, 10, 1),
    end: date = date(2013, 1, 1),
) -> DataFrame:
    """Backfill one period of an earlier load to pick up late-arriving orders.

    Returns one row per channel and month of the final facts; ``added_rows`` is the net change in
    row count.
    """
    source = ParquetSource(spark, data_dir)
    mart = Mart.temporary(spark)
    first_load = load_mart(
        source.as_of(MIDDLE_RUN), mart, MIDDLE_RUN, HISTORY_START, FACTS_ONLY
    )
    backfilled = corrections.backfill_period(
        source, mart, start, end, FINAL_RUN, FACTS_ONLY
    )
    month = month_of_key(F.col("date_key")).alias("month")
    before = union_facts(first_load.release).groupBy("channel", month).count()
    after = (
        union_facts(backfilled)
        .groupBy("channel", month)
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_distinct("sale_pk").alias("orders"),
            F.max("load_ts").alias("load_ts"),
        )
    )
    added_rows = F.col("fact_rows") - F.coalesce("count", F.lit(0))
    return after.join(before, ["channel", "month"], "left").select(
        "channel",
        "month",
        "fact_rows",
        "orders",
        added_rows.alias("added_rows"),
        "load_ts",
    )


def fact_late_customer_repair(
    spark: SparkSession, data_dir: str, split: datetime = MIDDLE_RUN
) -> DataFrame:
    """Load online orders, then repair their foreign keys to late-arriving customers.

    The initial load only sees customers landed before ``split``. Returns one row per order with
    the status of its customer key: ``kept``, ``repaired`` or ``unresolved``.
    """
    source = ParquetSource(spark, data_dir).dated(HISTORY_START)
    mart = Mart.temporary(spark)

    def publish_customers(batch: DataFrame) -> None:
        draft = mart.draft()
        merge_customers(draft, landed_sightings(batch))
        draft.publish()

    known_customers, late_customers = split_at(
        source.table("landed_customers"), "run_ts", split
    )
    publish_customers(known_customers)
    options = LoadOptions(
        export_csv=False, dimensions=(DIM_DATE,), channels=(INTERNET,)
    )
    initial_release = load_mart(source, mart, split, HISTORY_START, options).release
    publish_customers(late_customers)
    repaired_release = corrections.repair_buyer_keys(
        mart, extracts.extract_orders(source)
    )

    # Surrogate keys increase across merges, so any higher key was assigned after the initial load.
    last_known_key = initial_release.stored(DIM_CUSTOMER).last_key
    status = (
        F.when(F.isnull("customer_sk"), "unresolved")
        .when(F.col("customer_sk") > last_known_key, "repaired")
        .otherwise("kept")
    )
    orders = (
        repaired_release.read(FACT_INTERNET_SALES)
        .groupBy("sale_pk", "customer_sk")
        .count()
    )
    return with_dimension_attributes(
        repaired_release, orders, DIM_CUSTOMER, "city"
    ).select(
        "sale_pk", F.col("count").alias("fact_rows"), status.alias("status"), "city"
    )


def surrogate_key_assign(
    spark: SparkSession, data_dir: str, split: datetime = MIDDLE_RUN
) -> DataFrame:
    """Assign gapless surrogate keys to the order lines as of ``split``, then to the rest."""
    source = ParquetSource(spark, data_dir)
    mart = Mart.temporary(spark)
    lines = source.table("order_details")
    early_orders = source.as_of(split).table("order_headers")
    assign_line_keys(mart, lines.join(early_orders, "sales_order_id"), batch_number=1)
    all_lines = lines.join(source.table("order_headers"), "sales_order_id", "left")
    return assign_line_keys(mart, all_lines, batch_number=2).read(LINE_KEYS)


def summary_incremental_refresh(
    spark: SparkSession, data_dir: str, split: datetime = MIDDLE_RUN
) -> DataFrame:
    """Build the monthly product summary as of ``split``, then refresh it with the later orders.

    ``refreshed`` flags the rows that the second batch changed.
    """
    source = ParquetSource(spark, data_dir).dated(HISTORY_START)
    mart = Mart.temporary(spark)
    batches = split_at(source.table("order_headers"), "modified_date", split)
    for batch_number, orders in enumerate(batches, start=1):
        refresh_product_summary(
            source.with_tables(order_headers=orders), mart, batch_number
        )
    summary = mart.latest().read(MONTHLY_PRODUCT_SALES)
    return summary.withColumn("refreshed", F.col("last_batch") > 1).drop("last_batch")
