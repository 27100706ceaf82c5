"""End-to-end mart loads: full and incremental loads, reruns, empty runs, restarts and rebuilds."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.dates import timestamp_literal
from starmill.jobs.timeline import ALL_RUNS, FINAL_RUN, MIDDLE_RUN
from starmill.mart import control
from starmill.mart.model import (
    CONTROL_LOADS,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_SALESPERSON,
    FACT_INTERNET_SALES,
    FACT_RESELLER_SALES,
    MART_TABLES,
    STAGING_TABLES,
    STAR_TABLES,
    STG_SALES_ORDERS,
    Table,
)
from starmill.mart.store import Mart
from starmill.operators.combine import union_all
from starmill.operators.merge import count_differences
from starmill.plans import extracts
from starmill.plans.dimensions import merge_dates
from starmill.plans.facts import union_facts, sales_lines
from starmill.plans.handover import load_extracts, write_extracts
from starmill.plans.load import LoadOptions, LoadReport, load_mart
from starmill.plans.rebuild import load_landed
from starmill.plans.status import build_table_inventory, row_count
from starmill.scratch import create_scratch_folder
from starmill.sources.csv_files import is_header_only
from starmill.sources.schemas import EXTRACT_SCHEMAS
from starmill.sources.stacked import StackedSource
from starmill.sources.tables import HISTORY_START, ParquetSource

_WITHOUT_CSV = LoadOptions(export_csv=False)


class RunStopped(RuntimeError):
    """Raised to deliberately abort a run between two steps."""


def mart_full_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime = HISTORY_START,
    run_ts: datetime = FINAL_RUN,
) -> DataFrame:
    """Build the whole mart in ``target`` and return both facts joined to their dimensions."""
    mart = Mart(spark, target) if target else Mart.temporary(spark)
    release = load_mart(ParquetSource(spark, data_dir), mart, run_ts, cutoff).release
    return sales_lines(release).drop("date_key")


def mart_load_from_csv(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime = HISTORY_START,
    run_ts: datetime = FINAL_RUN,
) -> DataFrame:
    """Export the six extracts as CSV, build the mart from them and return its sales lines."""
    mart = Mart(spark, target) if target else Mart.temporary(spark)
    folder = create_scratch_folder(spark)
    write_extracts(ParquetSource(spark, data_dir), folder, cutoff)
    return sales_lines(load_extracts(folder, mart, run_ts).release).drop("date_key")


def mart_load_from_landed(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_ts: datetime = FINAL_RUN,
) -> DataFrame:
    """Rebuild the mart in ``target`` from landed extracts alone and return its sales lines."""
    mart = Mart(spark, target) if target else Mart.temporary(spark)
    lines = sales_lines(
        load_landed(ParquetSource(spark, data_dir), mart, run_ts).release
    )
    keys = ("sale_pk", "date_key", "buyer_pk", "product_pk")
    return lines.select("channel", *keys, "quantity", "unit_price", "total")


def mart_load_from_relations(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime = HISTORY_START,
    run_ts: datetime = FINAL_RUN,
) -> DataFrame:
    """Build the mart from the sixteen normalised source tables and return its sales lines.

    Each line is enriched with buyer details and the name of the order's salesperson.
    """
    mart = Mart(spark, target) if target else Mart.temporary(spark)
    source = StackedSource(ParquetSource(spark, data_dir).table("source_relations"))
    release = load_mart(source, mart, run_ts, cutoff).release
    orders = release.read(STG_SALES_ORDERS).selectExpr(
        "order_id AS sale_pk", "sales_person_id AS salesperson_pk"
    )
    salespersons = orders.join(release.read(DIM_SALESPERSON), "salesperson_pk")
    lines = sales_lines(release, "email", *extracts.LOCATION_COLUMNS).drop("date_key")
    return lines.join(salespersons, "sale_pk", "left").select(
        *lines.columns, "salesperson_name"
    )


def mart_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the missing tables of a mart that has only a date dimension, and list all tables.

    Table creation runs twice to exercise idempotency.
    """
    mart = Mart.temporary(spark)
    draft = mart.draft()
    merge_dates(draft, extracts.extract_orders(ParquetSource(spark, data_dir)))
    draft.publish()
    for _ in range(2):
        mart.create_missing(MART_TABLES)
    return build_table_inventory(mart.latest())


def mart_incremental_load(
    spark: SparkSession, data_dir: str, runs: Sequence[datetime] = ALL_RUNS
) -> DataFrame:
    """Replay a schedule of incremental runs, each resuming from the previous run's watermark.

    Returns one row per channel and order in the final facts, with its latest load timestamp.
    """
    source = ParquetSource(spark, data_dir)
    mart = Mart.temporary(spark)
    for run_ts in runs:
        load_mart(source.as_of(run_ts), mart, run_ts, options=_WITHOUT_CSV)
    return (
        union_facts(mart.latest())
        .groupBy("channel", "sale_pk", "date_key")
        .agg(F.count("*").alias("fact_rows"), F.max("load_ts").alias("load_ts"))
    )


def mart_full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a mart, clear its watermark and run a full reload over the existing data.

    Returns one row per channel and order in the final facts; ``added`` flags orders that the first
    run missed.
    """
    source = ParquetSource(spark, data_dir)
    mart = Mart.temporary(spark)
    first_load = load_mart(
        source.as_of(MIDDLE_RUN), mart, MIDDLE_RUN, HISTORY_START, _WITHOUT_CSV
    )
    control.clear_watermark(mart)
    second_load = load_mart(source, mart, FINAL_RUN, options=_WITHOUT_CSV)
    initial_order_ids = first_load.release.read(STG_SALES_ORDERS).select("order_id")
    return (
        union_facts(second_load.release)
        .groupBy("channel", "sale_pk", "date_key")
        .agg(F.count("*").alias("fact_rows"))
        .join(initial_order_ids, F.col("sale_pk") == F.col("order_id"), "left")
        .withColumn("added", F.isnull("order_id"))
        .drop("order_id")
    )


def mart_rerun_same_batch(
    spark: SparkSession, data_dir: str, cutoff: datetime = HISTORY_START
) -> DataFrame:
    """Run the same load on consecutive days and count the rows the rerun changed in each table."""
    source = ParquetSource(spark, data_dir)
    mart = Mart.temporary(spark)
    releases = [
        load_mart(source, mart, run_ts, cutoff).release
        for run_ts in (FINAL_RUN, FINAL_RUN + timedelta(days=1))
    ]

    def count_table_changes(table: Table) -> DataFrame:
        snapshots = (
            release.read(table).drop("sale_sk", "load_ts") for release in releases
        )
        return count_differences(*snapshots).select(
            F.lit(table.name).alias("table_name"), "*"
        )

    return union_all(
        count_table_changes(table) for table in (*STAGING_TABLES, *STAR_TABLES)
    )


def mart_empty_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a load with no new orders against a populated mart and report the resulting state."""
    source = ParquetSource(spark, data_dir)
    mart = Mart.temporary(spark)
    initial_release = load_mart(
        source, mart, FINAL_RUN, HISTORY_START, _WITHOUT_CSV
    ).release
    cutoff = max(control.watermark(initial_release), HISTORY_START) + timedelta(days=1)
    empty_load = load_mart(source, mart, FINAL_RUN + timedelta(days=1), cutoff)
    exports = union_all(
        is_header_only(spark, f"{empty_load.extract_folder}/{name}", schema.names)
        for name, schema in EXTRACT_SCHEMAS.items()
    )
    return empty_load.release.read(CONTROL_LOADS).select(
        exports.agg(F.count_if("header_only").cast("int"))
        .scalar()
        .alias("header_only_extracts"),
        "rows_extracted",
        "rows_loaded",
        "last_status",
        "last_message",
        "last_run",
        row_count(empty_load.release, FACT_INTERNET_SALES).alias("internet_rows"),
        row_count(empty_load.release, FACT_RESELLER_SALES).alias("reseller_rows"),
    )


def _stop_before_facts(step: str) -> None:
    if step == "facts":
        raise RunStopped("stopped")


def mart_restart_after_failure(
    spark: SparkSession, data_dir: str, split: datetime = MIDDLE_RUN
) -> DataFrame:
    """Simulate failure recovery: load up to ``split``, abort the next run midway and restart it.

    Returns one row per attempt with the state visible to readers afterwards.
    """
    source = ParquetSource(spark, data_dir)
    root = Mart.temporary(spark).root

    def read_published_state(attempt: int) -> DataFrame:
        release = Mart(spark, root).latest()
        return release.read(CONTROL_LOADS).select(
            F.lit(attempt).alias("attempt"),
            row_count(release, DIM_DATE).alias("date_rows"),
            row_count(release, DIM_CUSTOMER).alias("customer_rows"),
            row_count(release, FACT_INTERNET_SALES).alias("internet_rows"),
            row_count(release, FACT_RESELLER_SALES).alias("reseller_rows"),
            "last_run",
            "last_status",
            "rows_loaded",
            "last_message",
        )

    history = source.dated(HISTORY_START, split)
    load_mart(history, Mart(spark, root), split, HISTORY_START, _WITHOUT_CSV)
    after_load = read_published_state(1)
    with suppress(RunStopped):
        load_mart(
            source,
            Mart(spark, root),
            FINAL_RUN,
            split,
            _WITHOUT_CSV,
            _stop_before_facts,
        )
    after_failure = read_published_state(2)
    load_mart(source, Mart(spark, root), FINAL_RUN, split, _WITHOUT_CSV)
    return union_all([after_load, after_failure, read_published_state(3)])


def incremental_lookback_load(
    spark: SparkSession,
    data_dir: str,
    lookback: timedelta = timedelta(days=30),
    runs: Sequence[datetime] = ALL_RUNS,
) -> DataFrame:
    """Replay a schedule of runs to check whether the lookback window is long enough.

    Returns one row per run. ``recovered_orders`` counts late-arriving orders loaded only because of
    the lookback. ``missed_orders`` counts orders that were in the source by then but not yet loaded
    by any run.
    """
    source = ParquetSource(spark, data_dir)
    mart = Mart.temporary(spark)
    options = replace(
        _WITHOUT_CSV, lookback=lookback, dimensions=(DIM_DATE, DIM_PRODUCT)
    )
    watermarks, reports = [], []
    for run_ts in runs:
        watermarks.append(control.watermark(mart.latest()))
        reports.append(load_mart(source.as_of(run_ts), mart, run_ts, options=options))

    staged = union_all(
        report.release.read(STG_SALES_ORDERS).select(
            "order_id", timestamp_literal(run_ts).alias("taken")
        )
        for run_ts, report in zip(runs, reports)
    )
    orders = (
        extracts.extract_orders(source)
        .filter(F.isnotnull("order_date"))
        .join(
            staged.groupBy("order_id").agg(F.min("taken").alias("taken")),
            "order_id",
            "left",
        )
    )

    def build_run_metrics(
        run_ts: datetime, watermark: datetime, report: LoadReport
    ) -> Column:
        now = timestamp_literal(run_ts)
        first_load_ts = F.col("taken")
        is_new = first_load_ts == now
        is_missed = (F.col("created_at") < now) & (
            first_load_ts.isNull() | (first_load_ts > now)
        )
        is_late = F.col("order_date") < timestamp_literal(watermark)
        return F.struct(
            now.alias("run_ts"),
            timestamp_literal(watermark).alias("watermark"),
            F.lit(report.extracted["headers"]).cast("bigint").alias("taken_orders"),
            F.count_if(is_new).alias("new_orders"),
            F.count_if(is_new & is_late).alias("recovered_orders"),
            F.count_if(is_missed).alias("missed_orders"),
            F.lit(report.extracted["items"]).cast("bigint").alias("taken_lines"),
        )

    run_metrics = F.array(*map(build_run_metrics, runs, watermarks, reports))
    return orders.agg(run_metrics.alias("runs")).select(F.inline("runs"))
