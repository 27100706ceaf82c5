"""Load audits: row counts per step, constraint checks and late-arriving orders."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.money import ratio, sum_money
from starmill.jobs.timeline import FINAL_RUN
from starmill.mart.constraints import build_constraint_report
from starmill.mart.model import STAR_TABLES
from starmill.mart.store import Mart
from starmill.plans import extracts
from starmill.plans.load import LoadOptions, load_mart
from starmill.plans.status import row_count
from starmill.sources.csv_files import read_csv
from starmill.sources.schemas import EXTRACT_SCHEMAS
from starmill.sources.tables import HISTORY_START, ParquetSource


def load_audit_counts(
    spark: SparkSession, data_dir: str, cutoff: datetime = HISTORY_START
) -> DataFrame:
    """Run an initial load and compare reported and stored row counts per extract and table."""
    report = load_mart(
        ParquetSource(spark, data_dir), Mart.temporary(spark), FINAL_RUN, cutoff
    )
    inserted_counts = {name: counts.inserted for name, counts in report.merged.items()}
    reported_counts = report.extracted | inserted_counts | report.loaded
    stored_counts = {
        table.name: row_count(report.release, table) for table in STAR_TABLES
    }
    for name, schema in EXTRACT_SCHEMAS.items():
        records = read_csv(spark, f"{report.extract_folder}/{name}", schema)
        stored_counts[name] = records.agg(F.count("*")).scalar()
    entries = (
        F.struct(
            F.lit("extract" if name in EXTRACT_SCHEMAS else "table").alias("kind"),
            F.lit(name).alias("name"),
            F.lit(reported_counts[name]).cast("bigint").alias("reported_rows"),
            count.alias("stored_rows"),
        )
        for name, count in stored_counts.items()
    )
    audit_df = spark.range(0, 1, numPartitions=1).select(
        F.array(*entries).alias("entries")
    )
    return audit_df.select(F.inline("entries"))


def check_mart_constraints(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = HISTORY_START,
    mart: str | None = None,
) -> DataFrame:
    """Report on each unique, not-null and foreign key constraint of a mart.

    Checks the existing mart at the path ``mart`` if given, or else loads one from the input tables.
    """
    if mart:
        return build_constraint_report(Mart(spark, mart).latest())
    source = ParquetSource(spark, data_dir)
    options = LoadOptions(export_csv=False)
    report = load_mart(source, Mart.temporary(spark), FINAL_RUN, cutoff, options)
    return build_constraint_report(report.release)


def late_arrival_profile(
    spark: SparkSession,
    data_dir: str,
    since: datetime = HISTORY_START,
    lookback_days: Sequence[int] = (0, 1, 7, 30, 90, 180, 365),
) -> DataFrame:
    """Profile the orders each lookback window could miss, by order year, to help choose a window.

    ``late_orders`` reached the source more than ``lookback_days`` after their order date.
    """

    def build_lookback_metrics(days: int) -> Column:
        is_late = F.col("created_at") > F.col("order_date") + F.lit(
            timedelta(days=days)
        )
        return F.struct(
            F.lit(days).alias("lookback_days"),
            F.count("*").alias("orders"),
            F.count_if(is_late).alias("late_orders"),
            ratio(F.count_if(is_late), F.count("*")).alias("late_share"),
            sum_money(F.when(is_late, F.col("totaldue"))).alias("late_total"),
        )

    return (
        extracts.extract_orders(ParquetSource(spark, data_dir).dated(since))
        .groupBy(F.year("order_date").alias("year"))
        .agg(F.array(*map(build_lookback_metrics, lookback_days)).alias("periods"))
        .select("year", F.inline("periods"))
    )
