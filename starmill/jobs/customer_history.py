"""Maintain, preview and audit the SCD Type 2 customer dimension."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.functions.dates import timestamp_literal
from starmill.functions.text import lower_ascii, strip_unicode
from starmill.jobs.timeline import FINAL_RUN, MIDDLE_RUN, split_at
from starmill.mart.constraints import validate_and_publish
from starmill.mart.model import DIM_CUSTOMER
from starmill.mart.store import Mart
from starmill.operators.combine import union_all
from starmill.operators.history import fingerprint, mark_changes
from starmill.plans import extracts
from starmill.plans.dimensions import (
    CUSTOMER_ATTRIBUTES,
    to_customer_snapshots,
    landed_sightings,
    merge_customers,
)
from starmill.sources.landed import (
    deduplicate_per_run,
    get_latest_records,
    latest_first,
)
from starmill.sources.tables import HISTORY_START, ParquetSource


def _landed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetSource(spark, data_dir).table("landed_customers")


def _build_history(spark: SparkSession, *batches: DataFrame) -> DataFrame:
    """Merge, validate and publish each snapshot batch in order, starting from an empty mart."""
    mart = Mart.temporary(spark)
    for snapshots in batches:
        draft = mart.draft()
        merge_customers(draft, snapshots)
        validate_and_publish(draft)
    return mart.latest().read(DIM_CUSTOMER)


def dim_customer_scd2(
    spark: SparkSession, data_dir: str, split_ts: datetime = MIDDLE_RUN
) -> DataFrame:
    """Build SCD2 history for landed customers in two batches, the second from ``split_ts`` on."""
    batches = split_at(_landed_customers(spark, data_dir), "run_ts", split_ts)
    return _build_history(spark, *map(landed_sightings, batches))


def dim_customer_refresh(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = HISTORY_START,
    run_ts: datetime = FINAL_RUN,
) -> DataFrame:
    """Load each customer's latest landed record, then merge a new source extract at ``run_ts``.

    Customers landed after ``run_ts`` keep their newer version; the merge logs their count.
    """
    source = ParquetSource(spark, data_dir).dated(cutoff)
    landed_df = get_latest_records(source.table("landed_customers"), "customer_id")
    extract_df = extracts.customer_profiles(source, extracts.extract_orders(source))
    return _build_history(
        spark,
        to_customer_snapshots(landed_df, F.col("run_ts")),
        to_customer_snapshots(extract_df, timestamp_literal(run_ts)),
    )


def customer_source_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated SCD2 merge input: one row per customer per run, with nulls filled.

    ``dropped_rows`` counts the customer's other rows in that run, excluding exact duplicates.
    """
    df = _landed_customers(spark, data_dir).distinct()
    deduplicated_df = deduplicate_per_run(
        df, "customer_id", dropped_rows=F.count("*") - 1
    )
    return (
        to_customer_snapshots(
            deduplicated_df, F.col("run_ts"), "run_ts", "dropped_rows"
        )
        .select("run_ts", "customer_pk", *CUSTOMER_ATTRIBUTES, "dropped_rows")
        .fillna("", list(CUSTOMER_ATTRIBUTES))
    )


def customer_change_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the merge of the latest extract.

    Each customer is classified as ``new``, ``changed``, ``same`` or ``absent``.
    ``changed_columns`` lists the attributes that would trigger a new version.
    """
    landed_df = _landed_customers(spark, data_dir)
    latest_run_ts = landed_df.agg(F.max("run_ts")).scalar()
    df = to_customer_snapshots(landed_df, F.col("run_ts"), "row_id").filter(
        F.isnotnull("customer_pk")
    )
    df = df.withColumn("is_incoming", F.col("start_date") == latest_run_ts)
    attributes = fingerprint(CUSTOMER_ATTRIBUTES)
    sort_key = latest_first("start_date")
    comparison_df = df.groupBy("customer_pk").agg(
        F.min_by(attributes, F.when(F.col("is_incoming"), sort_key)).alias("incoming"),
        F.min_by(attributes, F.when(~F.col("is_incoming"), sort_key)).alias("earlier"),
    )
    incoming = F.col("incoming")
    previous = F.col("earlier")
    status = (
        F.when(previous.isNull(), "new")
        .when(incoming.isNull(), "absent")
        .when(incoming == previous, "same")
        .otherwise("changed")
    )
    changes = (
        F.when(incoming[name] != previous[name], name) for name in CUSTOMER_ATTRIBUTES
    )
    return comparison_df.select(
        "customer_pk",
        status.alias("status"),
        F.concat_ws(",", *changes).alias("changed_columns"),
    )


def customer_change_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes per attribute and landed run to show what drives customer history growth.

    ``filled`` and ``cleared`` count changes from and to an empty value. ``cosmetic`` changes differ
    only in ASCII case or surrounding whitespace; ``reverted`` ones are undone by the next snapshot.
    """
    window = Window.partitionBy(DIM_CUSTOMER.key).orderBy("start_date")
    values = fingerprint(CUSTOMER_ATTRIBUTES)
    previous_values = F.lag(values).over(window)
    next_values = F.lead(values).over(window)
    versions = {"old": previous_values, "new": values, "next": next_values}

    def build_change_struct(name: str) -> Column:
        attribute_values = (F.col(version)[name].alias(version) for version in versions)
        return F.struct(F.lit(name).alias("attribute"), *attribute_values)

    old, new = F.col("old"), F.col("new")
    is_cosmetic = lower_ascii(strip_unicode(old)) == lower_ascii(strip_unicode(new))
    return (
        landed_sightings(_landed_customers(spark, data_dir))
        .withColumns(versions)
        .select(
            "start_date",
            F.inline(F.array(*map(build_change_struct, CUSTOMER_ATTRIBUTES))),
        )
        .filter(old != new)
        .groupBy(F.col("start_date").alias("run_ts"), "attribute")
        .agg(
            F.count("*").alias("changes"),
            F.count_if(old == "").alias("filled"),
            F.count_if(new == "").alias("cleared"),
            F.count_if(is_cosmetic).alias("cosmetic"),
            F.count_if(F.col("next") == old).alias("reverted"),
        )
    )


def scd2_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the SCD2 load by counting the customer versions each landed run closes and inserts."""
    landed_df = _landed_customers(spark, data_dir)
    snapshots = mark_changes(
        landed_sightings(landed_df), DIM_CUSTOMER.key, CUSTOMER_ATTRIBUTES
    )
    statuses = snapshots.select(F.col("start_date").alias("run_ts"), "status")
    all_runs = landed_df.select("run_ts")
    status = F.col("status")
    closed = F.col("closed")
    inserted = F.col("closed") + F.col("new")
    run_counts = (
        union_all([statuses, all_runs])
        .groupBy("run_ts")
        .agg(
            F.count(status).alias("incoming"),
            F.count_if(status == "changed").alias("closed"),
            F.count_if(status == "new").alias("new"),
        )
    )
    # The unpartitioned window is safe: it has one row per run, regardless of customer count.
    return run_counts.select(
        "run_ts",
        "incoming",
        closed,
        inserted.alias("inserted"),
        (closed + inserted).alias("affected"),
        F.sum("new").over(Window.orderBy("run_ts")).alias("current_rows"),
    )
