"""Transform extracts into dimension rows and merge them into the dimension tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.dates import calendar_columns, timestamp_literal
from starmill.functions.money import sum_count
from starmill.functions.text import empty_as_null, full_name
from starmill.mart.model import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_RESELLER,
    DIM_SALESPERSON,
    Table,
)
from starmill.mart.store import Draft, ValueRange
from starmill.operators.history import extend_history
from starmill.operators.merge import insert_missing, upsert
from starmill.plans.extracts import NAME_COLUMNS, LOCATION_COLUMNS
from starmill.scratch import materialize_measured
from starmill.sources.landed import deduplicate_per_run

log = logging.getLogger(__name__)

# A change in any of these columns creates a new SCD Type 2 version of the customer.
CUSTOMER_ATTRIBUTES = ("customer_name", "email", *LOCATION_COLUMNS)


@dataclass(frozen=True)
class MergeCounts:
    """Counts of inserted and overwritten rows, closed versions and skipped stale rows."""

    inserted: int
    overwritten: int = 0
    closed: int = 0
    skipped: int = 0

    def __str__(self) -> str:
        return f"inserted {self.inserted}, overwrote {self.overwritten}, closed {self.closed} rows"


def _log_merge_counts(table: Table, counts: MergeCounts) -> MergeCounts:
    log.info("%s: %s", table.name, counts)
    return counts


def _materialize_batch(df: DataFrame, key: str) -> tuple[DataFrame, ValueRange]:
    """Materialize a batch so Spark can broadcast it if small, and return it with its key range."""
    materialized_df, metrics = materialize_measured(df, low=F.min(key), high=F.max(key))
    return materialized_df, (metrics["low"], metrics["high"])


def upsert_members(draft: Draft, dimension: Table, updates: DataFrame) -> MergeCounts:
    """Upsert ``updates`` (one row per key), overwriting only the columns provided.

    New rows are appended, and only files containing a changed row are rewritten.
    """
    key, change_type = dimension.key, F.col("change")
    columns = [name for name in updates.columns if name != key]
    if not draft.folders(dimension):
        write_metrics = draft.append(
            dimension, upsert(draft.read(dimension), updates, key, columns)
        )
        return _log_merge_counts(dimension, MergeCounts(write_metrics["rows"]))

    updates, key_range = _materialize_batch(updates, key)
    merged_df, counts = materialize_measured(
        upsert(
            draft.matching(dimension, updates.select(key), key_range),
            updates,
            key,
            columns,
        ),
        inserted=F.count_if(change_type == "inserted"),
        updated=F.count_if(change_type == "updated"),
    )
    changed_df = merged_df.filter(change_type != "unchanged")
    if counts["updated"]:
        draft.replace(
            dimension,
            changed_df,
            merged_df.filter(change_type == "updated").select(key),
            key_range,
        )
    elif counts["inserted"]:
        draft.append(dimension, changed_df)
    inserted = counts["inserted"]
    return _log_merge_counts(
        dimension, MergeCounts(inserted, overwritten=counts["rows"] - inserted)
    )


def to_product_members(extract: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Map the product extract to the dimension's column names and append ``extra_columns``."""
    return extract.select(
        F.col("product_id").alias("product_pk"),
        "product_name",
        F.col("category").alias("product_category"),
        "list_price",
        *extra_columns,
    )


def merge_products(draft: Draft, extract: DataFrame) -> MergeCounts:
    """Upsert products. Extracts have no subcategory, so existing subcategories are preserved."""
    return upsert_members(draft, DIM_PRODUCT, to_product_members(extract))


def merge_resellers(draft: Draft, extract: DataFrame) -> MergeCounts:
    """Upsert resellers from one row per store, skipping rows with a null ``store_id``."""
    updates = extract.filter(F.isnotnull("store_id")).selectExpr(
        "store_id AS reseller_pk", "store_name AS reseller_name", "territory AS country"
    )
    return upsert_members(draft, DIM_RESELLER, updates)


def to_salesperson_members(extract: DataFrame) -> DataFrame:
    """Map the salesperson extract to the dimension's key and full name columns."""
    return extract.select(
        F.col("salesperson_id").alias("salesperson_pk"),
        full_name(*NAME_COLUMNS).alias("salesperson_name"),
    )


def merge_salespersons(draft: Draft, extract: DataFrame) -> MergeCounts:
    """Upsert salespersons."""
    return upsert_members(draft, DIM_SALESPERSON, to_salesperson_members(extract))


def to_customer_snapshots(
    extract: DataFrame, snapshot_ts: Column, *extra_columns: Column | str
) -> DataFrame:
    """Map a customer extract to snapshots with a full name and nulls for empty attributes."""
    return extract.select(
        F.col("customer_id").alias("customer_pk"),
        full_name(*NAME_COLUMNS).alias("customer_name"),
        *(empty_as_null(name).alias(name) for name in ("email", *LOCATION_COLUMNS)),
        snapshot_ts.alias("start_date"),
        *extra_columns,
    )


def landed_sightings(landed_customers: DataFrame) -> DataFrame:
    """Return one snapshot per customer for each landed run."""
    return to_customer_snapshots(
        deduplicate_per_run(landed_customers, "customer_id"), F.col("run_ts")
    )


def merge_customers(draft: Draft, sightings: DataFrame) -> MergeCounts:
    """Merge the snapshots in ``sightings`` as SCD Type 2, leaving absent customers unchanged.

    New versions are appended, and only files containing a newly closed version are rewritten.
    Snapshots older than the customer's current version are skipped and counted, because they
    would give that version an end date before its start date.
    """
    table = DIM_CUSTOMER
    key = DIM_CUSTOMER.key
    is_closed = ~F.col("is_current")
    if not draft.folders(table):
        versions = extend_history(
            draft.read(table), sightings, key, CUSTOMER_ATTRIBUTES
        )
        write_metrics = draft.append(table, versions, closed=F.count_if(is_closed))
        return _log_merge_counts(
            table,
            MergeCounts(write_metrics["new_keys"], closed=write_metrics["closed"]),
        )

    sightings, key_range = _materialize_batch(sightings, key)
    current_df = draft.matching(
        table, sightings.select(key), key_range, partitions=[True]
    )
    is_new = F.isnull(table.surrogate)
    versions, counts = materialize_measured(
        extend_history(
            current_df, sightings, key, CUSTOMER_ATTRIBUTES, skipped="skipped"
        ),
        inserted=F.count_if(is_new),
        closed=F.count_if(is_closed),
        superseded=F.count_if(is_closed & ~is_new),
        skipped=sum_count("skipped"),
    )
    changed_df = versions.filter(is_new | is_closed)
    superseded_df = versions.filter(is_closed & ~is_new)
    if counts["superseded"]:
        draft.replace(
            table, changed_df, superseded_df.select(key), key_range, partitions=[True]
        )
    elif counts["inserted"]:
        draft.append(table, changed_df)
    if counts["skipped"]:
        log.warning("%s: skipped %d outdated rows", table.name, counts["skipped"])
    return _log_merge_counts(
        table, MergeCounts(counts["inserted"], 0, counts["closed"], counts["skipped"])
    )


def merge_dates(draft: Draft, orders: DataFrame) -> MergeCounts:
    """Append the order dates that are missing from the date dimension."""
    order_dates = (
        orders.select(F.to_date("order_date").alias("order_day")).dropna().distinct()
    )
    calendar_df = order_dates.select(*calendar_columns(F.col("order_day")))
    missing_df = insert_missing(draft.read(DIM_DATE), calendar_df, DIM_DATE.key).filter(
        "is_new"
    )
    return _log_merge_counts(
        DIM_DATE, MergeCounts(draft.append(DIM_DATE, missing_df)["rows"])
    )


def merge_extract(
    draft: Draft, dimension: Table, extract: DataFrame, run_ts: datetime
) -> MergeCounts:
    """Merge an extract into a dimension. Expects one row per key, or orders for ``DIM_DATE``."""
    if dimension is DIM_CUSTOMER:
        return merge_customers(
            draft, to_customer_snapshots(extract, timestamp_literal(run_ts))
        )
    merge_functions = {
        DIM_PRODUCT: merge_products,
        DIM_RESELLER: merge_resellers,
        DIM_SALESPERSON: merge_salespersons,
        DIM_DATE: merge_dates,
    }
    return merge_functions[dimension](draft, extract)
