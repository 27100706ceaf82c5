"""Streaming feeds for landed extracts, whose rows may be late, duplicated or out of order.

Each micro-batch filters the stored state to its own keys before any shuffle, and rewrites only
the files that contain changed rows.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmill.datatypes import BIGINT, schema_of
from starmill.mart.model import DIM_CUSTOMER, DIM_PRODUCT, Table
from starmill.mart.store import Draft, Mart
from starmill.operators.history import build_history
from starmill.operators.merge import compute_net_changes
from starmill.operators.normalize import normalize
from starmill.plans.dimensions import (
    CUSTOMER_ATTRIBUTES,
    landed_sightings,
    merge_products,
)
from starmill.scratch import materialize
from starmill.sources.landed import deduplicate_per_run, get_latest_records
from starmill.sources.records import parse_valid_records
from starmill.sources.schemas import (
    HEADERS_SCHEMA,
    LANDED_TABLES,
    LANDING_SCHEMA,
    RECORD_SCHEMAS,
)
from starmill.streaming.feeds import read_inbox, start_feed


def _cluster_by_key(table: Table, key: str) -> Table:
    """Return a copy of ``table`` clustered by ``key``, with the key range tracked per directory."""
    return replace(table, cluster=f"{key} div 65536", ranged_by=key)


LATEST_PRODUCTS = _cluster_by_key(
    Table(
        "newest_product_records",
        schema_of(LANDING_SCHEMA, RECORD_SCHEMAS["products"], batch=BIGINT),
    ),
    "product_id",
)

# A late-arriving row can remove a version, so this history is stored separately from the
# dimension that the fact tables reference.
CUSTOMER_HISTORY = _cluster_by_key(
    replace(DIM_CUSTOMER, name="dim_customer_history"), "customer_pk"
)
CUSTOMER_ROWS_SEEN = _cluster_by_key(
    Table("customer_rows_seen", LANDED_TABLES["landed_customers"]), "customer_id"
)

STG_LATEST_HEADERS = _cluster_by_key(
    Table(
        "stg_latest_headers", schema_of(LANDING_SCHEMA, HEADERS_SCHEMA, versions=BIGINT)
    ),
    "order_id",
)
HEADER_ROWS_SEEN = _cluster_by_key(
    Table("header_rows_seen", schema_of(row_id=BIGINT)), "row_id"
)


def _merge_latest_products(draft: Draft, records: DataFrame, number: int) -> None:
    key = LATEST_PRODUCTS.ranged_by
    incoming = materialize(
        get_latest_records(records, key).withColumn("batch", F.lit(number))
    )
    candidates = draft.matching(LATEST_PRODUCTS, incoming.select(key)).unionByName(
        incoming
    )
    upserts = materialize(
        get_latest_records(candidates, key).filter(F.col("batch") == number)
    )
    draft.replace(LATEST_PRODUCTS, upserts, upserts.select(key))
    merge_products(draft, upserts)


def start_product_feed(
    inbox: str, mart: Mart, interval: str | None = None
) -> StreamingQuery:
    """Upsert the product dimension from incoming CSV records.

    The latest record per product is stored separately, so a stale record never overwrites it.
    """
    records = parse_valid_records(
        read_inbox(mart.spark, "landed_records", inbox), "products"
    )
    return start_feed(mart, DIM_PRODUCT.name, records, _merge_latest_products, interval)


def _update_customer_history(draft: Draft, landed: DataFrame, _: int) -> None:
    draft.append(CUSTOMER_ROWS_SEEN, deduplicate_per_run(landed, "customer_id"))
    incoming = draft.scan(CUSTOMER_ROWS_SEEN, draft.written(CUSTOMER_ROWS_SEEN))
    key = CUSTOMER_HISTORY.key
    customer_ids = incoming.select("customer_id")
    affected_rows = draft.matching(CUSTOMER_ROWS_SEEN, customer_ids)
    versions = build_history(landed_sightings(affected_rows), key, CUSTOMER_ATTRIBUTES)
    existing = draft.matching(CUSTOMER_HISTORY, customer_ids.toDF(key))
    surrogate_keys = existing.select(key, "start_date", CUSTOMER_HISTORY.surrogate)
    versions = materialize(versions.join(surrogate_keys, [key, "start_date"], "left"))
    changed_keys = materialize(
        compute_net_changes(existing, versions).select(key).distinct()
    )
    draft.replace(
        CUSTOMER_HISTORY, versions.join(changed_keys, key, "left_semi"), changed_keys
    )


def start_customer_feed(
    inbox: str, mart: Mart, interval: str | None = None
) -> StreamingQuery:
    """Maintain the SCD Type 2 customer history from incoming extract rows.

    A late row may split or merge past versions, so processed rows are retained and each batch
    rebuilds the history of only its own customers. Remaining versions keep their surrogate keys.
    """
    customers = read_inbox(mart.spark, "landed_customers", inbox)
    return start_feed(
        mart, CUSTOMER_HISTORY.name, customers, _update_customer_history, interval
    )


def _stage_latest_headers(draft: Draft, landed: DataFrame, _: int) -> None:
    valid_rows = materialize(landed.filter(F.isnotnull("order_id")).distinct())
    seen_ids = draft.matching(HEADER_ROWS_SEEN, valid_rows.select("row_id"))
    new_rows = materialize(valid_rows.join(seen_ids, "row_id", "left_anti"))
    draft.append(HEADER_ROWS_SEEN, new_rows)
    incoming = normalize(
        get_latest_records(new_rows, "order_id", versions=F.count("*")), HEADERS_SCHEMA
    )
    order_ids = new_rows.select("order_id").distinct()
    candidates = draft.matching(STG_LATEST_HEADERS, order_ids).unionByName(incoming)
    latest = get_latest_records(candidates, "order_id", versions=F.sum("versions"))
    draft.replace(STG_LATEST_HEADERS, latest, order_ids)


def start_header_feed(
    inbox: str, mart: Mart, interval: str | None = None
) -> StreamingQuery:
    """Normalize incoming raw headers and stage the latest version of each order.

    ``versions`` counts an order's distinct rows. All processed row IDs are retained for
    deduplication, so a row is counted only once no matter how late a duplicate arrives.
    """
    headers = read_inbox(mart.spark, "landed_headers", inbox)
    return start_feed(
        mart, STG_LATEST_HEADERS.name, headers, _stage_latest_headers, interval
    )
