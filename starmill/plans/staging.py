"""Staging: typed copies of the orders and lines that a run processes."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.datatypes import BIGINT, TEXT, TIME, schema_of
from starmill.functions.dates import utc
from starmill.mart.model import STG_SALES_ORDER_ITEMS, STG_SALES_ORDERS, Table
from starmill.mart.store import Draft, ValueRange
from starmill.operators.normalize import zero_fill
from starmill.parallel import run_together
from starmill.sources.csv_files import read_csv, write_csv
from starmill.sources.landed import normalize_headers
from starmill.sources.records import get_rejected_records, parse_valid_records
from starmill.sources.schemas import HEADERS_SCHEMA, ITEMS_SCHEMA, LANDING_SCHEMA

_RUN_PARTITION_EXPR = "unix_micros(run_ts)"

STG_LANDED_HEADERS = Table(
    "stg_landed_headers",
    schema_of(LANDING_SCHEMA, HEADERS_SCHEMA),
    partition=_RUN_PARTITION_EXPR,
)
STG_LANDED_ITEMS = Table(
    "stg_landed_items",
    schema_of(LANDING_SCHEMA, ITEMS_SCHEMA),
    partition=_RUN_PARTITION_EXPR,
)
QUARANTINE = Table(
    "quarantine",
    schema_of(row_id=BIGINT, run_ts=TIME, file_name=TEXT, csv_text=TEXT, reason=TEXT),
)

_ID_COLUMNS = [
    column.name
    for column in (*HEADERS_SCHEMA, *ITEMS_SCHEMA)
    if column.dataType == BIGINT
]


@dataclass(frozen=True)
class StagedOrders:
    """The staged orders of one run, with the metrics collected during the write."""

    rows: DataFrame
    count: int
    ids: ValueRange
    latest_date: datetime | None


@dataclass(frozen=True)
class Batch:
    """The staged orders and lines of one run, plus any other materialized extracts."""

    orders: StagedOrders
    items: DataFrame
    item_count: int
    extracts: dict[str, DataFrame] = field(default_factory=dict)

    @property
    def counts(self) -> dict[str, int]:
        """The row counts by extract name."""
        return {"headers": self.orders.count, "items": self.item_count}


def stage_orders(
    draft: Draft, headers: DataFrame, zero_fill_ids: bool = False
) -> StagedOrders:
    """Overwrite the staged orders with ``headers``. ``zero_fill_ids`` stages missing ids as 0."""
    metrics = draft.overwrite(
        STG_SALES_ORDERS,
        zero_fill(headers, _ID_COLUMNS) if zero_fill_ids else headers,
        low=F.min("order_id"),
        high=F.max("order_id"),
        latest=F.max("order_date").cast(TEXT),
    )
    return StagedOrders(
        rows=draft.read(STG_SALES_ORDERS),
        count=metrics["rows"],
        ids=(metrics["low"], metrics["high"]),
        latest_date=metrics["latest"] and utc(metrics["latest"]),
    )


def stage_items(
    draft: Draft, orders: StagedOrders, lines: DataFrame, zero_fill_ids: bool = False
) -> Batch:
    """Overwrite the staged lines with the rows of ``lines`` that belong to ``orders``.

    The scan is filtered to the orders' id range. If ids increase over time, this lets a small
    batch skip nearly all of the largest source table.
    """
    headers = orders.rows.select("order_id", *STG_SALES_ORDER_ITEMS.bookkeeping)
    items = lines.filter(F.col("order_id").between(*orders.ids)).join(
        headers, "order_id"
    )
    metrics = draft.overwrite(
        STG_SALES_ORDER_ITEMS, zero_fill(items, _ID_COLUMNS) if zero_fill_ids else items
    )
    return Batch(orders, draft.read(STG_SALES_ORDER_ITEMS), metrics["rows"])


def new_extract_folder(draft: Draft) -> str:
    """Return a unique path under the mart for one run's CSV files, named after its release."""
    return draft.mart.path("extracts", f"{draft.number:010d}-{uuid4().hex[:8]}")


def quarantine(draft: Draft, landed_records: DataFrame) -> None:
    """Quarantine rejected records with their reasons, skipping any already quarantined."""
    existing_ids = draft.read(QUARANTINE).select("row_id")
    draft.append(
        QUARANTINE,
        get_rejected_records(landed_records).join(existing_ids, "row_id", "left_anti"),
    )


def _get_run_partitions(landed_df: DataFrame) -> list[int]:
    """Return the partition value of every run in ``landed_df``, even runs with no valid rows."""
    return [
        partition
        for (partition,) in landed_df.selectExpr(_RUN_PARTITION_EXPR)
        .distinct()
        .collect()
    ]


def stage_landed_headers(draft: Draft, landed_headers: DataFrame) -> None:
    """Normalise raw headers and stage them via CSV, overwriting their run partitions."""
    folder = new_extract_folder(draft)
    schema = STG_LANDED_HEADERS.schema
    write_csv(normalize_headers(landed_headers).select(*schema.names), folder)
    headers = read_csv(draft.mart.spark, folder, schema)
    draft.overwrite(STG_LANDED_HEADERS, headers, _get_run_partitions(landed_headers))


def stage_landed_items(draft: Draft, landed_records: DataFrame) -> None:
    """Stage valid order lines, overwriting their run partitions, and quarantine invalid ones."""
    records = landed_records.filter(F.col("file_name") == "items")
    items = parse_valid_records(records, "items").distinct()
    run_together(
        draft.mart.spark,
        {
            "usable": lambda: draft.overwrite(
                STG_LANDED_ITEMS, items, _get_run_partitions(records)
            ),
            "rejected": lambda: quarantine(draft, records),
        },
    )
