"""File-based transfer for when no single cluster can access both the source and the mart.

One cluster exports the six extracts as CSV; the other loads the mart from those files alone.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial
from string import Formatter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill.functions.cells import render
from starmill.functions.dates import utc
from starmill.mart import control
from starmill.mart.model import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_RESELLER,
    DIM_SALESPERSON,
    MART_TABLES,
)
from starmill.mart.store import Mart
from starmill.operators.dedupe import deduplicate_by_key
from starmill.operators.normalize import normalize
from starmill.parallel import run_together
from starmill.plans import extracts
from starmill.plans.dimensions import merge_extract
from starmill.plans.load import LoadReport, finish_run, load_facts
from starmill.plans.staging import stage_items, stage_orders
from starmill.scratch import materialize, scratch_scope
from starmill.sources.csv_files import read_csv, write_csv
from starmill.sources.schemas import EXTRACT_SCHEMAS, ORDER_ENTRY_TABLES
from starmill.sources.tables import Source


@scratch_scope()
def write_extracts(source: Source, folder: str, cutoff: datetime) -> dict[str, int]:
    """Export orders dated from ``cutoff`` and their related records, and return the row counts."""
    source = source.reopened().dated(cutoff)
    orders = materialize(extracts.order_headers(source), compression="zstd")
    items = extracts.order_items(extracts.source_lines(source), orders)
    return extracts.export_all(
        source, orders, materialize(items, compression="zstd"), folder
    )


def build_custom_extract(source: Source, query: str, cutoff: datetime) -> DataFrame:
    """Return the result of a custom query. See :func:`write_own_extract` for the syntax."""
    tables = {
        name: source.table(name) for _, name, _, _ in Formatter().parse(query) if name
    }
    return source.spark.sql(query, {"cutoff": utc(cutoff)}, **tables)


@scratch_scope()
def write_own_extract(
    source: Source,
    query: str,
    folder: str,
    cutoff: datetime,
    types: StructType | None = None,
    free_form_times: bool = False,
) -> int:
    """Export the result of a Spark SQL query as a CSV extract and return its row count.

    The query references input tables in braces, as in ``FROM {order_headers}``, escapes literal
    braces by doubling them, and may use the ``:cutoff`` parameter. The columns in ``types`` are
    normalised and formatted for bulk loading.
    """
    df = build_custom_extract(source.reopened(), query, cutoff)
    schema = StructType([column for column in types or () if column.name in df.columns])
    formatted_columns = {
        column.name: render(F.col(column.name), column.dataType) for column in schema
    }
    return write_csv(
        normalize(df, schema, free_form_times).withColumns(formatted_columns), folder
    )


@scratch_scope()
def copy_source(source: Source, folder: str) -> None:
    """Write the order-entry tables as flat Parquet tables for the built-in jobs to read."""
    source = source.reopened()
    for name in ORDER_ENTRY_TABLES:
        source.table(name).write.parquet(f"{folder}/{name}.parquet")


@scratch_scope()
def load_extracts(
    folder: str, mart: Mart, run_ts: datetime, process: str = control.SALES_PROCESS
) -> LoadReport:
    """Load one set of extracts into the mart, with the same result as a load from the source."""

    def read_extract(name: str) -> DataFrame:
        return read_csv(mart.spark, f"{folder}/{name}", EXTRACT_SCHEMAS[name])

    mart.create_missing(MART_TABLES)
    with control.recording_failure(mart, process):
        draft = mart.draft()
        batch = stage_items(
            draft, stage_orders(draft, read_extract("headers")), read_extract("items")
        )
        dimension_extracts = {
            DIM_CUSTOMER: deduplicate_by_key(read_extract("customers"), "customer_id"),
            DIM_PRODUCT: read_extract("products"),
            DIM_RESELLER: deduplicate_by_key(read_extract("resellers"), "store_id"),
            DIM_SALESPERSON: read_extract("salespersons"),
            DIM_DATE: batch.orders.rows,
        }
        merge_tasks = {
            table.name: partial(merge_extract, draft, table, df, run_ts)
            for table, df in dimension_extracts.items()
        }
        merged = run_together(mart.spark, merge_tasks)
        loaded = load_facts(draft, batch, run_ts)
        extracted = run_together(
            mart.spark, {name: read_extract(name).count for name in EXTRACT_SCHEMAS}
        )
        finish_run(draft, process, batch, extracted, loaded)
        return LoadReport(draft.publish(), extracted, merged, loaded, folder)
