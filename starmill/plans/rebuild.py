"""Maintain the mart from landed extracts alone, without access to the order-entry system."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from starmill.mart import control
from starmill.mart.model import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_RESELLER,
    DIM_SALESPERSON,
    MART_TABLES,
    Table,
)
from starmill.mart.store import Draft, Mart
from starmill.parallel import run_together
from starmill.plans import dimensions
from starmill.plans.dimensions import MergeCounts
from starmill.plans.load import LoadReport, finish_run, load_facts
from starmill.plans.staging import Batch, quarantine, stage_items, stage_orders
from starmill.scratch import scratch_scope
from starmill.sources.landed import (
    get_latest_records,
    get_latest_headers,
    get_latest_items,
)
from starmill.sources.records import parse_valid_records
from starmill.sources.schemas import RECORD_KEYS
from starmill.sources.tables import Source

# Landed extracts may be incomplete, so they must not advance the watermark of the source load.
LANDED_PROCESS = "landed_rebuild"

# The landed file name and merge function for each SCD Type 1 dimension.
RECORD_FEEDS = {
    DIM_PRODUCT: ("products", dimensions.merge_products),
    DIM_RESELLER: ("resellers", dimensions.merge_resellers),
    DIM_SALESPERSON: ("salespersons", dimensions.merge_salespersons),
}


def merge_landed_records(
    draft: Draft, dimension: Table, landed_records: DataFrame
) -> MergeCounts:
    """Merge any number of landed runs into an SCD Type 1 dimension.

    Only the latest record per key is merged, which is equivalent to applying the runs in order.
    """
    file_name, merge = RECORD_FEEDS[dimension]
    return merge(
        draft,
        get_latest_records(
            parse_valid_records(landed_records, file_name), RECORD_KEYS[file_name]
        ),
    )


@scratch_scope()
def load_landed(
    landed: Source, mart: Mart, run_ts: datetime, process: str = LANDED_PROCESS
) -> LoadReport:
    """Load all landed runs into the mart and publish it.

    Each order uses its latest header and its latest set of lines, customers are loaded with their
    full history, and invalid records go to the quarantine table.
    """
    mart.create_missing(MART_TABLES)
    with control.recording_failure(mart, process):
        draft, landed = mart.draft(), landed.reopened()
        records = landed.table("landed_records")

        def stage_batch() -> Batch:
            orders = stage_orders(
                draft, get_latest_headers(landed.table("landed_headers"))
            )
            return stage_items(draft, orders, get_latest_items(records))

        customer_snapshots = dimensions.landed_sightings(
            landed.table("landed_customers")
        )
        merge_tasks = {
            DIM_CUSTOMER.name: partial(
                dimensions.merge_customers, draft, customer_snapshots
            ),
            **{
                table.name: partial(merge_landed_records, draft, table, records)
                for table in RECORD_FEEDS
            },
        }
        results = run_together(
            mart.spark,
            {
                "batch": stage_batch,
                "merged": partial(run_together, mart.spark, merge_tasks),
                "quarantine": partial(quarantine, draft, records),
            },
        )
        batch = results["batch"]
        merged = results["merged"]
        merged[DIM_DATE.name] = dimensions.merge_dates(draft, batch.orders.rows)
        loaded = load_facts(draft, batch, run_ts)
        finish_run(draft, process, batch, batch.counts, loaded)
        return LoadReport(draft.publish(), batch.counts, merged, loaded)
