"""The sales load pipeline: extract, stage, merge dimensions, load facts, validate, publish."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from starmill.functions.dates import utc
from starmill.mart import control
from starmill.mart.constraints import enforce
from starmill.mart.model import (
    CHANNELS,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_RESELLER,
    DIM_SALESPERSON,
    DIMENSIONS,
    MART_TABLES,
    Channel,
    Table,
)
from starmill.mart.store import Draft, Mart, Release
from starmill.operators.dedupe import deduplicate_by_key
from starmill.parallel import run_together
from starmill.plans import extracts
from starmill.plans.dimensions import MergeCounts, merge_extract
from starmill.plans.facts import load_fact
from starmill.plans.staging import Batch, new_extract_folder, stage_items, stage_orders
from starmill.scratch import materialize, scratch_scope
from starmill.sources.tables import Source

log = logging.getLogger(__name__)

# An order dated this long after the run is probably a data entry error.
_POSTDATED_THRESHOLD = timedelta(days=31)


@dataclass(frozen=True)
class LoadOptions:
    """Configuration for a load. The defaults refresh the whole mart.

    Attributes:
        process: Name of the control row that holds the watermark and run status.
        lookback: How far before the watermark to start, to pick up late-arriving orders.
        export_csv: Whether to write the six extracts as CSV. If not, only the staged headers and
            lines count as extracted.
        zero_fill: Whether to stage missing ids as 0. Every order then has a store and counts as a
            reseller sale, so this is only for comparing with marts that were loaded that way.
        dimensions: The dimensions to refresh. The others are used as is for key lookups.
        channels: The channels whose facts to load.
    """

    process: str = control.SALES_PROCESS
    lookback: timedelta = timedelta(0)
    export_csv: bool = True
    zero_fill: bool = False
    dimensions: tuple[Table, ...] = DIMENSIONS
    channels: tuple[Channel, ...] = CHANNELS


WHOLE_MART = LoadOptions()
# For marts whose other dimensions are loaded by another process.
FACTS_ONLY = LoadOptions(export_csv=False, dimensions=(DIM_DATE,))


@dataclass(frozen=True)
class LoadReport:
    """The release a run published, with row counts by extract, dimension and fact table."""

    release: Release
    extracted: dict[str, int]
    merged: dict[str, MergeCounts]
    loaded: dict[str, int]
    extract_folder: str | None = None


def stage_and_merge_dimensions(
    draft: Draft,
    source: Source,
    headers: DataFrame,
    run_ts: datetime,
    options: LoadOptions,
) -> tuple[Batch, dict[str, MergeCounts]]:
    """Stage ``headers`` and their source lines, and merge the dimension members they reference.

    Only the product merge depends on the lines; the other merges run while the lines are staged.
    """
    staged_orders = stage_orders(draft, headers, options.zero_fill)
    orders = staged_orders.rows
    merged = {table.name: MergeCounts(0) for table in options.dimensions}
    materialized_extracts = {}

    def materialize_for_export(name: str, df: DataFrame) -> DataFrame:
        """Materialize an extract for reuse if the CSV export is enabled."""
        return (
            materialized_extracts.setdefault(name, materialize(df))
            if options.export_csv
            else df
        )

    def refresh_dimension(dimension: Table, extractor: Callable[[], DataFrame]) -> None:
        if staged_orders.count and dimension in options.dimensions:
            merged[dimension.name] = merge_extract(
                draft, dimension, extractor(), run_ts
            )

    def stage_items_and_merge_products() -> Batch:
        batch = stage_items(
            draft, staged_orders, extracts.source_lines(source), options.zero_fill
        )
        refresh_dimension(
            DIM_PRODUCT,
            lambda: materialize_for_export(
                "products", extracts.products(source, batch.items)
            ),
        )
        return batch

    extractors = {
        DIM_CUSTOMER: lambda: extracts.customer_profiles(source, orders),
        DIM_RESELLER: lambda: deduplicate_by_key(
            materialize_for_export("resellers", extracts.resellers(source, orders)),
            "store_id",
        ),
        DIM_SALESPERSON: lambda: materialize_for_export(
            "salespersons", extracts.salespersons(source, orders)
        ),
        DIM_DATE: lambda: orders,
    }
    tasks = {
        table.name: partial(refresh_dimension, table, extractor)
        for table, extractor in extractors.items()
    }
    batch = run_together(
        source.spark, {**tasks, "batch": stage_items_and_merge_products}
    )["batch"]
    return replace(batch, extracts=materialized_extracts), merged


def load_facts(
    draft: Draft, batch: Batch, run_ts: datetime, channels: Iterable[Channel] = CHANNELS
) -> dict[str, int]:
    """Replace the batch's orders in each channel's fact table and return insert counts by table."""
    if not batch.orders.count:
        return {channel.fact.name: 0 for channel in channels}
    return run_together(
        draft.mart.spark,
        {
            channel.fact.name: partial(load_fact, draft, channel, batch, run_ts)
            for channel in channels
        },
    )


def finish_run(
    draft: Draft,
    process: str,
    batch: Batch,
    extracted: dict[str, int],
    loaded: dict[str, int],
) -> None:
    """Prepare the draft for publishing: enforce key constraints and write an OK control row."""
    run_metrics = (
        batch.orders.latest_date,
        sum(extracted.values()),
        sum(loaded.values()),
    )
    run_together(
        draft.mart.spark,
        {
            "check": partial(enforce, draft, members_kept=True),
            "control": partial(control.record_success, draft, process, *run_metrics),
        },
    )
    log.info("%s: extracted %s, loaded %s", process, extracted, loaded)


def _log_step(step: str) -> None:
    log.info("Starting step: %s", step)


@scratch_scope()
def load_mart(
    source: Source,
    mart: Mart,
    run_ts: datetime,
    cutoff: datetime | None = None,
    options: LoadOptions = WHOLE_MART,
    before_step: Callable[[str], None] = _log_step,
) -> LoadReport:
    """Load orders dated from ``cutoff`` (by default, the stored watermark) into the mart.

    Missing tables are created. Reloaded orders replace their existing rows, so a run is safe to
    repeat or restart. On failure, readers keep seeing the last good state, the control row is set
    to ERROR, and the exception propagates to the caller.

    Args:
        run_ts: The timestamp recorded on new fact rows and customer versions.
        before_step: Called with ``dimensions``, ``facts`` and ``publishing`` as each step begins.
            It may raise to abort the run.
    """
    mart.create_missing(MART_TABLES)
    with control.recording_failure(mart, options.process):
        draft = mart.draft()
        since = cutoff or control.watermark(draft, options.process) - options.lookback
        source = source.reopened().dated(since)

        before_step("dimensions")
        headers = extracts.order_headers(source)
        batch, merged = stage_and_merge_dimensions(
            draft, source, headers, run_ts, options
        )
        if (latest_date := batch.orders.latest_date) and latest_date > utc(
            run_ts
        ) + _POSTDATED_THRESHOLD:
            log.warning(
                "An order is dated %s. Later runs will skip all orders before it.",
                latest_date,
            )

        before_step("facts")
        tasks = {"facts": partial(load_facts, draft, batch, run_ts, options.channels)}
        folder = new_extract_folder(draft) if options.export_csv else None
        if folder:
            export = partial(extracts.export_all, **batch.extracts)
            tasks["export"] = partial(
                export, source, batch.orders.rows, batch.items, folder
            )
        results = run_together(mart.spark, tasks)
        extracted = results.get("export", batch.counts)
        loaded = results["facts"]

        before_step("publishing")
        finish_run(draft, options.process, batch, extracted, loaded)
        return LoadReport(draft.publish(), extracted, merged, loaded, folder)
