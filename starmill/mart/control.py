"""Track each process's watermark, row counts and last run status in the control table."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import functions as F

from starmill.datatypes import TEXT
from starmill.functions.dates import utc
from starmill.mart.model import CONTROL_LOADS
from starmill.mart.store import Draft, Mart, Release

log = logging.getLogger(__name__)

SALES_PROCESS = "internet_reseller_etl"

# Default for a process that has no stored watermark yet.
INITIAL_WATERMARK = utc("2000-01-01")


def last_run(release: Release, process: str = SALES_PROCESS) -> datetime | None:
    """Return the latest order date loaded by the process, or None if it has loaded no orders."""
    if not release.folders(CONTROL_LOADS):
        return None
    process_df = release.read(CONTROL_LOADS).filter(F.col("process_name") == process)
    row = process_df.select(F.col("last_run").cast(TEXT)).first()
    return utc(row[0]) if row and row[0] else None


def watermark(release: Release, process: str = SALES_PROCESS) -> datetime:
    """Return the order date from which the process's next incremental load starts."""
    return max(last_run(release, process) or INITIAL_WATERMARK, INITIAL_WATERMARK)


def _upsert_control_row(draft: Draft, process: str, **values: object) -> None:
    """Upsert the process's row. Unspecified columns are preserved on update and null on insert."""
    df = draft.read(CONTROL_LOADS)
    is_match = F.col(CONTROL_LOADS.key).eqNullSafe(process)
    updates = {
        name: F.lit(value).cast(CONTROL_LOADS.schema[name].dataType)
        for name, value in {CONTROL_LOADS.key: process, **values}.items()
    }
    # A global aggregate returns one row even if the process has no control row yet.
    current = df.filter(is_match).agg(
        *(F.first(name).alias(name) for name in df.columns)
    )
    draft.overwrite(
        CONTROL_LOADS, df.filter(~is_match).unionByName(current.withColumns(updates))
    )


def record_success(
    draft: Draft,
    process: str,
    latest_order: datetime | None,
    rows_extracted: int,
    rows_loaded: int,
) -> None:
    """Write an OK status to the draft so that the watermark commits atomically with the data.

    The watermark never decreases, and is unchanged if the run found no orders.
    """
    _upsert_control_row(
        draft,
        process,
        last_run=max(
            filter(None, (last_run(draft, process), latest_order)), default=None
        ),
        rows_extracted=rows_extracted,
        rows_loaded=rows_loaded,
        last_status="OK",
        last_message=f"Loaded {rows_loaded} rows",
    )


def record_failure(mart: Mart, process: str, message: str) -> None:
    """Publish an ERROR status on top of the latest release, leaving the watermark unchanged."""
    draft = mart.draft()
    _upsert_control_row(
        draft,
        process,
        rows_extracted=0,
        rows_loaded=0,
        last_status="ERROR",
        last_message=message,
    )
    draft.publish()


@contextmanager
def recording_failure(mart: Mart, process: str) -> Iterator[None]:
    """Record any exception from the enclosed block in the control table, then re-raise it."""
    try:
        yield
    except Exception as error:
        log.error("%s failed: %s", process, error)
        try:
            record_failure(mart, process, str(error))
        except Exception:
            log.exception("Could not record the failure of %s", process)
        raise


def clear_watermark(mart: Mart, process: str = SALES_PROCESS) -> None:
    """Delete the process's control row to force a full reload on its next run."""
    draft = mart.draft()
    remaining_df = draft.read(CONTROL_LOADS).filter(F.col("process_name") != process)
    draft.overwrite(CONTROL_LOADS, remaining_df)
    draft.publish()
