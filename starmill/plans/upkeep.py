"""Mart maintenance: roll back a bad run, compact small files, find unreferenced folders."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from starmill import files
from starmill.mart.model import Table
from starmill.mart.store import Mart, Release, StoredTable


def restore(mart: Mart, release_number: int) -> Release:
    """Republish the tables of an earlier release, including its watermark. No data is copied.

    Surrogate keys assigned since that release are never reused. Feeds never redeliver a batch, so
    a release that predates a feed's latest batch is rejected: that batch would be lost.
    """
    target_release = mart.release(release_number)
    draft = mart.draft()
    if stale_feeds := [
        feed
        for feed, last_batch in draft.batches.items()
        if target_release.batches.get(feed) != last_batch
    ]:
        raise ValueError(
            f"Release {release_number} lacks batches of the feeds {', '.join(stale_feeds)}"
        )
    for name, current_table in draft.base.tables.items():
        restored_table = target_release.tables.get(
            name, StoredTable(current_table.columns)
        )
        draft.tables[name] = replace(restored_table, last_key=current_table.last_key)
    return draft.publish()


def compact(
    mart: Mart, table: Table, partitions: Iterable[object] | None = None
) -> Release:
    """Compact small files by rewriting the whole table or only the given partitions."""
    draft = mart.draft()
    partitions = None if partitions is None else list(partitions)
    df = draft.read(table, partitions)
    draft.overwrite(table, df if table.cluster else df.hint("rebalance"), partitions)
    return draft.publish()


def find_unreferenced_folders(mart: Mart, keep: int) -> list[str]:
    """Return the data folders not referenced by any of the last ``keep`` releases.

    Nothing is deleted. Don't call this while a run is writing, as its folders would be listed too.
    """
    if keep < 1:
        raise ValueError("The latest release must be kept")
    latest_number = mart.latest().number
    referenced_folders = {
        (name, folder.partition("/")[0])
        for release_number in range(latest_number, max(latest_number - keep, 0), -1)
        for name, stored_table in mart.release(release_number).tables.items()
        for folder in stored_table.folders
    }
    return [
        mart.path("tables", name, write_id)
        for name in files.list_names(mart.spark, mart.path("tables"))
        for write_id in files.list_names(mart.spark, mart.path("tables", name))
        if (name, write_id) not in referenced_folders
    ]
