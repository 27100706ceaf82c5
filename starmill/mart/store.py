"""Atomically publish multiple Parquet tables.

Plain Parquet supports neither updates nor transactions, so data is always written to new folders,
and a small numbered manifest lists the folders that make up each table::

    <root>/tables/<table>/<write id>/[part=<value>/]*.parquet
    <root>/releases/<number>.json

Creating the manifest is the commit point. A run that fails before then exposes no partial
writes to readers, and every earlier release stays readable.
"""

from __future__ import annotations

import dataclasses
import json
import logging
import posixpath
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill import files
from starmill.mart.model import Table
from starmill.operators.combine import union_all
from starmill.operators.ordering import with_unique_ids
from starmill.scratch import measure, create_scratch_folder
from starmill.session import configure

log = logging.getLogger(__name__)

_PARTITION = "part"

# The (min, max) of a set of values; both are null if the set is empty.
ValueRange = tuple[Any, Any]


class StaleDraftError(RuntimeError):
    """A concurrent run published first. Retry from the latest release."""


@dataclass(frozen=True)
class StoredTable:
    """Table metadata stored in a release manifest.

    Attributes:
        columns: The data type of each column.
        folders: The folders containing the table's data files.
        superseded: Files in those folders that were rewritten and are excluded from reads.
        last_key: The highest surrogate key ever assigned.
        spans: The min and max of the table's ``ranged_by`` column per folder, where known.
    """

    columns: dict[str, str]
    folders: list[str] = field(default_factory=list)
    superseded: list[str] = field(default_factory=list)
    last_key: int = 0
    spans: dict[str, list[int]] = field(default_factory=dict)


def _relative_file_path_sql(table: Table) -> str:
    """Return a SQL expression for a row's file path, relative to the table folder."""
    return f"substring_index(_metadata.file_path, '/', {-3 if table.partition else -2})"


def _file_names(df: DataFrame) -> list[str]:
    return [row.file for row in df.select("file").distinct().collect()]


def _count_rows_per_file(df: DataFrame) -> dict[str, int]:
    return dict(df.groupBy("file").count().collect())


@dataclass
class Release:
    """A consistent snapshot of all tables.

    ``batches`` maps each feed to the number of the last batch included in the snapshot.
    """

    mart: Mart
    number: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    def stored(self, table: Table) -> StoredTable:
        """Return the metadata for ``table``, treating it as empty if it hasn't been created."""
        declared_types = {
            column.name: column.dataType.simpleString() for column in table.schema
        }
        return self.tables.get(table.name, StoredTable(declared_types))

    def folders(
        self, table: Table, partitions: Iterable[object] | None = None
    ) -> list[str]:
        """List the table's folders, optionally filtered to the given partition values."""
        folders = self.stored(table).folders
        if partitions is None:
            return folders
        partition_names = {f"{_PARTITION}={value}".lower() for value in partitions}
        return [
            folder
            for folder in folders
            if posixpath.basename(folder) in partition_names
        ]

    def _open(self, table: Table, relative_paths: Collection[str]) -> DataFrame:
        """Read the given folders and files of ``table`` using its stored schema."""
        spark = self.mart.spark
        columns = self.stored(table).columns
        if not relative_paths:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
            )
            return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
        paths = (
            self.mart.path("tables", table.name, path)
            for path in sorted(relative_paths)
        )
        return spark.read.schema(schema).parquet(*paths)

    def _files_in(self, table: Table, folder: str) -> set[str]:
        names = files.list_names(
            self.mart.spark, self.mart.path("tables", table.name, folder)
        )
        return {f"{folder}/{name}" for name in names}

    def scan(self, table: Table, folders: Collection[str]) -> DataFrame:
        """Read the given folders of ``table``, skipping superseded files."""
        superseded = set(self.stored(table).superseded)
        paths = set(folders)
        for folder in paths & set(map(posixpath.dirname, superseded)):
            paths.remove(folder)
            paths |= self._files_in(table, folder) - superseded
        return self._open(table, paths)

    def scan_files(self, table: Table, paths: Collection[str]) -> DataFrame:
        """Read the given files of ``table``, using a folder's path if all its files are listed."""
        paths = set(paths)
        for folder in set(map(posixpath.dirname, paths)):
            if (folder_files := self._files_in(table, folder)) <= paths:
                paths -= folder_files
                paths.add(folder)
        return self._open(table, paths)

    def _located(
        self,
        table: Table,
        keys: DataFrame,
        key_range: ValueRange | None,
        partitions: Iterable[object] | None,
    ) -> DataFrame | None:
        """Return the :meth:`matching` rows with their ``file``, or None if no folder can match."""
        (key,), folders = keys.columns, self.folders(table, partitions)
        if not folders:
            return None
        min_key, max_key = key_range or keys.agg(F.min(key), F.max(key)).first()
        if min_key is None:
            return None
        ranges = self.stored(table).spans if key == table.ranged_by else {}
        pruned = {
            name
            for name, (low, high) in ranges.items()
            if high < min_key or low > max_key
        }
        if not (candidate_folders := set(folders) - pruned):
            return None
        rows = self.scan(table, candidate_folders).filter(
            F.col(key).between(min_key, max_key)
        )
        return rows.withColumn("file", F.expr(_relative_file_path_sql(table))).join(
            keys, key, "left_semi"
        )

    def matching(
        self,
        table: Table,
        keys: DataFrame,
        key_range: ValueRange | None = None,
        partitions: Iterable[object] | None = None,
    ) -> DataFrame:
        """Return the rows whose key appears in the single-column DataFrame ``keys``.

        Only folders and row groups that overlap ``key_range`` are read. If omitted, the range is
        computed from ``keys``. If ``keys`` is materialized and small, Spark broadcasts it, so
        unmatched table rows are not shuffled.
        """
        rows = self._located(table, keys, key_range, partitions)
        return (
            self.scan(table, [])
            if rows is None
            else rows.select(*self.stored(table).columns)
        )

    def read(
        self, table: Table, partitions: Iterable[object] | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to the given partition values."""
        return self.scan(table, self.folders(table, partitions))

    def current_members(self, dimension: Table) -> DataFrame:
        """Return one row per natural key, using the current version for SCD Type 2 dimensions."""
        return self.read(dimension, [True] if dimension.keeps_history else None)

    def unshared_rows(self, table: Table, other: Release) -> DataFrame:
        """Read the files not shared with ``other``; only their rows can differ between releases."""
        metadata = self.stored(table)
        other_metadata = other.stored(table)
        shared = set(metadata.folders) & set(other_metadata.folders)
        outdated = [
            path
            for path in other_metadata.superseded
            if posixpath.dirname(path) in shared
        ]
        unshared_folder_rows = self.scan(table, sorted(set(metadata.folders) - shared))
        return unshared_folder_rows.unionByName(self.scan_files(table, outdated))


class Draft(Release):
    """An uncommitted release whose writes are visible only to itself until published.

    Different tables may be written concurrently. Rows with a null or missing surrogate key are
    assigned one. Each write returns metrics collected during the write: ``rows``, ``new_keys`` if
    the table has a surrogate key, and any additional aggregates passed as ``metrics``.
    """

    def __init__(self, base: Release):
        super().__init__(
            base.mart, base.number + 1, dict(base.tables), dict(base.batches)
        )
        self.base = base

    def append(
        self, table: Table, rows: DataFrame, **metrics: Column
    ) -> dict[str, Any]:
        """Append ``rows`` to the table."""
        metadata = self.stored(table)
        write_id = uuid4().hex
        path = self.mart.path("tables", table.name, write_id)
        if table.ranged_by:
            metrics |= {
                "span_low": F.min(table.ranged_by),
                "span_high": F.max(table.ranged_by),
            }
        stats = _write_parquet(table, metadata, rows, path, **metrics)
        if table.partition:
            new_folders = [
                f"{write_id}/{name}" for name in files.list_names(self.mart.spark, path)
            ]
        else:
            new_folders = [write_id] if stats["rows"] else []
        last_key = max(metadata.last_key, stats.pop("last_key", None) or 0)
        write_range = stats.pop("span_low", None), stats.pop("span_high", None)
        ranges = metadata.spans | self._folder_spans(table, new_folders, write_range)
        self._record(
            table,
            folders=metadata.folders + new_folders,
            last_key=last_key,
            spans=ranges,
        )
        return stats

    def _folder_spans(
        self, table: Table, folders: list[str], write_range: ValueRange
    ) -> dict[str, list[int]]:
        """Compute min/max statistics for each folder of a write, given its overall range."""
        if write_range[0] is None:
            return {}
        if len(folders) == 1:
            return {folders[0]: list(write_range)}
        folder = F.expr(f"substring_index({_relative_file_path_sql(table)}, '/', 2)")
        non_null_rows = self.scan(table, folders).filter(F.isnotnull(table.ranged_by))
        ranges = non_null_rows.groupBy(folder).agg(
            F.min(table.ranged_by), F.max(table.ranged_by)
        )
        return {name: bounds for name, *bounds in ranges.collect()}

    def overwrite(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Iterable[object] | None = None,
        **metrics: Column,
    ) -> dict[str, Any]:
        """Overwrite the whole table, or only the given partitions, with ``rows``."""
        old_folders = self.folders(table, partitions)
        stats = self.append(table, rows, **metrics)
        self._retire_folders(table, old_folders)
        return stats

    def revise(
        self,
        table: Table,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        key_range: ValueRange | None = None,
        partitions: Iterable[object] | None = None,
    ) -> dict[str, Any]:
        """Rewrite only the files with rows :meth:`matching` the single-column DataFrame ``keys``.

        ``transform`` receives all rows in those files and returns their replacement rows.
        """
        matches = self._located(table, keys, key_range, partitions)
        matched_files = [] if matches is None else _file_names(matches)
        return self._rewrite(
            table, matched_files, transform(self.scan_files(table, matched_files))
        )

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        keys: DataFrame,
        key_range: ValueRange | None = None,
        partitions: Iterable[object] | None = None,
    ) -> dict[str, Any]:
        """Replace the existing rows that match ``keys`` with ``rows``; see :meth:`revise`.

        If every row in a file matches, only its key column is read.
        """
        matches = self._located(table, keys, key_range, partitions)
        match_counts = {} if matches is None else _count_rows_per_file(matches)
        partial_match_files = []
        if match_counts:
            file_rows = self.scan_files(table, match_counts).selectExpr(
                f"{_relative_file_path_sql(table)} file"
            )
            partial_match_files = [
                path
                for path, count in _count_rows_per_file(file_rows).items()
                if count > match_counts[path]
            ]
        unmatched = self.scan_files(table, partial_match_files).join(
            keys, keys.columns, "left_anti"
        )
        return self._rewrite(table, list(match_counts), union_all([unmatched, rows]))

    def replace_where(
        self, table: Table, rows: DataFrame, condition: Column
    ) -> dict[str, Any]:
        """Replace the existing rows that satisfy ``condition``; see :meth:`replace`."""
        matched_files = []
        is_unmatched = ~condition.eqNullSafe(True)
        if self.folders(table):
            matches = self.read(table).filter(condition)
            matched_files = _file_names(
                matches.selectExpr(f"{_relative_file_path_sql(table)} file")
            )
        unmatched = self.scan_files(table, matched_files).filter(is_unmatched)
        return self._rewrite(table, matched_files, union_all([unmatched, rows]))

    def written(self, table: Table) -> list[str]:
        """List the folders that this draft has added to ``table``."""
        base_folders = set(self.base.folders(table))
        return [folder for folder in self.folders(table) if folder not in base_folders]

    def publish(self) -> Release:
        """Atomically commit all pending writes as a new release."""
        tables = {
            name: dataclasses.asdict(metadata) for name, metadata in self.tables.items()
        }
        manifest_json = json.dumps(
            {"tables": tables, "batches": self.batches}, indent=1
        )
        try:
            files.create_text(
                self.mart.spark, self.mart.release_path(self.number), manifest_json
            )
        except FileExistsError as error:
            raise StaleDraftError(
                f"Release {self.number} is already published"
            ) from error
        log.info("%s: published release %d", self.mart.root, self.number)
        return Release(self.mart, self.number, dict(self.tables), dict(self.batches))

    def _rewrite(
        self, table: Table, affected_files: list[str], rows: DataFrame
    ) -> dict[str, Any]:
        stats = self.append(table, rows)
        superseded = self.stored(table).superseded + affected_files
        self._record(table, superseded=superseded)
        superseded_set = set(superseded)
        for folder in set(map(posixpath.dirname, affected_files)):
            if self._files_in(table, folder) <= superseded_set:
                self._retire_folders(table, [folder])
        return stats

    def _retire_folders(self, table: Table, folders: Iterable[str]) -> None:
        """Remove folders from the table metadata, keeping their files for earlier releases."""
        metadata = self.stored(table)
        retained = set(metadata.folders) - set(folders)
        superseded = [
            file for file in metadata.superseded if posixpath.dirname(file) in retained
        ]
        ranges = {
            folder: bounds
            for folder, bounds in metadata.spans.items()
            if folder in retained
        }
        self._record(
            table, folders=sorted(retained), superseded=superseded, spans=ranges
        )

    def _record(self, table: Table, **changes: object) -> None:
        self.tables[table.name] = dataclasses.replace(self.stored(table), **changes)


def _write_parquet(
    table: Table, metadata: StoredTable, rows: DataFrame, path: str, **metrics: Column
) -> dict[str, Any]:
    partition_cols = [_PARTITION] if table.partition else []
    if table.partition:
        rows = rows.withColumn(_PARTITION, F.expr(table.partition))
    if table.cluster:
        # Rebalancing coalesces small clusters into shared files and splits large ones across files.
        rows = rows.withColumn("_cluster", F.expr(table.cluster)).hint(
            "rebalance", "_cluster"
        )
    if table.surrogate:
        # Surrogate keys are generated in the write task and only ever read back from its files.
        # A retried task replaces its whole output, so keys stay unique, but there may be gaps.
        existing_key = (
            F.col(table.surrogate) if table.surrogate in rows.columns else F.lit(None)
        )
        rows = with_unique_ids(rows, "_new_key", after=metadata.last_key)
        rows = rows.withColumn(table.surrogate, F.coalesce(existing_key, "_new_key"))
        metrics["new_keys"] = F.count_if(F.col(table.surrogate) > metadata.last_key)
        metrics["last_key"] = F.max(table.surrogate)
    rows, observation = measure(rows, **metrics)
    casts = (
        f"CAST(`{name}` AS {dtype}) AS `{name}`"
        for name, dtype in metadata.columns.items()
    )
    rows.selectExpr(*casts, *partition_cols).write.partitionBy(*partition_cols).parquet(
        path, compression="zstd"
    )
    return dict(observation.get)


class Mart:
    """A set of tables under one root folder. Supports a single writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = str(root).rstrip("/")
        self._known_release = 0

    @classmethod
    def temporary(cls, spark: SparkSession) -> Mart:
        """Create an empty mart in shared scratch space for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark))

    def path(self, *parts: str) -> str:
        """Build a path under the mart's root."""
        return "/".join((self.root, *parts))

    def release_path(self, number: int) -> str:
        """Return the path of a release's manifest."""
        return self.path("releases", f"{number:010d}.json")

    def release(self, number: int) -> Release:
        """Load a published release. Release 0 is the initial empty state of every mart."""
        if number == 0:
            return Release(self)
        if not files.exists(self.spark, self.release_path(number)):
            raise FileNotFoundError(f"{self.root} has no release {number}")
        manifest = json.loads(files.read_text(self.spark, self.release_path(number)))
        tables = {
            name: StoredTable(**metadata)
            for name, metadata in manifest["tables"].items()
        }
        return Release(self, number, tables, manifest["batches"])

    def latest(self) -> Release:
        """Load the latest published release."""
        if not self._known_release:
            names = files.list_names(self.spark, self.path("releases"))
            self._known_release = int(names[-1].removesuffix(".json")) if names else 0
        while files.exists(self.spark, self.release_path(self._known_release + 1)):
            self._known_release += 1
        return self.release(self._known_release)

    def draft(self) -> Draft:
        """Create a draft based on the latest release."""
        return Draft(self.latest())

    def create_missing(self, tables: Iterable[Table]) -> list[str]:
        """Create any missing ``tables`` as empty tables and return their names."""
        draft = self.draft()
        missing = [table for table in tables if table.name not in draft.tables]
        if missing:
            draft.tables.update({table.name: draft.stored(table) for table in missing})
            draft.publish()
        return [table.name for table in missing]

    def apply_once(
        self, feed: str, batch_number: int, write: Callable[[Draft], object]
    ) -> Release:
        """Apply ``write`` to a draft and publish it, unless the feed's batch is already committed.

        The batch number is committed atomically with the data, so a batch replayed after a crash
        takes effect exactly once.
        """
        draft = self.draft()
        if batch_number <= draft.batches.get(feed, -1):
            return draft.base
        write(draft)
        draft.batches[feed] = batch_number
        return draft.publish()
