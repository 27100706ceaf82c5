"""Storage-independent access to a job's input tables."""

from __future__ import annotations

import copy
import threading
from abc import ABC, abstractmethod
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.datatypes import schema_of
from starmill.functions.dates import timestamp_literal, utc
from starmill.session import configure
from starmill.sources.layouts import FLAT, Layout, Relation

# Default lower bound on the order date for jobs and reports.
HISTORY_START = utc("2010-01-01")


class Source(ABC):
    """Provides input tables by name. Methods that filter or override tables return a new source."""

    def __init__(self, spark: SparkSession, layout: Layout):
        self.spark = configure(spark)
        self.layout = layout
        self._replaced: dict[str, DataFrame] = {}
        self._opened: dict[str, DataFrame] = {}
        self._opening = threading.RLock()

    @abstractmethod
    def _read(self, name: str) -> DataFrame:
        """Read a stored table with its declared column names and types."""

    def table(self, name: str) -> DataFrame:
        """Return a table in :data:`starmill.sources.schemas.INPUT_TABLES`, memoized by name."""
        if name in self._replaced:
            return self._replaced[name]
        with self._opening:
            if name not in self._opened:
                entry = self.layout[name]
                is_stored = isinstance(entry, Relation)
                self._opened[name] = (
                    self._read(name) if is_stored else entry(self.table)
                )
            return self._opened[name]

    def with_tables(self, **tables: DataFrame) -> Source:
        """Return a copy with some tables overridden, for example by a streaming micro-batch."""
        source = copy.copy(self)
        source._replaced = self._replaced | tables
        return source

    def reopened(self) -> Source:
        """Return a copy with the memoized tables cleared, so reads pick up newly written data."""
        source = copy.copy(self)
        source._opened = {}
        return source

    def dated(self, since: datetime, until: datetime | None = None) -> Source:
        """Filter orders to the date range ``[since, until)``, excluding null order dates."""
        orders = self.table("order_headers").filter(
            F.col("order_date") >= timestamp_literal(since)
        )
        if until is not None:
            orders = orders.filter(F.col("order_date") < timestamp_literal(until))
        return self.with_tables(order_headers=orders)

    def as_of(self, cutoff: datetime) -> Source:
        """Filter to orders last modified before ``cutoff``, to replay a past run."""
        orders = self.table("order_headers").filter(
            F.col("modified_date") < timestamp_literal(cutoff)
        )
        return self.with_tables(order_headers=orders)


class ParquetSource(Source):
    """Reads tables stored as ``<folder>/<name>.parquet``, each a file or a directory of files."""

    def __init__(self, spark: SparkSession, folder: str, layout: Layout = FLAT):
        super().__init__(spark, layout)
        self.folder = str(folder).rstrip("/")

    def _read(self, name: str) -> DataFrame:
        relation = self.layout[name]
        read_types = {
            col: field.dataType for col, field in zip(relation.columns, relation.schema)
        }
        reader = self.spark.read.schema(schema_of(**read_types))
        return reader.parquet(f"{self.folder}/{relation.name}.parquet").toDF(
            *relation.schema.names
        )
