"""Starmill builds and maintains a sales data mart on Apache Spark."""

from starmill.mart.store import Mart
from starmill.plans.load import LoadOptions, LoadReport, load_mart
from starmill.session import build_session
from starmill.sources.tables import ParquetSource

__all__ = [
    "LoadOptions",
    "LoadReport",
    "Mart",
    "ParquetSource",
    "build_session",
    "load_mart",
]
