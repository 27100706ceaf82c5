"""Deduplication of landed extracts.

Landed rows may arrive late or be duplicated, and a run may contain a key more than once. The same
precedence applies throughout: keep the latest run, and within a run keep the first row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.combine import join_summary
from starmill.operators.dedupe import keep_first
from starmill.operators.normalize import normalize
from starmill.scratch import materialize
from starmill.sources.records import parse_valid_records
from starmill.sources.schemas import HEADERS_SCHEMA


def latest_first(run_ts_column: str = "run_ts") -> Column:
    """Return a sort key that orders by run timestamp descending, then ``row_id`` ascending."""
    return F.struct(-F.unix_micros(run_ts_column), "row_id")


def get_latest_records(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Keep the first row of each non-null key's latest run, with ``aggregates`` over all its rows."""
    return keep_first(df.filter(F.isnotnull(key)), [key], latest_first(), **aggregates)


def deduplicate_per_run(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Keep the first row per run and non-null key, with any ``aggregates`` over that group."""
    return keep_first(
        df.filter(F.isnotnull(key)), ["run_ts", key], "row_id", **aggregates
    )


def normalize_headers(landed_headers: DataFrame) -> DataFrame:
    """Drop exact duplicates from the landed headers and normalize the columns present."""
    return normalize(landed_headers.distinct(), HEADERS_SCHEMA)


def get_latest_headers(landed_headers: DataFrame) -> DataFrame:
    """Return each order's latest header, normalized. Landed files use 0 or null for "no store"."""
    headers = normalize(get_latest_records(landed_headers, "order_id"), HEADERS_SCHEMA)
    return headers.withColumn("store_id", F.nullif("store_id", F.lit(0))).select(
        *HEADERS_SCHEMA.names
    )


def get_latest_items(landed_records: DataFrame) -> DataFrame:
    """Return each order's valid lines from the latest run that has any."""
    items = materialize(parse_valid_records(landed_records, "items").distinct())
    latest_runs = items.groupBy("order_id").agg(F.max("run_ts").alias("run_ts"))
    return join_summary(items, latest_runs, ["order_id", "run_ts"], "left_semi")
