"""Normalise landed data, export it as CSV and load it into staging."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.datatypes import BIGINT, FLAG, schema_of
from starmill.functions import cells
from starmill.functions.free_dates import with_free_form_time
from starmill.functions.text import NULL_MARKER
from starmill.jobs.timeline import FINAL_RUN
from starmill.mart.store import Mart
from starmill.operators.normalize import normalize, zero_fill
from starmill.plans import staging
from starmill.scratch import create_scratch_folder
from starmill.sources.csv_files import read_csv, write_csv
from starmill.sources.landed import normalize_headers
from starmill.sources.tables import ParquetSource

ID_CELLS = ("store_id", "sales_person_id", "billtoaddressid", "shiptoaddressid")
TIME_CELLS = ("order_date", "created_at")
AMOUNT_CELLS = ("subtotal", "taxamt", "freight", "totaldue")


def _header_cells(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    headers = ParquetSource(spark, data_dir).table("landed_headers")
    return headers.select(
        "row_id", *(name for name in columns if name in headers.columns)
    )


def normalize_integers(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ID_CELLS,
    zero_fill_cols: Sequence[str] = ("store_id", "sales_person_id"),
) -> DataFrame:
    """Parse landed ID columns as exact 64-bit integers; missing or invalid values become null.

    Each column in ``zero_fill_cols`` gets a ``<name>_zero`` copy with nulls replaced by 0.
    Columns missing from the input are skipped.
    """
    raw_df = _header_cells(spark, data_dir, columns).distinct()
    ids_df = normalize(raw_df, schema_of(**dict.fromkeys(columns, BIGINT)))
    zero_cols = {
        f"{name}_zero": F.col(name) for name in zero_fill_cols if name in ids_df.columns
    }
    return zero_fill(ids_df.withColumns(zero_cols), zero_cols)


def normalize_booleans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed online flag as a boolean and add its CSV export representation."""
    flags_df = normalize_headers(_header_cells(spark, data_dir, ["online_order"]))
    text = cells.render(F.col("online_order"), FLAG)
    return flags_df.withColumn("online_text", F.coalesce(text, F.lit(NULL_MARKER)))


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed dates, including spreadsheet serial dates, as second-precision timestamps."""
    return normalize_headers(_header_cells(spark, data_dir, TIME_CELLS))


def normalize_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed amounts as exact decimals with scale 4; invalid values become null."""
    return normalize_headers(_header_cells(spark, data_dir, AMOUNT_CELLS))


def _parse_time_cells(
    df: DataFrame, day_first: bool, run_ts: datetime | None
) -> DataFrame:
    cell = F.col("cell")
    standard_ts = F.col("standard")
    unpivot_structs = (
        F.struct(F.lit(name).alias("column_name"), F.col(name).alias("cell"))
        for name in TIME_CELLS
    )
    dates_df = df.select("row_id", F.inline(F.array(*unpivot_structs)))
    dates_df = dates_df.withColumn("standard", cells.read_time(cell))
    unparsed = F.when(standard_ts.isNull(), cell)
    dates_df = with_free_form_time(dates_df, "free_form", unparsed, day_first, run_ts)
    parse_status = (
        F.when(standard_ts.isNotNull(), "standard")
        .when(F.isnotnull("free_form"), "free_form")
        .when(cells.is_missing(cell), "missing")
        .otherwise("unreadable")
    )
    parsed = F.coalesce(standard_ts, "free_form").alias("parsed")
    return dates_df.select(
        "row_id", "column_name", "cell", parsed, parse_status.alias("read_as")
    )


def normalize_free_form_dates(
    spark: SparkSession,
    data_dir: str,
    day_first: bool = False,
    run_ts: datetime = FINAL_RUN,
) -> DataFrame:
    """Parse landed dates as timestamps, with a fallback for free-form values like ``5 Mar 2012``.

    Returns one row per ``row_id`` and ``column_name``, with the raw ``cell`` and its ``parsed``
    value. ``read_as`` is the parse status: ``standard``, ``free_form``, ``missing`` or
    ``unreadable``. Two-digit years resolve to the 100-year window around ``run_ts``.
    """
    landed_df = _header_cells(spark, data_dir, TIME_CELLS).distinct()
    return _parse_time_cells(landed_df, day_first, run_ts)


def normalize_entered_dates(
    spark: SparkSession,
    data_dir: str,
    day_first: bool = False,
    run_ts: datetime = FINAL_RUN,
) -> DataFrame:
    """Parse manually entered order form dates, as in :func:`normalize_free_form_dates`."""
    entered_df = ParquetSource(spark, data_dir).table("entered_dates")
    return _parse_time_cells(entered_df, day_first, run_ts)


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landed customers to CSV and read them back with the same schema."""
    customers = ParquetSource(spark, data_dir).table("landed_customers")
    folder = f"{create_scratch_folder(spark)}/customers"
    write_csv(customers, folder)
    return read_csv(spark, folder, customers.schema)


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid landed records and return them with their rejection reasons."""
    draft = Mart.temporary(spark).draft()
    staging.quarantine(draft, ParquetSource(spark, data_dir).table("landed_records"))
    return draft.publish().read(staging.QUARANTINE).drop("run_ts")


def stage_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise landed headers from all runs and load them into a typed staging table via CSV."""
    draft = Mart.temporary(spark).draft()
    staging.stage_landed_headers(
        draft, ParquetSource(spark, data_dir).table("landed_headers")
    )
    return draft.publish().read(staging.STG_LANDED_HEADERS)


def stage_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage landed order lines from all runs as typed rows, quarantining malformed records."""
    draft = Mart.temporary(spark).draft()
    staging.stage_landed_items(
        draft, ParquetSource(spark, data_dir).table("landed_records")
    )
    return draft.publish().read(staging.STG_LANDED_ITEMS)
