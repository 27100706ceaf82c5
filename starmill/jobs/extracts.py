"""Jobs that write one extract as CSV, log its row count and return its rows.

Each job covers the orders dated on or after ``cutoff``. Files are written to a new subfolder of
``out_dir``, or to scratch space if none is given.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmill.datatypes import TEXT, schema_of
from starmill.functions.text import NULL_MARKER
from starmill.operators.normalize import cast_to_text, build_target_schema
from starmill.plans import extracts
from starmill.plans.handover import build_custom_extract, write_own_extract
from starmill.scratch import materialize, create_scratch_folder
from starmill.sources.csv_files import read_csv, write_csv
from starmill.sources.schemas import EXTRACT_SCHEMAS
from starmill.sources.tables import HISTORY_START, ParquetSource, Source

# Default custom query, which joins landed headers to their source orders, and its target schema.
LANDED_AGAINST_SOURCE = """
    SELECT row_id, order_id, store_id, landed.sales_person_id, online_order, landed.order_date,
        totaldue, online_order_flag, modified_date, total_due
    FROM (SELECT DISTINCT * FROM {landed_headers} WHERE run_ts >= :cutoff) landed
    LEFT JOIN {order_headers} ON sales_order_id = order_id
"""
LANDED_KINDS = build_target_schema(
    integers=("row_id", "order_id", "store_id", "absent"),
    flags=("online_order", "online_order_flag"),
    times=("order_date", "modified_date"),
    amounts=("totaldue", "total_due"),
)


def _export_and_read_back(
    name: str, extract: DataFrame, out_dir: str | None
) -> DataFrame:
    df = materialize(extract)
    extracts.export(name, df, out_dir or create_scratch_folder(df.sparkSession))
    return df.select(*EXTRACT_SCHEMAS[name].names)


def _items(source: Source) -> DataFrame:
    return extracts.order_items(
        extracts.source_lines(source), extracts.extract_orders(source)
    )


def extract_order_headers(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = HISTORY_START,
    out_dir: str | None = None,
) -> DataFrame:
    """Export normalised order headers with each customer's store, sorted by order date."""
    source = ParquetSource(spark, data_dir).dated(cutoff)
    return _export_and_read_back("headers", extracts.order_headers(source), out_dir)


def extract_order_items(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = HISTORY_START,
    out_dir: str | None = None,
) -> DataFrame:
    """Export order lines, sorted by order date."""
    return _export_and_read_back(
        "items", _items(ParquetSource(spark, data_dir).dated(cutoff)), out_dir
    )


def extract_customers(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = HISTORY_START,
    out_dir: str | None = None,
) -> DataFrame:
    """Export customers who placed an order, with one row per e-mail and location combination."""
    source = ParquetSource(spark, data_dir).dated(cutoff)
    extract = extracts.customers(source, extracts.extract_orders(source))
    return _export_and_read_back("customers", extract, out_dir)


def extract_products(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = HISTORY_START,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the products that were sold, with their category."""
    source = ParquetSource(spark, data_dir).dated(cutoff)
    return _export_and_read_back(
        "products", extracts.products(source, _items(source)), out_dir
    )


def extract_resellers(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = HISTORY_START,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the stores and sales territories associated with the orders."""
    source = ParquetSource(spark, data_dir).dated(cutoff)
    buyers = extracts.extract_orders(source).select("customer_id").distinct()
    extract = extracts.resellers(
        source, extracts.with_account(source, buyers, "store_id")
    )
    return _export_and_read_back("resellers", extract, out_dir)


def extract_salespersons(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = HISTORY_START,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the salespersons who handled at least one order."""
    source = ParquetSource(spark, data_dir).dated(cutoff)
    extract = extracts.salespersons(source, extracts.extract_orders(source))
    return _export_and_read_back("salespersons", extract, out_dir)


def export_normalized_text(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = HISTORY_START,
    out_dir: str | None = None,
) -> DataFrame:
    """Export order headers, without address ids, in the exact text format a bulk loader expects."""
    headers = extracts.order_headers(ParquetSource(spark, data_dir).dated(cutoff))
    text_df = cast_to_text(headers.drop("billtoaddressid", "shiptoaddressid"))
    write_csv(text_df, f"{out_dir or create_scratch_folder(spark)}/header_cells")
    return text_df


def extract_own_query(
    spark: SparkSession,
    data_dir: str,
    query: str = LANDED_AGAINST_SOURCE,
    target_schema: StructType = LANDED_KINDS,
    cutoff: datetime = HISTORY_START,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the normalised result of a custom query and return the written values as strings.

    Create ``target_schema`` with ``build_target_schema``. Schema columns missing from the query are
    skipped, and query columns missing from the schema keep their text unchanged.
    """
    source = ParquetSource(spark, data_dir)
    folder = f"{out_dir or create_scratch_folder(spark)}/own"
    write_own_extract(source, query, folder, cutoff, target_schema)
    text_schema = schema_of(
        **dict.fromkeys(build_custom_extract(source, query, cutoff).columns, TEXT)
    )
    return read_csv(spark, folder, text_schema).fillna(NULL_MARKER)
