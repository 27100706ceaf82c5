"""Detect input data quality issues that would otherwise cause dropped rows and null keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.datatypes import TEXT
from starmill.functions.cells import is_missing
from starmill.operators.combine import union_all
from starmill.operators.keys import KeyColumn, profile_keys
from starmill.operators.normalize import normalize
from starmill.sources.records import parse_valid_records
from starmill.sources.schemas import HEADERS_SCHEMA, RECORD_KEYS
from starmill.sources.tables import ParquetSource

# (child table, foreign key column, parent table). Each references the parent's first column.
SOURCE_FOREIGN_KEYS = (
    ("order_details", "sales_order_id", "order_headers"),
    ("order_details", "product_id", "products"),
    ("order_headers", "customer_id", "customer_accounts"),
    ("order_headers", "sales_person_id", "sales_staff"),
    ("customer_accounts", "person_id", "persons"),
    ("customer_accounts", "store_id", "stores"),
    ("customer_accounts", "territory_id", "code_lists"),
    ("products", "subcategory_id", "code_lists"),
)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and orphaned values of each foreign key in the order-entry tables."""
    source = ParquetSource(spark, data_dir)
    source = source.with_tables(
        sales_staff=source.table("persons").filter("is_sales_person")
    )

    def build_foreign_key(child_name: str, column: str, parent_name: str) -> KeyColumn:
        child_df = source.table(child_name)
        parent_df = source.table(parent_name)
        label = {"child_column": f"{child_name}.{column}"}
        return KeyColumn(label, child_df, column, parent_df, parent_df.columns[0])

    return profile_keys(
        [build_foreign_key(*spec) for spec in SOURCE_FOREIGN_KEYS]
    ).drop("surplus_rows")


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the natural keys that are duplicated within a single landed extract.

    ``row_count`` includes exact duplicate rows; ``distinct_rows`` doesn't.
    """
    source = ParquetSource(spark, data_dir)
    records = source.table("landed_records")
    extracts = {
        "headers": (source.table("landed_headers"), "order_id"),
        "customers": (source.table("landed_customers"), "customer_id"),
        **{
            name: (parse_valid_records(records, name), key)
            for name, key in RECORD_KEYS.items()
        },
    }
    keys_df = union_all(
        df.selectExpr(
            f"'{name}' AS extract_name", "run_ts", f"{key} AS key_value", "row_id"
        )
        for name, (df, key) in extracts.items()
    )
    return (
        keys_df.groupBy("extract_name", "run_ts", "key_value")
        .agg(
            F.count("key_value").alias("row_count"),
            F.count_distinct("row_id").alias("distinct_rows"),
        )
        .filter("row_count > 1")
    )


def check_null_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells that would be staged as null, per landed run and header column.

    ``missing_cells`` have no value; ``unreadable_cells`` have one that fails to parse.
    """
    raw_df = ParquetSource(spark, data_dir).table("landed_headers").distinct()
    missing_flags = {
        f"missing_{name}": is_missing(F.col(name).cast(TEXT))
        for name in HEADERS_SCHEMA.names
    }
    typed_df = normalize(raw_df.withColumns(missing_flags), HEADERS_SCHEMA)

    def count_nulls(name: str) -> Column:
        row_count = F.count("*")
        missing_count = F.count_if(f"missing_{name}")
        return F.struct(
            F.lit(name).alias("column_name"),
            row_count.alias("row_count"),
            missing_count.alias("missing_cells"),
            (row_count - missing_count - F.count(name)).alias("unreadable_cells"),
        )

    counts_by_run = typed_df.groupBy("run_ts").agg(
        F.array(*map(count_nulls, HEADERS_SCHEMA.names)).alias("columns")
    )
    return counts_by_run.select("run_ts", F.inline("columns"))
