"""Maintain the SCD Type 1 dimensions: products, resellers, salespersons and dates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.jobs.timeline import FIRST_RUN, MIDDLE_RUN, split_at
from starmill.mart.model import (
    DIM_DATE,
    DIM_PRODUCT,
    DIM_RESELLER,
    DIM_SALESPERSON,
    Table,
)
from starmill.mart.store import Mart, Release
from starmill.operators.history import build_history
from starmill.operators.merge import diff_by_key
from starmill.parallel import run_together
from starmill.plans import dimensions, extracts
from starmill.plans.rebuild import RECORD_FEEDS, merge_landed_records
from starmill.plans.staging import quarantine
from starmill.sources.landed import deduplicate_per_run
from starmill.sources.records import parse_valid_records
from starmill.sources.tables import HISTORY_START, ParquetSource

# Product columns that an extract overwrites, mapped to their aliases in the change feed.
_PRODUCT_VALUES = {
    "product_name": "name",
    "product_category": "category",
    "list_price": "price",
}


def _publish_records(
    mart: Mart, dimension: Table, landed_records: DataFrame
) -> Release:
    """Upsert the dimension's valid landed records, quarantine the invalid ones and publish."""
    draft = mart.draft()
    file_name, _ = RECORD_FEEDS[dimension]
    records = landed_records.filter(F.col("file_name") == file_name)
    run_together(
        mart.spark,
        {
            "usable": lambda: merge_landed_records(draft, dimension, records),
            "rejected": lambda: quarantine(draft, records),
        },
    )
    return draft.publish()


def _load_in_two_releases(
    spark: SparkSession, data_dir: str, dimension: Table, split: datetime
) -> list[DataFrame]:
    """Load the runs before ``split``, then the rest, and return a dimension snapshot after each."""
    mart = Mart.temporary(spark)
    records = ParquetSource(spark, data_dir).table("landed_records")
    return [
        _publish_records(mart, dimension, batch).read(dimension)
        for batch in split_at(records, "run_ts", split)
    ]


def dim_product_upsert(
    spark: SparkSession, data_dir: str, split: datetime = MIDDLE_RUN
) -> DataFrame:
    """Upsert landed products in two batches divided at ``split``; return the dimension."""
    return _load_in_two_releases(spark, data_dir, DIM_PRODUCT, split)[-1]


def dim_reseller_upsert(
    spark: SparkSession, data_dir: str, split: datetime = MIDDLE_RUN
) -> DataFrame:
    """Upsert landed resellers in two batches divided at ``split``; return the dimension."""
    return _load_in_two_releases(spark, data_dir, DIM_RESELLER, split)[-1]


def dim_salesperson_upsert(
    spark: SparkSession, data_dir: str, split: datetime = MIDDLE_RUN
) -> DataFrame:
    """Upsert landed salespersons in two batches divided at ``split``; return the dimension."""
    return _load_in_two_releases(spark, data_dir, DIM_SALESPERSON, split)[-1]


def dim_snapshot_diff(
    spark: SparkSession, data_dir: str, split: datetime = FIRST_RUN
) -> DataFrame:
    """Return the product change feed between the release at ``split`` and the latest release."""
    old, new = _load_in_two_releases(spark, data_dir, DIM_PRODUCT, split)
    value_columns = (
        F.col(f"{side}.{column}").alias(f"{side}_{alias}")
        for column, alias in _PRODUCT_VALUES.items()
        for side in ("old", "new")
    )
    return (
        diff_by_key(old, new, DIM_PRODUCT.key, list(_PRODUCT_VALUES))
        .filter(F.col("change") != "unchanged")
        .select(DIM_PRODUCT.key, "change", *value_columns)
    )


def dim_product_partial_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landed records into the product catalog, preserving its subcategories and keys.

    ``action`` indicates whether the merge ``inserted``, ``updated`` or ``kept`` a product.
    """
    source = ParquetSource(spark, data_dir)
    mart = Mart.temporary(spark)
    subcategory = F.col("subcategory").alias("product_subcategory")
    catalog = dimensions.to_product_members(
        extracts.build_product_catalog(source), subcategory
    )
    draft = mart.draft()
    dimensions.upsert_members(draft, DIM_PRODUCT, catalog)
    before = draft.publish().read(DIM_PRODUCT)
    after = _publish_records(mart, DIM_PRODUCT, source.table("landed_records")).read(
        DIM_PRODUCT
    )
    action = F.when(F.col("change") == "unchanged", "kept").otherwise(F.col("change"))
    changes = diff_by_key(before, after, DIM_PRODUCT.key, list(_PRODUCT_VALUES))
    return changes.select("new.*", action.alias("action"))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the list price history, with validity periods, that the dimension does not retain."""
    records = parse_valid_records(
        ParquetSource(spark, data_dir).table("landed_records"), "products"
    )
    prices = deduplicate_per_run(records, "product_id").selectExpr(
        "product_id AS product_pk", "list_price", "run_ts AS start_date"
    )
    return build_history(prices, DIM_PRODUCT.key, ["list_price"])


def dim_date_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date dimension from two overlapping order batches without duplicating dates."""
    source = ParquetSource(spark, data_dir)
    mart = Mart.temporary(spark)
    for batch in (source.dated(HISTORY_START, MIDDLE_RUN), source.dated(FIRST_RUN)):
        draft = mart.draft()
        dimensions.merge_dates(draft, extracts.extract_orders(batch))
        draft.publish()
    return mart.latest().read(DIM_DATE)
