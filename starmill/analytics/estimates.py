"""Single-pass approximate aggregates using bounded-size sketches. Only sketches are shuffled."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.datatypes import BIGINT, BINARY, DATE, TEXT, schema_of
from starmill.functions.dates import month_start
from starmill.functions.money import from_units, to_units
from starmill.mart.model import Table
from starmill.mart.store import Mart
from starmill.operators.combine import union_all
from starmill.plans import extracts
from starmill.plans.facts import explode_channels
from starmill.reports.basis import explode_periods
from starmill.sources.tables import HISTORY_START, ParquetSource

BUYER_SKETCHES = Table(
    "monthly_buyer_sketches",
    schema_of(channel=TEXT, month=DATE, orders=BIGINT, sketch=BINARY),
)

# 2**15 registers: at most 32 KB per sketch, and a standard error of 0.6%.
_DISTINCT_PRECISION = 15
# Gives a rank error of about 0.04%.
_QUANTILE_PRECISION = 8192
# Keeps the count error below 0.1% of the total row count.
_MAX_TRACKED_KEYS = 4096

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Key columns to check for heavy hitters, mapped to their source tables.
MONITORED_KEYS = {
    "product_id": "order_details",
    "customer_id": "order_headers",
    "sales_person_id": "order_headers",
}


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, since: datetime = HISTORY_START
) -> DataFrame:
    """Count orders and estimate distinct buyers per channel, by month, by year and overall.

    One HyperLogLog sketch is stored per channel and month, then merged for each period.
    """
    orders = extracts.order_headers(ParquetSource(spark, data_dir).dated(since))
    monthly_sketches = (
        explode_channels(orders.filter(F.isnotnull("customer_id")))
        .groupBy("channel", month_start("order_date").alias("month"))
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("customer_id", _DISTINCT_PRECISION).alias("sketch"),
        )
    )
    draft = Mart.temporary(spark).draft()
    draft.overwrite(BUYER_SKETCHES, monthly_sketches)
    sketches = draft.publish().read(BUYER_SKETCHES)
    return (
        sketches.withColumn("period", explode_periods("month", "year", "month"))
        .groupBy("channel", "period")
        .agg(
            F.sum("orders").alias("orders"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
        )
    )


def approx_order_quantiles(
    spark: SparkSession, data_dir: str, since: datetime = HISTORY_START
) -> DataFrame:
    """Estimate the p50, p90 and p99 order totals per channel and year.

    Totals are sketched as integers in units of 0.0001, so each estimate is an actual order total.
    """
    orders = extracts.order_headers(ParquetSource(spark, data_dir).dated(since))
    sketch = F.kll_sketch_agg_bigint(to_units(F.col("totaldue")), _QUANTILE_PRECISION)

    def get_quantile(rank: float) -> Column:
        return from_units(F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)))

    return (
        explode_channels(orders.filter(F.isnotnull("totaldue")))
        .groupBy("channel", F.year("order_date").alias("year"))
        .agg(F.count("*").alias("orders"), sketch.alias("sketch"))
        .withColumns({name: get_quantile(rank) for name, rank in QUANTILES.items()})
        .drop("sketch")
    )


def approx_dominant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products, customers and salespersons that account for about 1% of rows or more.

    The threshold is 0.75%, so no key with at least 1% is missed and none under 0.5% is reported.
    """
    source = ParquetSource(spark, data_dir)
    key_values = union_all(
        source.table(table).selectExpr(
            f"'{column}' AS column_name", f"{column} AS value"
        )
        for column, table in MONITORED_KEYS.items()
    )
    # At most 200 keys can each account for 0.5% of rows.
    top_keys = F.expr(f"approx_top_k(value, 200, {_MAX_TRACKED_KEYS})")
    return (
        key_values.dropna()
        .groupBy("column_name")
        .agg(top_keys.alias("commonest"), F.count("*").alias("total_rows"))
        .selectExpr(
            "column_name",
            "inline(commonest) AS (key_value, estimated_rows)",
            "total_rows",
        )
        .filter("estimated_rows >= 0.0075 * total_rows")
    )
