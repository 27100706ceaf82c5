"""Value and retention reports for internet customers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.functions.dates import month_number, month_start
from starmill.functions.money import sum_money
from starmill.operators.ordering import with_cumulative_counts
from starmill.reports.basis import compute_customer_rfm, get_internet_orders
from starmill.sources.tables import HISTORY_START, ParquetSource

SCORE_LEVELS = 5


def customer_rfm(
    spark: SparkSession, data_dir: str, since: datetime = HISTORY_START
) -> DataFrame:
    """Score each internet customer from 1 to 5 on recency, frequency and monetary value (RFM).

    Each score is the customer's exact quintile among all customers. Ties get the same score.
    """
    customers = compute_customer_rfm(ParquetSource(spark, data_dir).dated(since))
    rfm_metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("orders"),
        "money_score": F.col("spent"),
    }
    histogram = (
        customers.withColumns(rfm_metrics)
        .unpivot([], list(rfm_metrics), "measure", "merit")
        .groupBy("measure", "merit")
        .agg(F.count("*").alias("tied"))
    )
    # Collect the minimum value for each score (at most 15 rows) to avoid joining back.
    thresholds = (
        with_cumulative_counts(histogram, ["measure"], "merit")
        .withColumn(
            "score", F.expr(f"1 + {SCORE_LEVELS} * below div (below + tied + above)")
        )
        .groupBy("measure", "score")
        .agg(F.min("merit").alias("least"))
        .collect()
    )

    def compute_score(measure: str) -> Column:
        candidate_scores = (
            F.when(rfm_metrics[measure] >= threshold.least, threshold.score)
            for threshold in thresholds
            if threshold.measure == measure
        )
        return F.array_max(F.array(F.lit(1), *candidate_scores))

    return customers.withColumns(
        {measure: compute_score(measure) for measure in rfm_metrics}
    )


def customer_cohorts(
    spark: SparkSession, data_dir: str, since: datetime = HISTORY_START
) -> DataFrame:
    """Compute internet customer retention and spend by cohort (month of first order)."""
    # In both windows, each partition has at most one row per month.
    active_months = (
        get_internet_orders(ParquetSource(spark, data_dir).dated(since))
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(sum_money("totaldue").alias("spent"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    cohort_size = F.max("customers").over(Window.partitionBy("cohort"))
    return (
        active_months.withColumn(
            "months_since", month_number("month") - month_number("cohort")
        )
        .groupBy("cohort", "months_since")
        .agg(F.count("*").alias("customers"), sum_money("spent").alias("spent"))
        .withColumn("retention", F.col("customers") / cohort_size)
        .select("cohort", "months_since", "customers", "retention", "spent")
    )
