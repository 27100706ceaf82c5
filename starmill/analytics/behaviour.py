"""Repeat purchase prediction and RFM segmentation for internet customers."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.dates import timestamp_literal, utc
from starmill.reports.basis import compute_customer_rfm, get_internet_orders
from starmill.scratch import materialize_measured
from starmill.sources.tables import HISTORY_START, ParquetSource

PREDICTION_DAY = utc("2013-07-01")

# Restart k-means with a new seed if the fraction of unexplained variance exceeds this.
_MAX_UNEXPLAINED_VARIANCE_RATIO = 0.35
_MAX_STARTS = 4


def _months_after(timestamp: Column, months: int) -> Column:
    return F.timestamp_add("month", F.lit(months), timestamp)


def _customer_features_as_of(
    orders: DataFrame, cutoff: Column, months: int
) -> DataFrame:
    """Build customer features as of ``cutoff`` and a label for reordering within ``months``."""
    order_date = F.col("order_date")

    def count_recent_orders(lookback_months: int) -> Column:
        return F.count_if(
            (order_date >= _months_after(cutoff, -lookback_months))
            & (order_date < cutoff)
        )

    age_days = F.when(order_date < cutoff, F.datediff(cutoff, order_date))
    features = (
        F.min(age_days),
        F.max(age_days),
        F.count(age_days),
        count_recent_orders(months),
        count_recent_orders(2 * months),
    )
    in_horizon = (order_date >= cutoff) & (order_date < _months_after(cutoff, months))
    return (
        orders.groupBy("customer_id")
        .agg(
            F.count(age_days).alias("prior_orders"),
            F.bool_or(in_horizon).alias("ordered_again"),
            F.array(*map(F.log1p, features)).alias("signals"),
        )
        .filter("prior_orders > 0")
    )


def _fit_reorder_probability(examples: DataFrame) -> Column:
    """Fit a logistic regression of ``ordered_again`` on ``signals`` and return it as a Column."""
    examples, counts = materialize_measured(
        examples, returned=F.count_if("ordered_again")
    )
    if counts["returned"] in (0, counts["rows"]):
        return F.lit((counts["returned"] + 1) / (counts["rows"] + 2))
    training = examples.select(
        array_to_vector(F.col("signals")).alias("features"),
        F.col("ordered_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(training)
    weights = enumerate(model.coefficients.toArray().tolist())
    log_odds = (
        sum(F.col("signals")[index] * weight for index, weight in weights)
        + model.intercept
    )
    return 1 / (1 + F.exp(-log_odds))


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    since: datetime = HISTORY_START,
    as_of: datetime = PREDICTION_DAY,
    months: int = 6,
) -> DataFrame:
    """Predict each customer's ``probability`` of reordering within ``months`` of ``as_of``.

    A logistic regression on recency, tenure and order counts is trained with a cutoff ``months``
    earlier, so orders on or after ``as_of`` cannot leak into it. ``ordered_again`` is the observed
    outcome. If the training data has only one class, every customer gets the same smoothed rate.
    """
    orders = get_internet_orders(ParquetSource(spark, data_dir).dated(since))
    prior_orders = orders.filter(F.col("order_date") < timestamp_literal(as_of))
    examples = _customer_features_as_of(
        prior_orders, _months_after(timestamp_literal(as_of), -months), months
    )
    probability = _fit_reorder_probability(examples).alias("probability")
    customers = _customer_features_as_of(orders, timestamp_literal(as_of), months)
    return customers.select("customer_id", "prior_orders", "ordered_again", probability)


def _fit_segments(
    features: DataFrame, num_segments: int, total_variance: float
) -> KMeansModel:
    """Return the first k-means fit with no empty clusters and acceptable cost, or else the best."""
    candidates = []
    for seed in range(_MAX_STARTS):
        model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.02).fit(features)
        has_all_clusters = (
            sum(size > 0 for size in model.summary.clusterSizes) == num_segments
        )
        cost = model.summary.trainingCost
        if (
            has_all_clusters
            and cost <= _MAX_UNEXPLAINED_VARIANCE_RATIO * total_variance
        ):
            return model
        candidates.append((not has_all_clusters, cost, seed, model))
    return min(candidates)[-1]


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    since: datetime = HISTORY_START,
    segments: int = 5,
) -> DataFrame:
    """Segment customers by k-means on the standardised logarithms of recency, orders and spending.

    Segments are numbered from 0 in ascending order of centroid spending.
    """
    customers = compute_customer_rfm(ParquetSource(spark, data_dir).dated(since))
    log_features = [
        F.log1p(F.greatest(name, F.lit(0)))
        for name in ("spent", "orders", "recency_days")
    ]
    count, means, stddevs = customers.agg(
        F.count("*"),
        F.array(*map(F.avg, log_features)),
        F.array(*map(F.stddev_pop, log_features)),
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, mean, stddev in zip(log_features, means, stddevs)
        if stddev
    ]
    if not scaled_features:
        return customers.withColumn("segment", F.lit(0))

    features = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = _fit_segments(
        features, segments, total_variance=count * len(scaled_features)
    )
    centers = [tuple(center) for center in model.clusterCenters()]
    segment_ids = F.lit([sorted(centers).index(center) for center in centers])
    segment = segment_ids[F.col("prediction")].alias("segment")
    return model.transform(features).select(*customers.columns, segment)
