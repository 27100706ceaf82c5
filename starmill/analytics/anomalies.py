"""Flag anomalous orders for review before they are published."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.mart.model import RESELLER
from starmill.plans import extracts
from starmill.scratch import materialize
from starmill.sources.tables import HISTORY_START, ParquetSource

# Weight, in rows, of the peer-group prior that smooths per-customer and per-product statistics.
_PRIOR_ROWS = 2
# Floor on the log scale, so a 5% change never exceeds one standard deviation.
_MIN_STDDEV = 0.05


def _log_scale(column: str) -> Column:
    return F.signum(column) * F.log1p(F.abs(column))


def _moments(column: str) -> Column:
    return F.struct(
        F.count(column).alias("rows"),
        F.avg(column).alias("mean"),
        F.var_pop(column).alias("variance"),
    )


def _leave_one_out_z_score(
    value: Column, key_stats: Column, peer_stats: Column
) -> Column:
    """Return the absolute z-score of ``value`` against the *other* rows with the same key."""
    n_others = key_stats["rows"] - 1
    deviation = value - key_stats["mean"]
    weight = n_others + _PRIOR_ROWS
    mean = (
        key_stats["rows"] * key_stats["mean"] - value + _PRIOR_ROWS * peer_stats["mean"]
    ) / weight
    sum_squares = key_stats["rows"] * (
        key_stats["variance"] - deviation * deviation / F.greatest(n_others, F.lit(1))
    )
    variance = (sum_squares + _PRIOR_ROWS * peer_stats["variance"]) / weight
    return F.abs(value - mean) / F.sqrt(F.greatest(variance, F.lit(_MIN_STDDEV**2)))


def _with_scores(df: DataFrame, key: str, metrics: Sequence[str]) -> DataFrame:
    """Add ``<metric>_score`` for each metric. Stores and individuals are scored separately."""
    df = materialize(df.select("order_id", "is_store", key, *metrics))

    def compute_stats(prefix: str, *keys: str) -> DataFrame:
        moments = (_moments(metric).alias(f"{prefix}_{metric}") for metric in metrics)
        return materialize(df.groupBy(*keys).agg(*moments))

    def compute_score(metric: str) -> Column:
        peer_stats = F.col(f"peer_{metric}")
        return F.round(
            _leave_one_out_z_score(
                F.col(metric), F.coalesce(f"own_{metric}", peer_stats), peer_stats
            ),
            3,
        )

    return (
        df.join(compute_stats("own", "is_store", key), ["is_store", key], "left")
        .join(compute_stats("peer", "is_store"), "is_store")
        .withColumns({f"{metric}_score": compute_score(metric) for metric in metrics})
    )


def order_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    since: datetime = HISTORY_START,
    threshold: float = 5.0,
) -> DataFrame:
    """Compute anomaly scores for each order as absolute z-scores.

    ``amount_score`` compares the order total with the customer's other orders. ``quantity_score``
    and ``price_score`` compare each line with other lines for the same product and take the order's
    maximum. Prices are relative to the list price. ``score`` is the highest of the three. Orders
    scoring at least ``threshold`` are ``flagged``, and ``reason`` names the highest-scoring metric.
    """
    source = ParquetSource(spark, data_dir).dated(since)
    orders = extracts.order_headers(source).withColumns(
        {"is_store": F.expr(RESELLER.condition), "amount": _log_scale("totaldue")}
    )
    lines = (
        extracts.source_lines(source)
        .join(source.table("products"), "product_id", "left")
        .join(orders, "order_id")
        .withColumn("quantity", _log_scale("order_qty"))
        .withColumn("price", _log_scale("unit_price") - _log_scale("list_price"))
    )
    max_line_scores = (
        _with_scores(lines, "product_id", ["quantity", "price"])
        .groupBy("order_id")
        .agg(*(F.max(name).alias(name) for name in ("quantity_score", "price_score")))
    )
    scores = {
        metric: F.col(f"{metric}_score") for metric in ("amount", "quantity", "price")
    }
    max_score = F.greatest(*scores.values(), F.lit(0.0))
    reason = F.coalesce(
        *(F.when(score == max_score, metric) for metric, score in scores.items())
    )
    return (
        _with_scores(orders, "customer_id", ["amount"])
        .join(max_line_scores, "order_id", "left")
        .select(
            F.col("order_id").alias("sales_order_id"),
            "customer_id",
            *scores.values(),
            max_score.alias("score"),
            (max_score >= threshold).alias("flagged"),
            F.when(max_score >= threshold, reason).alias("reason"),
        )
    )
