"""Market basket analysis. A basket is the set of products in one order."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.mart.model import INTERNET
from starmill.operators.combine import union_all
from starmill.operators.itemsets import find_frequent_itemsets
from starmill.plans import extracts
from starmill.sources.tables import HISTORY_START, ParquetSource

MIN_BASKETS = 5


def product_pair_affinity(
    spark: SparkSession,
    data_dir: str,
    since: datetime = HISTORY_START,
    min_baskets: int = MIN_BASKETS,
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets.

    ``confidence`` is the fraction of baskets with ``product_a`` that also contain ``product_b``.
    ``lift`` is the confidence divided by the fraction of all baskets that contain ``product_b``.
    """
    source = ParquetSource(spark, data_dir).dated(since)
    lines = extracts.order_items(
        extracts.source_lines(source), extracts.extract_orders(source)
    )
    itemsets = find_frequent_itemsets(
        lines, "order_id", "product_id", min_baskets, max_size=2
    )
    pairs = itemsets.by_size[2].selectExpr(
        "items[0] AS product_a", "items[1] AS product_b", "baskets"
    )
    for side in ("a", "b"):
        item_counts = itemsets.by_size[1].selectExpr(
            f"items[0] AS product_{side}", f"baskets AS with_{side}"
        )
        pairs = pairs.join(item_counts, f"product_{side}")
    confidence = F.col("baskets") / F.col("with_a")
    lift = confidence / (F.col("with_b") / itemsets.basket_count)
    return pairs.select(
        "product_a",
        "product_b",
        "baskets",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


def frequent_product_sets(
    spark: SparkSession,
    data_dir: str,
    since: datetime = HISTORY_START,
    min_baskets: int = MIN_BASKETS,
) -> DataFrame:
    """Return sets of two or more products found in at least ``min_baskets`` online orders."""
    source = ParquetSource(spark, data_dir).dated(since)
    online_orders = extracts.extract_orders(source).filter(INTERNET.condition)
    lines = extracts.order_items(extracts.source_lines(source), online_orders)
    itemsets = find_frequent_itemsets(lines, "order_id", "product_id", min_baskets)
    return union_all(df for size, df in itemsets.by_size.items() if size > 1).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        "baskets",
    )
