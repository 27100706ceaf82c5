"""Recommend products using community detection on the bipartite customer-product graph."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.functions.dates import utc
from starmill.operators.combine import block_count, join_summary, union_all
from starmill.operators.ordering import with_row_numbers
from starmill.plans import extracts
from starmill.reports.basis import get_internet_orders
from starmill.scratch import materialize, materialize_measured
from starmill.sources.tables import HISTORY_START, ParquetSource, Source

RECOMMENDATION_DAY = utc("2013-07-01")

# Number of label propagation rounds, alternating between customers and products.
GROUPING_ROUNDS = 4
# Pseudocount added to each group's purchases to downweight shares based on small samples.
_PRIOR_PURCHASES = 5


def _purchases(source: Source) -> DataFrame:
    """Return distinct customer-product pairs from internet orders, limited to known products."""
    lines = extracts.source_lines(source).join(get_internet_orders(source), "order_id")
    pairs = lines.select("customer_id", "product_id").distinct()
    return pairs.join(source.table("products"), "product_id", "left_semi")


def _assign_groups_by_affinity(
    purchases: DataFrame, neighbours: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Assign each node the ``group`` where its purchase count most exceeds the expected count.

    ``nodes`` and ``neighbours`` are opposite sides of the customer-product graph. Each has its id
    as the first column, a purchase count (``size``) and a fraction of all purchases (``share``).
    Alternating between the sides increases bipartite modularity (Barber, 2007).
    """
    node_key = nodes.columns[0]
    neighbour_key = neighbours.columns[0]
    affinity = F.col("count") / F.col("size") - F.col("volume") * F.col(
        "share"
    ) / F.col("size")
    volumes = neighbours.groupBy("group").agg(F.sum("size").alias("volume"))
    edge_counts = (
        purchases.join(neighbours.select(neighbour_key, "group"), neighbour_key)
        .groupBy(node_key, "group")
        .count()
    )
    return materialize(
        join_summary(edge_counts, volumes, "group")
        .join(nodes, node_key)
        .groupBy(node_key, "size", "share")
        .agg(F.max_by("group", F.struct(affinity, "group")).alias("group"))
    )


def _product_groups(
    purchases: DataFrame, customers: DataFrame, products: DataFrame, rounds: int
) -> DataFrame:
    """Add a ``group`` column that clusters products bought by the same customers.

    Each customer's group is seeded with one of their products using weighted MinHash, so similar
    customers tend to share a seed. Each round scans the purchases twice and needs no self-join.
    """
    uniform_hash = (F.pmod(F.xxhash64("product_id"), F.lit(2**30)) + 0.5) / 2**30
    sample_key = F.struct(-F.log(uniform_hash) / F.sqrt("size"), "product_id")
    seed_candidates = purchases.join(products, "product_id").groupBy("customer_id")
    customer_groups = customers.join(
        seed_candidates.agg(F.min_by("product_id", sample_key).alias("group")),
        "customer_id",
    )
    product_groups = _assign_groups_by_affinity(
        purchases, materialize(customer_groups), products
    )
    for _ in range(rounds - 1):
        customer_groups = _assign_groups_by_affinity(
            purchases, product_groups, customers
        )
        product_groups = _assign_groups_by_affinity(
            purchases, customer_groups, products
        )
    return product_groups


def _select_ranked_products(rank_ranges: DataFrame, ranking: DataFrame) -> DataFrame:
    """Expand each inclusive range from ``first`` to ``last`` into its products in ``ranking``."""
    step = block_count(F.col("last") - F.col("first") + 1)
    # Every rank has a match. The outer join only prevents broadcasting the exploded side.
    return (
        rank_ranges.withColumn(
            "start", F.explode(F.sequence("first", F.col("first") + step - 1))
        )
        .withColumn("place", F.explode(F.sequence("start", "last", step)))
        .join(ranking.select("place", "product_id", "size", "share"), "place", "left")
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    since: datetime = HISTORY_START,
    as_of: datetime = RECOMMENDATION_DAY,
    count: int = 10,
    rounds: int = GROUPING_ROUNDS,
) -> DataFrame:
    """Recommend the top ``count`` products that each internet customer has not yet bought.

    A product's score is its share of its group's purchases times the customer's purchase count in
    that group, plus a small global popularity term. Both terms increase with its number of buyers,
    so the exact top results are among the most popular products in the customer's groups and
    overall. This keeps the cost linear in the number of purchases. Fewer than ``count`` products
    are returned only when no others remain. Purchases on or after ``as_of`` are ignored.
    """
    source = ParquetSource(spark, data_dir).dated(since, as_of)
    purchases, purchase_stats = materialize_measured(_purchases(source))
    degree_aggs = F.count("*").alias("size"), (
        F.count("*") / purchase_stats["rows"]
    ).alias("share")
    customers = materialize(purchases.groupBy("customer_id").agg(*degree_aggs))
    products, product_stats = materialize_measured(
        purchases.groupBy("product_id").agg(*degree_aggs)
    )
    product_groups = _product_groups(purchases, customers, products, rounds)
    global_ranking = with_row_numbers(products, [F.desc("size"), "product_id"], "place")
    group_ranking = with_row_numbers(
        product_groups, ["group", F.desc("size"), "product_id"], "place"
    )

    group_stats = group_ranking.groupBy("group").agg(
        F.min("place").alias("first"),
        F.max("place").alias("end"),
        F.sum("size").alias("volume"),
    )
    customer_group_counts = (
        purchases.join(product_groups, "product_id")
        .groupBy("customer_id", "group")
        .count()
    )
    group_ranges = join_summary(customer_group_counts, group_stats, "group").selectExpr(
        "customer_id",
        "first",
        f"least(first + count + {count} - 1, end) AS last",
        f"count / (volume + {_PRIOR_PURCHASES}) AS liking",
    )
    global_ranges = customers.selectExpr(
        "customer_id",
        "1L AS first",
        f"least(size + {count}, {product_stats['rows']}) AS last",
        "0 liking",
    )
    already_purchased = purchases.withColumn("is_owned", F.lit(True))
    score_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    return (
        union_all(
            [
                _select_ranked_products(group_ranges, group_ranking),
                _select_ranked_products(global_ranges, global_ranking),
                already_purchased,
            ]
        )
        .groupBy("customer_id", "product_id")
        .agg(
            F.expr("max(liking * size + share) AS score"),
            F.max("is_owned").alias("is_owned"),
        )
        .filter(F.isnull("is_owned"))
        .withColumn("position", F.row_number().over(score_window))
        .filter(F.col("position") <= count)
        .select("customer_id", "position", "product_id")
    )
