"""Exact frequent itemset mining using level-wise (Apriori-style) candidate generation.

Candidates are generated only from two frequent itemsets that share a basket and differ in their
last item, so the cost scales with the result size rather than the number of possible itemsets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.operators.combine import block_count, join_in_blocks, union_all
from starmill.scratch import materialize, materialize_measured


@dataclass(frozen=True)
class FrequentItemsets:
    """Frequent itemsets grouped by size.

    ``by_size[n]`` holds each n-itemset's ascending ``items`` and its support count, ``baskets``.
    """

    basket_count: int
    by_size: dict[int, DataFrame]


def _generate_candidate_occurrences(
    occurrences: DataFrame, min_baskets: int
) -> DataFrame:
    """Extend the ``prefix + [item]`` itemsets in each basket to candidates one item larger.

    Up to ``min_baskets - 1`` of each itemset's largest baskets are excluded from the self-join.
    No frequent itemset is lost: both of its parent itemsets occur in too many larger baskets for
    its smallest basket to be excluded. The candidates are then looked up in the excluded baskets.
    """
    itemset_keys = ["prefix", "item"]
    occurrence_keys = ["basket", "prefix", "item"]
    size_window = Window.partitionBy(*itemset_keys).orderBy(F.desc("blocks"), "basket")
    ranked = occurrences.filter("blocks > 1").withColumn(
        "rank", F.row_number().over(size_window)
    )
    excluded = materialize(ranked.filter(F.col("rank") < min_baskets).drop("rank"))
    included = materialize(occurrences.join(excluded, occurrence_keys, "left_anti"))

    def rename_to_next_item(rows: DataFrame) -> DataFrame:
        return rows.withColumnRenamed("item", "next_item")

    pairs = join_in_blocks(
        included, rename_to_next_item(included), ["basket", "prefix"], "item"
    )
    pairs = materialize(pairs.filter("item < next_item"))
    candidates = pairs.select(*itemset_keys, "next_item").distinct()
    left_excluded = candidates.join(excluded, itemset_keys).join(
        rename_to_next_item(occurrences), ["basket", "prefix", "next_item"], "left_semi"
    )
    right_excluded = candidates.join(
        rename_to_next_item(excluded), ["prefix", "next_item"]
    ).join(included, occurrence_keys, "left_semi")
    return union_all([pairs, left_excluded, right_excluded]).selectExpr(
        "basket", "blocks", "concat(prefix, array(item)) AS prefix", "next_item AS item"
    )


def find_frequent_itemsets(
    rows: DataFrame,
    basket_col: str,
    item_col: str,
    min_baskets: int,
    max_size: int | None = None,
) -> FrequentItemsets:
    """Find all itemsets of up to ``max_size`` items that occur in at least ``min_baskets`` baskets.

    ``max_size`` must be at least 2. An item is paired within a large basket only if it also occurs
    in ``min_baskets - 1`` other baskets at least as large, so any number of very large baskets
    with little overlap cost no more than a scan.
    """
    basket_items = materialize(
        rows.select(basket_col, item_col).toDF("basket", "item").dropna().distinct()
    )
    sizes, basket_stats = materialize_measured(basket_items.groupBy("basket").count())
    large_baskets = sizes.select(
        "basket", block_count(F.col("count")).alias("blocks")
    ).filter("blocks > 1")
    candidates = (
        basket_items.join(large_baskets, "basket", "left")
        .fillna({"blocks": 1})
        .withColumn("prefix", F.slice(F.array("item"), 1, 0))
    )
    by_size = {}
    while True:
        frequent, itemset_stats = materialize_measured(
            candidates.groupBy("prefix", "item")
            .agg(F.count("*").alias("baskets"))
            .filter(F.col("baskets") >= min_baskets)
        )
        size = len(by_size) + 1
        by_size[size] = frequent.selectExpr(
            "concat(prefix, array(item)) AS items", "baskets"
        )
        # Apriori property: an itemset one item larger needs all size + 1 subsets to be frequent.
        if size > 1 and (size == max_size or itemset_stats["rows"] <= size):
            return FrequentItemsets(basket_stats["rows"], by_size)
        occurrences = materialize(
            candidates.join(frequent, ["prefix", "item"], "left_semi")
        )
        candidates = _generate_candidate_occurrences(occurrences, min_baskets)
