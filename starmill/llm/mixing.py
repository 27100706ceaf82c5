"""Mix a corpus to target weights by allocating a token budget over a hierarchy of groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.llm.frames import (
    join_lookup,
    temp_column_name,
    materialize,
    materialize_with_metrics,
)

SLICE_ROWS = 4096
# Weights are scaled to integers relative to their level's maximum, so that all sums are exact.
_WEIGHT_SCALE = 10**9


@dataclass(frozen=True)
class Level:
    """One level of the hierarchy: its grouping column and the relative weights of sibling nodes.

    A key of ``weights`` is either a column value or a full path such as ``("web", "en")``, which
    takes precedence. Unlisted values, including null if it is not listed, get ``default``.
    """

    column: str
    weights: Mapping[str | None | tuple, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if min([self.default, *self.weights.values()]) < 0:
            raise ValueError("weights must not be negative")

    def weight(self, path: Column) -> Column:
        """Return the integer-scaled weight of the node at ``path``."""
        unit = (max([self.default, *self.weights.values()]) or 1) / _WEIGHT_SCALE
        by_path, by_value = [], []
        for key, weight in self.weights.items():
            names = key if isinstance(key, tuple) else (key,)
            entry = [
                F.lit(list(names)).cast("array<string>"),
                F.lit(round(weight / unit)),
            ]
            (by_path if isinstance(key, tuple) else by_value).extend(entry)
        lookups = ((by_path, path), (by_value, F.slice(path, -1, 1)))
        matches = (
            F.try_element_at(F.create_map(*pairs), key)
            for pairs, key in lookups
            if pairs
        )
        return F.coalesce(*matches, F.lit(round(self.default / unit))).cast("long")


def _allocate_by_weight(nodes: DataFrame) -> DataFrame:
    """Split each ``parent``'s ``offer`` among its children by ``weight``, up to their ``capacity``.

    Children are ordered by capacity per weight. A child is capped (``short``) if its share of the
    remaining budget reaches its capacity. Uncapped children split the rest, with rounding applied
    to cumulative sums so that no tokens are lost.
    """
    sibling_window = Window.partitionBy("parent")
    ordered_window = sibling_window.orderBy(F.col("capacity") / F.col("weight"), "path")
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    capacity = F.col("capacity")
    weight = F.col("weight")
    is_capped = F.col("short")

    def prorate(amount: Column, part: Column, total: Column) -> Column:
        return F.call_function("div", amount.cast("decimal(19, 0)") * part, total)

    remaining_budget = F.col("offer") - F.sum(capacity).over(running_window) + capacity
    remaining_weight = (
        F.sum(weight).over(sibling_window) - F.sum(weight).over(running_window) + weight
    )
    uncapped_budget = F.col("offer") - F.sum(
        F.when(is_capped, capacity).otherwise(0)
    ).over(sibling_window)
    uncapped_weight = F.sum(F.when(~is_capped, weight))
    running_weight = uncapped_weight.over(running_window)
    total_weight = uncapped_weight.over(sibling_window)
    share = prorate(uncapped_budget, running_weight, total_weight) - prorate(
        uncapped_budget, running_weight - weight, total_weight
    )
    return nodes.withColumn(
        "short", capacity <= prorate(remaining_budget, weight, remaining_weight)
    ).select(
        "path",
        F.when(is_capped, capacity).otherwise(F.least(share, capacity)).alias("budget"),
    )


def allocate_leaf_budgets(
    leaves: DataFrame, levels: Sequence[Level], total_tokens: int, max_epochs: float
) -> DataFrame:
    """Add the token ``budget`` to ``leaves``, which have a ``path`` and a ``supply`` of tokens.

    A node's capacity is the number of tokens its leaves supply in ``max_epochs``. Excess budget is
    redistributed to its siblings first, and to its ancestors' siblings only once those are full.
    Leaves with no capacity, or with a weight of 0 anywhere on their path, are excluded.
    """
    paths = [F.slice("path", 1, depth + 1) for depth in range(len(levels))]
    epochs = F.lit(max_epochs).cast("decimal(15, 6)")
    usable = leaves.withColumn(
        "capacity", F.floor(F.col("supply") * epochs).cast("long")
    )
    usable = usable.filter("capacity > 0")
    for level, path in zip(levels, paths):
        usable = usable.filter(level.weight(path) > 0)

    budgets = None
    for depth, (level, path) in enumerate(zip(levels, paths)):
        nodes = usable.groupBy(path.alias("path")).agg(
            F.sum("capacity").alias("capacity")
        )
        nodes = nodes.withColumns(
            {"parent": F.slice("path", 1, depth), "weight": level.weight(F.col("path"))}
        )
        if budgets is None:
            budgets = _allocate_by_weight(
                nodes.withColumn("offer", F.lit(total_tokens).cast("long"))
            )
        else:
            budgets = _allocate_by_weight(
                nodes.join(budgets.toDF("parent", "offer"), "parent")
            )
    return leaves.join(budgets, "path")


def _epoch_sort_key(doc_hash: Column, epoch: Column, seed: int) -> Column:
    """Return a document's pseudorandom sort key for one epoch, in the range [0, 2**62)."""
    return F.shiftrightunsigned(F.xxhash64(doc_hash, epoch, F.lit(seed)), 2)


def _find_cutoff_groups(groups: DataFrame, order_col: str) -> DataFrame:
    """Return the group in each leaf where the cumulative token count reaches ``wanted``.

    In the result, ``wanted`` is the number of tokens still needed from that group.
    """
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(order_col)
    ) - F.col("tokens")
    return groups.withColumn("wanted", F.col("wanted") - preceding_tokens).filter(
        "wanted > 0 AND wanted <= tokens"
    )


def _find_partial_epoch_cutoffs(
    doc_sizes: DataFrame, plan: DataFrame, seed: int, slice_rows: int
) -> DataFrame:
    """Return the sort key where each leaf's final, partial epoch ends and the tokens taken there.

    To avoid sorting a whole leaf, its key range is split into slices of about ``slice_rows``
    documents. Per-slice token sums locate the cutoff, and only the slice containing it is sorted.
    """
    keyed_docs = (
        doc_sizes.join(plan.filter("wanted > 0"), "path")
        .withColumn("draw", _epoch_sort_key(F.col("identity"), F.col("epochs"), seed))
        .withColumn(
            "slice", F.expr(f"draw div ({2**62} div ceil(documents / {slice_rows}))")
        )
    )
    token_sum = F.sum("tokens").alias("tokens")
    cutoff_slices = materialize(
        _find_cutoff_groups(
            keyed_docs.groupBy("path", "wanted", "slice").agg(token_sum), "slice"
        )
    )
    slice_docs = (
        keyed_docs.drop("wanted")
        .join(cutoff_slices.drop("tokens"), ["path", "slice"])
        .groupBy("path", "wanted", "draw")
        .agg(token_sum, F.count("*").alias("repeats"))
    )
    return _find_cutoff_groups(slice_docs, "draw").selectExpr(
        "path", "draw AS last_draw", "wanted div repeats AS last_tokens"
    )


def mix_to_weights(
    docs: DataFrame,
    levels: Sequence[Level],
    total_tokens: int | None = None,
    max_epochs: float = 1,
    seed: int = 0,
    *,
    tokens: str = "n_tokens",
    doc_id: str = "doc_id",
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Sample ``total_tokens`` from ``docs`` in the proportions of ``levels``, as supply allows.

    ``tokens`` is a column of token counts, and the total defaults to their sum. Each leaf gets a
    budget from :func:`allocate_leaf_budgets`. Its documents are put in a new seeded order for each
    epoch and selected until the budget is met. A row is returned once per ``epoch`` (from 0) that
    selects it, with its full text and with ``tokens_taken``: its full token count, except for the
    document at the cutoff. These two overwrite columns of the same names; others pass through.

    Null is a group value like any other. Rows whose count is null or not positive are never
    selected. Rows of one leaf with the same id (including null) and count share a sort key; if the
    cutoff falls there, each gets an equal share, rounded down. Empty input gives empty output.
    The result doesn't depend on partitioning or on ``slice_rows``.
    """
    if not levels or max_epochs <= 0 or (total_tokens or 0) < 0:
        raise ValueError(
            "mixing needs a level, positive max_epochs and a total of 0 or more"
        )
    path = F.array(*(F.col(level.column).cast("string") for level in levels))
    token_count = F.col(tokens).cast("long")
    doc_hash = F.xxhash64(doc_id, token_count)
    doc_sizes, metrics = materialize_with_metrics(
        docs.select(path, token_count, doc_hash).toDF("path", "tokens", "identity"),
        supply=F.sum(F.greatest("tokens", F.lit(0))),
    )
    doc_sizes = doc_sizes.filter("tokens > 0")
    total_tokens = (metrics["supply"] or 0) if total_tokens is None else total_tokens
    leaves = materialize(
        doc_sizes.groupBy("path").agg(
            F.sum("tokens").alias("supply"), F.count("*").alias("documents")
        )
    )
    plan = materialize(
        allocate_leaf_budgets(leaves, levels, total_tokens, max_epochs).selectExpr(
            "path",
            "documents",
            "budget div supply AS epochs",
            "budget % supply AS wanted",
        )
    )
    cutoffs = materialize(
        plan.join(
            _find_partial_epoch_cutoffs(doc_sizes, plan, seed, slice_rows),
            "path",
            "left",
        )
    )

    joined, lookup_col = join_lookup(docs, path, cutoffs, "inner")
    leaf = F.col(lookup_col)
    epoch_col = temp_column_name()
    taken_col = temp_column_name()
    sort_key = _epoch_sort_key(doc_hash, leaf.epochs, seed)
    partial_epoch_tokens = F.when(sort_key < leaf.last_draw, token_count).when(
        sort_key == leaf.last_draw, leaf.last_tokens
    )
    tokens_by_epoch = F.array_append(
        F.array_repeat(token_count, leaf.epochs.cast("int")), partial_epoch_tokens
    )
    return (
        joined.select("*", F.posexplode(tokens_by_epoch).alias(epoch_col, taken_col))
        .filter(F.col(taken_col) > 0)
        .withColumns({"epoch": F.col(epoch_col), "tokens_taken": F.col(taken_col)})
        .drop(lookup_col, epoch_col, taken_col)
    )
