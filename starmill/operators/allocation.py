"""Allocate a group's amounts pro rata across its members so that the shares sum exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.money import from_units, to_units
from starmill.operators.combine import join_summary


def _prorate(units: Column, weight: Column, total: Column) -> Column:
    """Compute ``units * weight / total``, truncated toward zero.

    Slower decimal arithmetic is used only for values that could overflow a bigint.
    """

    def compute_share(factor_type: str, total_type: str) -> Column:
        product = units.cast(factor_type) * weight.cast(factor_type)
        return F.call_function("div", product, total.cast(total_type))

    fits_bigint = (F.abs(units) + 1) * total.cast("double") < 2**62
    return F.when(fits_bigint, compute_share("bigint", "bigint")).otherwise(
        compute_share("decimal(18,0)", "decimal(38,0)")
    )


def allocate(
    members: DataFrame,
    groups: DataFrame,
    *,
    group_key: str,
    member_key: str,
    weight: str,
    amounts: Sequence[str],
) -> DataFrame:
    """Return one row per member of a group in ``groups``, with its share of the ``amounts``.

    Shares are proportional to ``weight`` and truncated toward zero to four decimal places. Null
    and negative weights count as 0, and a group with zero total weight is split evenly. The
    rounding remainder goes to the member with the highest weight, with ties broken by lowest key.
    """
    member = F.col(member_key)
    member_weight = F.col("_weight")
    total_weight = F.col("_total")
    weighted = members.select(
        group_key,
        member_key,
        F.greatest(to_units(F.col(weight)), F.lit(0)).alias("_weight"),
    )
    totals = weighted.groupBy(group_key).agg(
        F.sum(member_weight.cast("decimal(18,0)")).alias("_total"),
        F.count("*").alias("_members"),
        F.min_by(member, F.struct(-member_weight, member)).alias("_heaviest"),
    )
    group_units = groups.select(
        group_key, *(to_units(F.col(name)).alias(name) for name in amounts)
    )

    # Assign the full amount to the highest-weight member, then subtract the other members' shares
    # using offsetting rows. This allocates the remainder without a second join.
    is_top_member = member == F.col("_heaviest")
    numerator = F.when(total_weight > 0, member_weight).otherwise(1)
    denominator = F.when(total_weight > 0, total_weight).otherwise(F.col("_members"))

    def compute_initial_share(units: Column) -> Column:
        return F.when(is_top_member, units).otherwise(
            _prorate(units, numerator, denominator)
        )

    sign = F.col("_sign")
    return (
        join_summary(weighted, totals.join(group_units, group_key), group_key)
        .withColumns({name: compute_initial_share(F.col(name)) for name in amounts})
        .withColumn(
            "_sign",
            F.explode(F.when(is_top_member, F.lit([1])).otherwise(F.lit([1, -1]))),
        )
        .withColumn(member_key, F.when(sign > 0, member).otherwise(F.col("_heaviest")))
        .groupBy(member_key, group_key)
        .agg(*(from_units(F.sum(sign * F.col(name))).alias(name) for name in amounts))
    )
