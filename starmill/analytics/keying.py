"""Detect keying errors in order lines before they are booked, and propose corrections.

The candidates for an entered value are the value itself and any value that a known error type could
have turned into it. Each is weighted by its historical frequency times the probability of that
error. For example, a quantity of 12 is a likely error for an individual, but not for a store.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.datatypes import BIGINT, INT, MONEY, TEXT
from starmill.mart.model import RESELLER
from starmill.plans import extracts
from starmill.scratch import materialize
from starmill.sources.tables import ParquetSource

# Number of log-scale buckets per factor of ten in the ratio of unit price to list price.
_PRICE_BUCKET_STEPS = 4
# Number of places each error type shifts a price's decimal point to the right.
_DECIMAL_SHIFT_ERRORS = {"times_10": 1, "times_100": 2, "tenth": -1, "hundredth": -2}


def _with_line_features(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add the ``price`` bucket and ``quantity`` features used to score lines."""
    price_ratio = F.try_divide(F.col("unit_price").cast("double"), F.col("list_price"))
    return lines.join(
        products.select("product_id", "list_price"), "product_id", "left"
    ).select(
        *lines.columns,
        F.round(_PRICE_BUCKET_STEPS * F.log10(price_ratio)).cast(BIGINT).alias("price"),
        F.col("order_qty").cast(BIGINT).alias("quantity"),
    )


def _quantity_candidates(pack_sizes: Sequence[int]) -> dict[str, Column]:
    """Map each error type to its corrected quantity, or null where the error does not apply."""
    quantity = F.col("quantity")
    doubled_digit_pattern = r"\A(-?\d*?)(\d)\2"
    digits = quantity.cast(TEXT)
    factors = {"extra_zero": 10} | {f"pack_of_{size}": size for size in pack_sizes}
    return {
        "doubled_digit": F.when(
            digits.rlike(doubled_digit_pattern),
            F.regexp_replace(digits, doubled_digit_pattern, "$1$2"),
        ),
        **{
            error_type: F.when(quantity % n == 0, quantity / n)
            for error_type, n in factors.items()
        },
    }


def _score_keying_errors(
    lines: DataFrame,
    booked_counts: DataFrame,
    feature: str,
    candidates: Mapping[str, Column],
    slip_rate: float,
) -> DataFrame:
    """Score each distinct value of ``feature`` once per customer type, rather than once per line.

    The ``<feature>_verdict`` struct holds the error probability (``chance``), the most likely
    error type (``slip``) and the corrected value (``meant``).
    """
    candidate_structs = (
        F.struct(
            F.lit(error_type).cast(TEXT).alias("slip"),
            candidate.cast(BIGINT).alias("meant"),
        )
        for error_type, candidate in {None: F.col(feature), **candidates}.items()
    )
    value_counts = booked_counts.groupBy("is_store", F.col(feature).alias("meant")).agg(
        F.sum("count").alias("seen")
    )
    is_error = F.isnotnull("slip")
    frequency = F.coalesce("seen", F.lit(0))
    # Add one to the entered value's count so that an unseen value is not automatically an error.
    weight = F.when(is_error, slip_rate * frequency).otherwise(frequency + 1)
    best_candidate = F.max(F.when(is_error, F.struct(weight, "slip", "meant")))
    probability = F.sum(F.when(is_error, weight).otherwise(0)) / F.sum(weight)
    prediction = F.struct(
        F.round(probability, 4).alias("chance"),
        best_candidate["slip"].alias("slip"),
        best_candidate["meant"].alias("meant"),
    )
    return materialize(
        lines.select("is_store", feature)
        .distinct()
        .select("*", F.inline(F.array(*candidate_structs)))
        .filter(~is_error | (F.col("meant") != F.col(feature)))
        .join(value_counts, ["is_store", "meant"], "left")
        .groupBy("is_store", feature)
        .agg(prediction.alias(f"{feature}_verdict"))
    )


def entered_line_corrections(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.5,
    slip_rate: float = 0.003,
    pack_sizes: Sequence[int] = (6, 12),
) -> DataFrame:
    """Estimate the probability of a keying error in each entered line and propose corrections.

    Price errors are shifted decimal points. Quantity errors are a doubled digit, an extra zero or
    units entered instead of packs. ``slip_rate`` is the prior probability of each error type. When
    the estimate reaches ``threshold``, ``price_slip`` or ``quantity_slip`` names the error and the
    proposed value corrects it; otherwise the entered value is proposed unchanged.

    Historical frequencies come from all booked orders with no entered lines. Null values and prices
    without a positive ratio to a list price are never flagged. Lines with no matching order header
    are scored as belonging to an individual customer.
    """
    source = ParquetSource(spark, data_dir)
    products = source.table("products")
    entered_lines = source.table("entered_lines")
    orders = materialize(
        extracts.order_headers(source).selectExpr(
            "order_id AS sales_order_id", f"{RESELLER.condition} AS is_store"
        )
    )
    booked_orders = orders.join(
        entered_lines.select("sales_order_id").distinct(), "sales_order_id", "left_anti"
    )
    booked_counts = materialize(
        _with_line_features(
            source.table("order_details").join(booked_orders, "sales_order_id"),
            products,
        )
        .groupBy("is_store", "price", "quantity")
        .count()
    )
    enriched_lines = entered_lines.join(orders, "sales_order_id", "left").fillna(
        {"is_store": False}
    )
    lines = materialize(_with_line_features(enriched_lines, products))

    candidates_by_feature = {
        "price": {
            error_type: F.col("price") - _PRICE_BUCKET_STEPS * n
            for error_type, n in _DECIMAL_SHIFT_ERRORS.items()
        },
        "quantity": _quantity_candidates(pack_sizes),
    }
    scored_lines = lines
    for feature, candidates in candidates_by_feature.items():
        predictions = _score_keying_errors(
            lines, booked_counts, feature, candidates, slip_rate
        )
        prediction = F.col(f"{feature}_verdict")
        scored_lines = scored_lines.join(
            predictions, ["is_store", feature], "left"
        ).withColumn(
            f"{feature}_slip",
            F.when(prediction["chance"] >= threshold, prediction["slip"]),
        )

    proposed_price = F.col("unit_price")
    for error_type, places in _DECIMAL_SHIFT_ERRORS.items():
        corrected_price = (
            F.col("unit_price") * F.lit(Decimal(10) ** -places)
        ).try_cast(MONEY)
        proposed_price = F.when(
            F.col("price_slip") == error_type, corrected_price
        ).otherwise(proposed_price)
    corrected_qty = F.when(
        F.isnotnull("quantity_slip"), F.col("quantity_verdict.meant").cast(INT)
    )
    probability = F.greatest(
        "price_verdict.chance", "quantity_verdict.chance", F.lit(0.0)
    )
    return scored_lines.select(
        *entered_lines.columns,
        probability.alias("error_chance"),
        "price_slip",
        proposed_price.alias("proposed_price"),
        "quantity_slip",
        F.coalesce(corrected_qty, "order_qty").alias("proposed_qty"),
    )
