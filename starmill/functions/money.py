"""Exact arithmetic on monetary amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmill.datatypes import BIGINT, MONEY, MONEY_TOTAL

SMALLEST_AMOUNT = Decimal(1).scaleb(-MONEY.scale)


def line_amount() -> Column:
    """Return the order line amount before discount."""
    return F.col("order_qty") * F.col("unit_price")


def sum_money(amount: Column | str) -> Column:
    """Sum a monetary column exactly, ignoring nulls. Returns 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def sum_count(count: Column | str) -> Column:
    """Sum an integer column, ignoring nulls. Returns 0 if there are no non-null values."""
    return F.coalesce(F.sum(count), F.lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is 0.

    Dividing high-precision decimals directly would keep only six decimal places.
    """
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def to_units(amount: Column) -> Column:
    """Convert an amount to integer units of 0.0001."""
    return (amount * 10**MONEY.scale).cast(BIGINT)


def from_units(units: Column) -> Column:
    """Convert integer units of 0.0001 to an amount."""
    return (units * F.lit(SMALLEST_AMOUNT)).cast(MONEY)
