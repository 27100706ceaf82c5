"""Parse raw strings into typed values, and format typed values for bulk loading.

Every parser ignores leading and trailing ASCII whitespace and returns null for invalid input, so
malformed values cannot fail a job. Parsed values are never converted through binary floating point.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DecimalType

from starmill.datatypes import BIGINT, MONEY, TEXT
from starmill.functions.dates import timestamp_literal, utc
from starmill.functions.text import NULL_MARKER, lower_ascii, strip_ascii

# Accepted string representations of true and false.
TRUE_WORDS = ("1", "t", "true", "yes", "y")
FALSE_WORDS = ("0", "f", "false", "no", "n")

# Day 0 of spreadsheet serial dates.
SERIAL_EPOCH = utc("1899-12-30")

# Timestamps outside this range are treated as invalid.
EARLIEST_TIME = utc("1678-01-01")
LATEST_TIME = utc("2261-12-31 23:59:59")

_SECONDS_PER_DAY = int(timedelta(days=1).total_seconds())


def _anchor_pattern(pattern: str) -> str:
    return rf"\A\s*+{pattern}\s*+\z"


_NUMBER = _anchor_pattern(r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?")
_PLAIN_NUMBER = _anchor_pattern(r"[+-]?\d++\.?\d*+")
# Matches each mantissa digit after the first 19 significant digits.
_SURPLUS_DIGIT = r"(?<kept>\A\s*+[+-]?[0.]*+(?:\d\.?){19}|(?!\A)\G\.?)\d"

_TIME_OF_DAY = r"(?:[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)?"
# Optional fraction (only after seconds) and UTC offset (after any time). Neither is captured.
_TIME_SUFFIX = r"(?:(?<=:\d\d)(?:(?<=:\d\d:\d\d)\.\d++)?(?:Z|[+-]\d\d:\d\d)?)?"
_ISO_TIME = _anchor_pattern(rf"(\d{{4}}-\d\d-\d\d{_TIME_OF_DAY}|\d{{4}}){_TIME_SUFFIX}")
_SLASHED_TIME = _anchor_pattern(
    rf"(\d\d?)/(\d\d?)/(\d{{4}})({_TIME_OF_DAY}){_TIME_SUFFIX}"
)
_SERIAL = _anchor_pattern(r"(\d{5})(?:\.(\d++))?")


def is_missing(cell: Column) -> Column:
    """Return whether the cell is null, blank or the null marker."""
    return cell.isNull() | strip_ascii(cell).isin("", NULL_MARKER)


def _parse_scientific(number: Column, decimal_type: DecimalType) -> Column:
    """Parse scientific notation, checking the magnitude to avoid expanding extreme exponents."""
    magnitude = F.abs(number.cast("double"))
    return F.when(magnitude < 1e-9, F.lit(0).cast(decimal_type)).when(
        magnitude < 1e20, number.try_cast(decimal_type)
    )


def read_integer(cell: Column) -> Column:
    """Parse a bigint, truncating toward zero (``'-1.9'`` is -1, ``'1e3'`` is 1000).

    Returns null on overflow.
    """
    # Zero out digits beyond bigint precision so the decimal cast cannot round up.
    truncated = F.regexp_replace(cell, _SURPLUS_DIGIT, "${kept}0")
    return F.when(
        cell.rlike(_PLAIN_NUMBER), F.substring_index(cell, ".", 1).try_cast(BIGINT)
    ).when(
        cell.rlike(_NUMBER),
        _parse_scientific(truncated, DecimalType(38, 19)).try_cast(BIGINT),
    )


def read_amount(cell: Column) -> Column:
    """Parse a ``decimal(18,4)``, rounding half away from zero. Returns null on overflow."""
    return F.when(cell.rlike(_PLAIN_NUMBER), cell.try_cast(MONEY)).when(
        cell.rlike(_NUMBER), _parse_scientific(cell, MONEY)
    )


def read_flag(cell: Column) -> Column:
    """Parse a boolean using ``TRUE_WORDS`` and ``FALSE_WORDS``, ignoring ASCII case."""
    token = lower_ascii(strip_ascii(cell))
    return F.when(token.isin(*TRUE_WORDS), True).when(token.isin(*FALSE_WORDS), False)


def _parse_serial_time(cell: Column) -> Column:
    days = F.regexp_extract(cell, _SERIAL, 1).cast(BIGINT)
    # As a fraction of a day, a whole second has seven decimal digits, then a repeating three-digit
    # block. With the repeats collapsed, 13 digits resolve any fraction to the correct second.
    fraction = F.regexp_replace(
        F.regexp_extract(cell, _SERIAL, 2), r"\A(\d{7}(\d{3}))\2++", "$1"
    )
    scaled = F.rpad(fraction, 13, "0").cast(BIGINT) * _SECONDS_PER_DAY
    seconds = F.call_function("div", scaled, F.lit(10**13))
    return F.timestamp_seconds(
        days * _SECONDS_PER_DAY + seconds + int(SERIAL_EPOCH.timestamp())
    )


def null_if_time_out_of_range(ts: Column) -> Column:
    """Return ``ts`` if it is between ``EARLIEST_TIME`` and ``LATEST_TIME``, otherwise null."""
    return F.when(
        ts.between(timestamp_literal(EARLIEST_TIME), timestamp_literal(LATEST_TIME)), ts
    )


def read_time(cell: Column) -> Column:
    """Parse a timestamp, truncated to whole seconds.

    Accepts ``YYYY-MM-DD`` and ``M/D/YYYY`` with an optional time of day, a year alone, and a
    five-digit spreadsheet serial date with any fraction. UTC offsets are dropped, not applied.
    """
    us_date = F.when(
        cell.rlike(_SLASHED_TIME), F.regexp_replace(cell, _SLASHED_TIME, "$3-$1-$2$4")
    )
    return null_if_time_out_of_range(
        F.coalesce(
            F.try_to_timestamp(F.regexp_extract(cell, _ISO_TIME, 1)),
            F.try_to_timestamp(us_date),
            F.when(cell.rlike(_SERIAL), _parse_serial_time(cell)),
        )
    )


def render(value: Column, data_type: DataType) -> Column:
    """Format a typed value as a string for bulk loading, preserving nulls.

    Booleans become ``t`` or ``f``. Decimals drop trailing zeros but keep at least one decimal
    place. Timestamps use ``YYYY-MM-DD HH:MM:SS``, with fractional seconds only if nonzero.
    """
    if isinstance(data_type, BooleanType):
        return F.when(value, "t").when(~value, "f")
    if isinstance(data_type, DecimalType):
        return F.regexp_replace(value.cast(TEXT), r"(\.\d+?)0+\z", "$1")
    return value.cast(TEXT)
