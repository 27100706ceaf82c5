"""Parse free-form dates as a fallback for values that the strict parser rejects."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.datatypes import INT
from starmill.functions.cells import null_if_time_out_of_range
from starmill.functions.text import empty_as_null, lower_ascii

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

# Start of the 100-year window for two-digit years when no run timestamp is given, as in POSIX.
TWO_DIGIT_YEAR_START = 1969

# Capture groups: hour, minute, second, and the "a" or "p" of AM/PM. The time zone is dropped.
_TIME_OF_DAY = (
    r"(?:\A|(?<=[\s,])|(?<=\d)t)(\d\d?)(?=:|\s?[ap]\.?m\b)"
    r"(?::(\d\d)(?::(\d\d)(?:[.,]\d++)?)?)?(?!\d)(?:\s?([ap])\.?m\b\.?)?"
    r"(?:\s?(?:z|utc|gmt|bst|[wce]es?t|[ecmp][sd]t)\b)?(?:\s?[+-]\d\d(?::?\d\d)?\b)?"
)
_DAY = r"\d\d?(?:st|nd|rd|th)?"
_MONTH = rf"\b(?:{'|'.join(name[:3] for name in MONTH_NAMES)})[a-z]*+\.?"
# A time followed only by an optional time zone, so the year must precede it.
_TRAILING_TIME = r"\d\d?(?:(?:[:.]\d++)++|\s?[ap]m)[\sa-z]*+(?:[+-][\d:]++\s*+)?\z"
# Normalise times so _TIME_OF_DAY matches them. Cases, in order: no separators, a colon after the
# date, a colon after the two-digit year of a date with a month name, and dot separators.
_TIME_REWRITES = (
    (r"\b(\d{8})[t ]?(\d\d)(\d\d)(\d\d)(?!\d)", "$1 $2:$3:$4"),
    (
        r"\A([^:]*+)(?<=\d{4}|[a-z]{3}-?\d\d|\d[./-]\d\d?):(?=\d\d?(?:[:.]\d\d|\s?[ap]m))",
        "$1 ",
    ),
    (
        rf"\A(\D*?(?:{_DAY}\s++{_MONTH}|{_MONTH}\s++{_DAY}),?\s++\d\d):(?={_TRAILING_TIME})",
        "$1 ",
    ),
    (r"(?<=\d)(?:\s++(?:at\s++)?|t)(\d\d?)\.(\d\d)\.(\d\d)(?!\d)", " $1:$2:$3"),
)
# Weekday names, ordinal suffixes and stop words don't affect the parsed date.
_FILLER = (
    r"\b(?:(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?|the|of|at|on)\b"
    r"|(?<=\d)(?:st|nd|rd|th)\b"
)
_PART = r"\d++|[a-z]++|[^\s,./'-]"

# (pattern, replacement) pairs that reorder space-separated tokens to "year month day".
_LAYOUTS = (
    (r"(\d{4}) (\d\d?|[a-z]{3,}) (\d\d?)", "$1 $2 $3"),
    (r"(3[2-9]|[4-9]\d) (\d\d?) (\d\d?)", "$1 $2 $3"),
    (r"(\d\d?) ([a-z]{3,}) (\d\d|\d{4})", "$3 $2 $1"),
    (r"([a-z]{3,}) (\d\d?) (\d\d|\d{4})", "$3 $1 $2"),
    (r"(\d\d?|[a-z]{3,}) (\d{4})", "$2 $1 1"),
    (r"(\d{4}) (\d\d?|[a-z]{3,})", "$1 $2 1"),
    (r"(\d{4})(\d\d)(\d\d)", "$1 $2 $3"),
)
_MONTH_FIRST = (r"(0?[1-9]|1[0-2]) (\d\d?) (\d\d|\d{4})", "$3 $1 $2")
_DAY_FIRST = (r"(\d\d?) (0?[1-9]|1[0-2]) (\d\d|\d{4})", "$3 $2 $1")


def _extract_date_parts(text: Column) -> Column:
    date_text = F.regexp_replace(
        F.regexp_replace(text, _TIME_OF_DAY, " "), _FILLER, " "
    )
    return F.array_join(F.regexp_extract_all(date_text, F.lit(_PART), 0), " ")


def _parse_year_month_day(parts: Column, day_first: bool) -> Column:
    numeric = (_DAY_FIRST, _MONTH_FIRST) if day_first else (_MONTH_FIRST, _DAY_FIRST)
    formats = {
        rf"\A{pattern}\z": replacement for pattern, replacement in (*_LAYOUTS, *numeric)
    }
    candidates = (
        F.when(parts.rlike(pattern), F.regexp_replace(parts, pattern, replacement))
        for pattern, replacement in formats.items()
    )
    return F.split(F.coalesce(*candidates), " ")


def _parse_year(digits: Column, run_ts: datetime | None) -> Column:
    start_year = TWO_DIGIT_YEAR_START if run_ts is None else run_ts.year - 50
    expanded_year = F.pmod(digits.cast(INT) - start_year, F.lit(100)) + start_year
    return F.when(F.length(digits) == 2, expanded_year).otherwise(digits.cast(INT))


def _parse_month(token: Column) -> Column:
    month = F.when(token.rlike(r"\d"), token.cast(INT))
    for number, name in enumerate(MONTH_NAMES, start=1):
        month = month.when(F.lit(name).startswith(token), number)
    return month


def _parse_time_of_day(text: Column) -> tuple[Column, Column, Column]:
    hour, minute, second = (
        F.coalesce(
            empty_as_null(F.regexp_extract(text, _TIME_OF_DAY, group)).cast(INT),
            F.lit(0),
        )
        for group in (1, 2, 3)
    )
    am_pm = F.regexp_extract(text, _TIME_OF_DAY, 4)
    hour = F.when(am_pm == "", hour).when(
        hour <= 12, hour % 12 + (am_pm == "p").cast(INT) * 12
    )
    return hour, minute, F.when(second < 60, second)


def with_free_form_time(
    df: DataFrame,
    output_col: str,
    cell: Column,
    day_first: bool = False,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Add ``output_col`` with ``cell`` parsed as a free-form timestamp, or null if invalid.

    Supports English month names and abbreviations, weekdays, ordinals, common separators,
    two-digit years, ``YYYYMMDD[HHMMSS]`` and 12-hour times. ``03.04.12`` is parsed month first
    unless ``day_first`` is set. In both modes, a number that can't be a month is the day, and a
    leading number that can't be a day is the year. Two-digit years resolve to between 50 years
    before and 49 years after ``run_ts``. The result never depends on the current date, so a time
    without a date returns null.

    Takes a DataFrame because each intermediate column is referenced many times by the next step.
    """
    text = F.col("_text")
    parts = F.col("_parts")
    ymd = F.col("_date")
    date_fields = _parse_year(ymd[0], run_ts), _parse_month(ymd[1]), ymd[2].cast(INT)
    ts = F.try_make_timestamp(*date_fields, *_parse_time_of_day(text))
    normalized = lower_ascii(cell)
    for rewrite_rule in _TIME_REWRITES:
        normalized = F.regexp_replace(normalized, *rewrite_rule)
    steps = {
        "_text": normalized,
        "_parts": _extract_date_parts(text),
        "_date": _parse_year_month_day(parts, day_first),
        output_col: null_if_time_out_of_range(ts),
    }
    for column, expr in steps.items():
        # Exploding a one-element array stops filter pushdown from inlining the step at every use.
        df = df.withColumn(column, F.explode(F.array(expr)))
    return df.drop("_text", "_parts", "_date")
