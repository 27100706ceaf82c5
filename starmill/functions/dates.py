"""Date expressions and UTC timestamp helpers."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmill.datatypes import SMALLINT


def utc(moment: datetime | str) -> datetime:
    """Convert a datetime or ISO string to a UTC datetime. Naive values are assumed to be UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def timestamp_literal(moment: datetime) -> Column:
    """Build a timestamp literal that is independent of the driver's time zone."""
    return F.expr(f"TIMESTAMP_LTZ '{utc(moment).isoformat()}'")


def truncate_to_seconds(ts: Column | str) -> Column:
    """Truncate a timestamp to whole seconds."""
    return F.date_trunc("second", ts)


def month_start(ts: Column | str) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return F.trunc(ts, "month")


def month_number(ts: Column | str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return F.year(ts) * 12 + F.month(ts)


def date_key(ts: Column | str) -> Column:
    """Convert a date or timestamp to an integer YYYYMMDD date key."""
    return F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)


def month_of_key(key: Column) -> Column:
    """Return the first day of the month for a YYYYMMDD date key."""
    return F.make_date(
        (key / 10000).cast("int"), (key / 100).cast("int") % 100, F.lit(1)
    )


def calendar_columns(date_col: Column) -> list[Column]:
    """Build the date dimension columns. Weekdays run from 1 (Monday) to 7 (Sunday)."""
    parts = {
        "year": F.year(date_col),
        "quarter": F.quarter(date_col),
        "month": F.month(date_col),
        "day": F.dayofmonth(date_col),
        "weekday": F.weekday(date_col) + 1,
    }
    return [
        date_key(date_col).alias("date_key"),
        date_col.alias("date_actual"),
        *(part.cast(SMALLINT).alias(name) for name, part in parts.items()),
    ]
