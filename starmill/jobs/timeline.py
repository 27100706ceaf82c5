"""Default run timestamps for jobs that replay several runs over the same input tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.dates import timestamp_literal, utc

FIRST_RUN = utc("2012-01-01")
MIDDLE_RUN = utc("2013-01-01")
FINAL_RUN = utc("2015-01-01")
ALL_RUNS = (FIRST_RUN, MIDDLE_RUN, FINAL_RUN)


def split_at(
    df: DataFrame, column: str, split_ts: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` on timestamp ``column`` into rows before ``split_ts`` and rows at or after it."""
    is_before = F.col(column) < timestamp_literal(split_ts)
    return df.filter(is_before), df.filter(~is_before)
