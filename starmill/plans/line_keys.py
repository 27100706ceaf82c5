"""Gapless surrogate keys for order lines, for consumers that require a contiguous sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.datatypes import BIGINT, INT, schema_of
from starmill.mart.model import Table
from starmill.mart.store import Mart, Release
from starmill.operators.ordering import with_row_numbers

LINE_KEYS = Table(
    "line_keys",
    schema_of(sales_order_detail_id=BIGINT, batch=INT, sale_sk=BIGINT),
    key="sales_order_detail_id",
    surrogate="sale_sk",
)


def assign_line_keys(mart: Mart, dated_lines: DataFrame, batch_number: int) -> Release:
    """Assign surrogate keys to new lines, continuing after the highest stored key.

    New keys are ordered by ``order_date`` (nulls last), then by order and line id. Existing lines
    keep their keys.
    """
    draft = mart.draft()
    new_lines = dated_lines.select("order_date", "sales_order_id", LINE_KEYS.key).join(
        draft.read(LINE_KEYS), LINE_KEYS.key, "left_anti"
    )
    sort_keys = [F.asc_nulls_last("order_date"), "sales_order_id", LINE_KEYS.key]
    keyed_lines = with_row_numbers(
        new_lines, sort_keys, LINE_KEYS.surrogate, draft.stored(LINE_KEYS).last_key
    )
    draft.append(LINE_KEYS, keyed_lines.withColumn("batch", F.lit(batch_number)))
    return draft.publish()
