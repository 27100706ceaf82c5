"""Cast DataFrame columns to a target schema, or to strings for export."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from starmill.datatypes import BIGINT, FLAG, MONEY, TEXT, TIME, schema_of
from starmill.functions import cells
from starmill.functions.dates import truncate_to_seconds
from starmill.functions.free_dates import with_free_form_time
from starmill.functions.text import NULL_MARKER


def _parse_text(column: Column, target: DataType) -> Column:
    if isinstance(target, IntegralType):
        return cells.read_integer(column)
    if isinstance(target, DecimalType):
        return cells.read_amount(column)
    if isinstance(target, BooleanType):
        return cells.read_flag(column)
    if isinstance(target, TimestampType):
        return cells.read_time(column)
    return column


def convert(column: Column, source: DataType, target: DataType) -> Column:
    """Cast ``column`` from type ``source`` to ``target``, returning null for invalid values."""
    if isinstance(source, StringType):
        return _parse_text(column, target).try_cast(target)
    if isinstance(source, NumericType) and isinstance(target, BooleanType):
        abs_value = F.abs(column.cast("double"))
        # Spark orders NaN above infinity, so this single comparison maps both to null.
        return F.when(abs_value < float("inf"), abs_value >= 1)
    if isinstance(target, TimestampType):
        return truncate_to_seconds(column.try_cast(target))
    return column if source == target else column.try_cast(target)


def build_target_schema(
    integers: Iterable[str] = (),
    flags: Iterable[str] = (),
    times: Iterable[str] = (),
    amounts: Iterable[str] = (),
) -> StructType:
    """Build a schema for :func:`normalize` from column names grouped by data type."""
    type_groups = ((integers, BIGINT), (flags, FLAG), (times, TIME), (amounts, MONEY))
    return schema_of(
        **{name: data_type for names, data_type in type_groups for name in names}
    )


def normalize(
    df: DataFrame, schema: StructType, free_form_times: bool = False
) -> DataFrame:
    """Cast columns to the types in ``schema``, skipping any that are missing from ``df``.

    Strings are parsed by :mod:`starmill.functions.cells`. With ``free_form_times``, formats such
    as ``5 Mar 2012`` are also accepted. A number casts to true if its integer part is nonzero,
    and timestamps are truncated to seconds.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    converted = {}
    temp_columns = []
    for name, target in (
        (field.name, field.dataType) for field in schema if field.name in source_types
    ):
        converted[name] = convert(F.col(name), source_types[name], target)
        if free_form_times and (source_types[name], target) == (TEXT, TIME):
            temp_columns.append(f"_free_{name}")
            unparsed = F.when(converted[name].isNull(), F.col(name))
            df = with_free_form_time(df, temp_columns[-1], unparsed)
            converted[name] = F.coalesce(converted[name], temp_columns[-1])
    df = df.withColumns(converted)
    return df.drop(*temp_columns) if temp_columns else df


def zero_fill(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Fill nulls with 0 in the given integer columns, skipping any that are missing from ``df``."""
    return df.withColumns(
        {name: F.coalesce(name, F.lit(0)) for name in columns if name in df.columns}
    )


def cast_to_text(df: DataFrame) -> DataFrame:
    """Format every column as a string for bulk loading, replacing nulls with the null marker."""
    formatted = {
        field.name: cells.render(F.col(field.name), field.dataType)
        for field in df.schema
    }
    return df.withColumns(
        {name: F.coalesce(text, F.lit(NULL_MARKER)) for name, text in formatted.items()}
    )
