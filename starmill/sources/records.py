"""Validate landed CSV records (one per row) and parse them into typed columns.

Spark's CSV parser silently repairs bad quoting and can't distinguish empty fields from nulls,
so records are validated against the format with regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.datatypes import TEXT
from starmill.functions.cells import read_integer
from starmill.functions.text import NULL_MARKER, null_as_empty
from starmill.operators.normalize import normalize
from starmill.sources.schemas import LANDING_SCHEMA, RECORD_SCHEMAS

# Possessive quantifiers keep matching linear and avoid stack overflows on records of any length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"\r\n]*+)'


def _is_well_formed(text: Column, field_count: int | None = None) -> Column:
    quantifier = "*+" if field_count is None else f"{{{field_count - 1}}}"
    return text.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){quantifier}\z")


def _split_fields(text: Column) -> Column:
    quoted = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(text.contains('"'), quoted).otherwise(F.split(text, ","))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _has_key(text: Column) -> Column:
    """Check that a well-formed record starts with a non-zero integer, usually plain digits."""
    first_field = F.regexp_extract(text, r'\A("?)([^",]*+)\1,', 2)
    return text.rlike(r"\A[1-9]\d{0,17},") | (
        F.coalesce(read_integer(first_field), F.lit(0)) != 0
    )


def parse_valid_records(records: DataFrame, file_name: str) -> DataFrame:
    """Parse one file's valid records into ``row_id``, ``run_ts`` and typed fields.

    A record is valid if it is well formed, has the field count of the file's declared schema and
    starts with a key. Unparseable values in other fields become null. Duplicates are kept.
    """
    schema = RECORD_SCHEMAS[file_name]
    text = F.col("csv_text")
    is_valid = _is_well_formed(text, len(schema)) & _has_key(text)
    columns = []
    for index, field in enumerate(schema):
        column = _unquote(F.get("fields", index))
        if field.dataType == TEXT:
            column = F.nullif(column, F.lit(NULL_MARKER))
        columns.append(column.alias(field.name))
    parsed_df = (
        records.filter((F.col("file_name") == file_name) & is_valid)
        .withColumn("fields", _split_fields(text))
        .select(*LANDING_SCHEMA.names, *columns)
    )
    return normalize(parsed_df, schema)


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the distinct invalid records, each with the first rejection ``reason`` that applies.

    The reasons are ``unknown_file``, ``empty``, ``quoting``, ``field_count`` and ``key``.
    """
    text = F.col("csv_text")
    file_name = F.col("file_name")
    has_expected_fields = F.coalesce(
        *(
            F.when(file_name == name, _is_well_formed(text, len(schema)))
            for name, schema in RECORD_SCHEMAS.items()
        )
    )
    reason = (
        F.when(~null_as_empty(file_name).isin(*RECORD_SCHEMAS), "unknown_file")
        .when(null_as_empty(text) == "", "empty")
        .when(has_expected_fields, F.when(~_has_key(text), "key"))
        .when(_is_well_formed(text), "field_count")
        .otherwise("quoting")
    )
    return records.withColumn("reason", reason).filter(F.isnotnull("reason")).distinct()
