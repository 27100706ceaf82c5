"""Column types used by the mart and a helper for declaring schemas."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
SMALLINT = ShortType()
TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampType()
BINARY = BinaryType()
MONEY = DecimalType(18, 4)
MONEY_TOTAL = DecimalType(38, 4)


def schema_of(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``, in order."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(*column) for column in columns.items()]
    )
