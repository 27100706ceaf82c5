r"""The CSV interchange format: UTF-8, a header, commas, doubled quotes and ``\N`` for null.

Strings round-trip unchanged, except that a string equal to the null marker is read back as null.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill.datatypes import FLAG, TEXT, TIME, schema_of
from starmill.functions.cells import render
from starmill.functions.text import NULL_MARKER
from starmill.operators.normalize import normalize
from starmill.scratch import measure

log = logging.getLogger(__name__)

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task reads each file), so cap their size.
RECORDS_PER_FILE = 2_000_000


def write_csv(rows: DataFrame, folder: str) -> int:
    """Write ``rows`` as CSV to a new directory and return the row count.

    Any sort order is preserved across the files, in file name order. An empty DataFrame produces
    a single header-only file.
    """
    # Spark's writer doesn't support t/f booleans or timestamps with optional fractional seconds.
    fields_to_format = [
        field for field in rows.schema if field.dataType in (FLAG, TIME)
    ]
    formatted_df, observation = measure(
        rows.withColumns(
            {f.name: render(F.col(f.name), f.dataType) for f in fields_to_format}
        )
    )
    formatted_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE).csv(
        folder
    )
    row_count = observation.get["rows"]
    log.info("%s: exported %d rows", folder, row_count)
    return row_count


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read files in this format. A header or value that doesn't match ``schema`` fails the job."""
    # Spark's reader can't parse t/f booleans, so read those columns as strings first.
    flags = {field.name: FLAG for field in schema if field.dataType == FLAG}
    read_types = {
        field.name: TEXT if field.name in flags else field.dataType for field in schema
    }
    raw_df = (
        spark.read.schema(schema_of(**read_types))
        .options(**_CSV_OPTIONS, mode="FAILFAST", enforceSchema=False)
        .option("multiLine", any(field.dataType == TEXT for field in schema))
        .csv(folder)
    )
    return normalize(raw_df, schema_of(**flags))


def is_header_only(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row whose ``header_only`` is true if the files contain only the given header."""
    is_header = F.col("value") == ",".join(columns)
    return spark.read.text(folder).agg(
        F.coalesce(F.bool_and(is_header), F.lit(False)).alias("header_only")
    )
