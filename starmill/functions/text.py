"""Column expressions for names and other strings."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null representation for all CSV reads and writes.
NULL_MARKER = r"\N"

ASCII_WHITE_SPACE = " \t\n\v\f\r"

# The characters with Unicode's White_Space property.
UNICODE_WHITE_SPACE = (
    ASCII_WHITE_SPACE
    + "\u0085\u00a0\u1680"
    + "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ascii(text: Column | str) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(ASCII_WHITE_SPACE))


def strip_unicode(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(UNICODE_WHITE_SPACE))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def null_as_empty(text: Column | str) -> Column:
    """Replace nulls with empty strings."""
    return F.coalesce(text, F.lit(""))


def empty_as_null(text: Column | str) -> Column:
    """Replace empty strings with nulls."""
    return F.nullif(text, F.lit(""))


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate the names with a space and trim. The result may be empty but is never null."""
    return strip_unicode(F.concat_ws(" ", first_name, last_name))
