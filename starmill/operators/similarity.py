"""Find string pairs with an edit distance of at most one, without a cross join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.combine import (
    block_count,
    join_in_blocks,
    disable_broadcast,
    union_all,
)
from starmill.scratch import materialize


def _hash_wildcard_patterns(
    spellings: DataFrame, within: Sequence[str], text_column: str, width: int
) -> DataFrame:
    """Hash each pattern where a wildcard replaces a character (width 1) or is inserted (0)."""
    positions = F.sequence(F.lit(0), F.length(text_column) - width)
    prefix = F.left(text_column, "position")
    suffix = F.substr(text_column, F.col("position") + width + 1)
    return spellings.withColumn("position", F.explode(positions)).select(
        F.xxhash64(*within, prefix, suffix).alias("pattern"), "spelling"
    )


def _find_candidate_pairs(
    spellings: DataFrame, within: Sequence[str], text_column: str
) -> DataFrame:
    """Return distinct pairs of spellings that share a pattern, plus self-pairs for duplicates."""
    patterns = _hash_wildcard_patterns(spellings, within, text_column, width=1)
    other_patterns = disable_broadcast(
        patterns.selectExpr("pattern", "spelling AS other_spelling")
    )
    substitution_pairs = patterns.join(other_patterns, "pattern").filter(
        "spelling < other_spelling"
    )
    insertion_pairs = _hash_wildcard_patterns(
        spellings, within, text_column, width=0
    ).join(other_patterns, "pattern")
    duplicate_pairs = spellings.filter("copies > 1").withColumn(
        "other_spelling", F.col("spelling")
    )
    candidates = union_all(
        [substitution_pairs, insertion_pairs, duplicate_pairs]
    ).select("spelling", "other_spelling")
    return candidates.distinct().join(
        spellings.select("spelling", "blocks"), "spelling"
    )


def find_one_edit_pairs(
    df: DataFrame, key: str, text_column: str, within: Sequence[str]
) -> DataFrame:
    """Return row pairs that match on ``within`` and whose strings differ by at most one code point.

    The result has the two keys, ``low`` and ``high``, and the edit ``distance``. Keys must be
    unique, strings must be non-empty and no value may be null.

    Identical strings are deduplicated into one spelling. Two spellings are one edit apart if and
    only if they match the same single-wildcard pattern, so joining on patterns yields only true
    matches, regardless of group size. The final comparison only rules out hash collisions.
    """
    spellings = materialize(
        df.groupBy(*within, text_column)
        .agg(F.min(key).alias("spelling"), F.count("*").alias("copies"))
        .withColumn("blocks", block_count(F.col("copies")))
    )
    left_df = df.join(spellings, [*within, text_column]).select(
        "spelling",
        "blocks",
        F.col(key).alias("key"),
        F.col(text_column).alias("text"),
        F.struct(*within).alias("scope"),
    )
    right_df = left_df.toDF(*(f"other_{name}" for name in left_df.columns))
    candidates = _find_candidate_pairs(spellings, within, text_column).join(
        right_df, "other_spelling"
    )
    same_spelling = F.col("spelling") == F.col("other_spelling")
    return (
        join_in_blocks(left_df, candidates, ["spelling"], "key")
        .filter(~same_spelling | (F.col("key") < F.col("other_key")))
        .filter("scope = other_scope")
        .select(
            F.least("key", "other_key").alias("low"),
            F.greatest("key", "other_key").alias("high"),
            F.levenshtein("text", "other_text", threshold=1).alias("distance"),
        )
        .filter("distance >= 0")
    )
