"""Drop the lines that a site repeats on many of its pages. Uses built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.frames import join_lookup, temp_column_name, materialize

_WHITE_SPACE = " \t\r\x0b\x0c"


def url_host(url: Column | str) -> Column:
    """The lower-case host of a URL; null if it has none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def _split_lines(text: str) -> Column:
    return F.when(F.col(text) != "", F.split(text, "\n")).otherwise(F.array())


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_WHITE_SPACE))


def _sorted_array_contains(ordered: Column, value: Column) -> Column:
    """Whether a sorted array holds a value, by bisection, so long pages don't cost their square."""
    steps = F.sequence(
        F.floor(F.log2(F.size(ordered))).cast("int"), F.lit(0), F.lit(-1)
    )

    def advance(index: Column, step: Column) -> Column:
        ahead = index + F.call_function("shiftleft", F.lit(1), step)
        return F.when(F.get(ordered, ahead) <= value, ahead).otherwise(index)

    return F.get(ordered, F.aggregate(steps, F.lit(0), advance)) == value


def find_boilerplate_lines(
    pages: DataFrame, host: Column, ratio: float, min_pages: int, text: str = "text"
) -> DataFrame:
    """``host``, ``line`` (a hash), ``pages`` and ``share`` of every boilerplate line.

    Both counts are partial aggregates, so a large host or a common line shrinks before the shuffle.
    """
    hosted = pages.select(host.alias("host"), F.col(text).alias("text")).filter(
        "host IS NOT NULL"
    )
    totals = materialize(hosted.groupBy("host").agg(F.count("*").alias("total")))
    distinct = F.array_remove(
        F.array_distinct(F.transform(_split_lines("text"), _trim_line)), ""
    )
    return (
        hosted.select("host", F.explode(distinct).alias("line"))
        .groupBy("host", F.xxhash64("line").alias("line"))
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
        .join(totals, "host")
        .selectExpr("host", "line", "pages", "pages / total AS share")
        .filter(F.col("share") > ratio)
    )


def remove_site_lines(
    pages: DataFrame,
    host: Column | str = "source",
    ratio: float = 0.02,
    min_pages: int = 3,
    *,
    text: str = "text",
) -> DataFrame:
    """Drop each line that stands on more than ``ratio`` of its host's pages, wherever it stands.

    ``host`` is a column or an expression such as ``url_host("url")``. A line must also be on
    ``min_pages`` pages, or small hosts would lose everything. Lines are compared without their
    outer white space and count once per page; blank lines stay. Every row comes back with its
    ``text`` cut, even to nothing, and with ``n_lines`` and ``n_dropped``, which replace columns
    of the same names; other columns pass through.

    Null and empty texts stay as they are, have no lines and count as pages. Pages without a host
    stay whole. Repeated rows count as separate pages, and a share equal to ``ratio`` keeps its
    line. An empty table gives an empty one.

    A host's list of dropped lines can't exceed its mean lines per page divided by ``ratio``,
    however many pages it has, so the lists are joined to the pages and no text is taken apart
    across tasks.
    """
    if not 0 < ratio <= 1:
        raise ValueError("ratio must be above 0 and at most 1")
    host = (F.col(host) if isinstance(host, str) else host).cast("string")
    lists = materialize(
        materialize(find_boilerplate_lines(pages, host, ratio, min_pages, text))
        .groupBy("host")
        .agg(F.sort_array(F.collect_list("line")).alias("lines"))
    )
    rows, site = join_lookup(pages, host, lists)
    lines = temp_column_name()
    flags = temp_column_name()
    kept = temp_column_name()
    hashes = F.transform(lines, lambda line: F.xxhash64(_trim_line(line)))
    listed = F.col(site).lines
    return (
        rows.withColumn(lines, _split_lines(text))
        .withColumn(
            flags,
            F.transform(
                hashes, lambda h: listed.isNotNull() & _sorted_array_contains(listed, h)
            ),
        )
        .withColumn(
            kept, F.filter(F.arrays_zip(lines, flags), lambda line: ~line[flags])[lines]
        )
        .withColumns(
            {
                text: F.when(F.col(text).isNotNull(), F.array_join(kept, "\n")),
                "n_lines": F.size(lines).cast("long"),
                "n_dropped": (F.size(lines) - F.size(kept)).cast("long"),
            }
        )
        .drop(site, lines, flags, kept)
    )
