"""Test per-host line deduplication against hand-computed results."""

import re

from starmill.llm.lines import find_boilerplate_lines, remove_site_lines, url_host
from tests.helpers import make_df, get_physical_plan, collect_rows

PAGES_SCHEMA = "doc_id long, source string, text string, host int, n_lines string"


def test_removes_only_lines_repeated_within_same_host(spark):
    rows = [
        (1, "a", "Menu\nfirst\n\nhalf\nMenu", 7, "old"),
        (2, "a", " Menu\r\nsecond\n\nhalf", None, None),
        (3, "a", "Menu\nchorus\nchorus\nchorus\n", None, None),
        (None, "a", None, None, None),
        (5, "b", "Menu\nsmall host", None, None),
        (6, "b", "", None, None),
        *[(7, "c", "all\ncopied", None, None)] * 2,
        *[(8, None, "no host", None, None)] * 2,
    ]
    result = remove_site_lines(
        make_df(spark, PAGES_SCHEMA, rows), ratio=0.5, min_pages=2
    )
    assert collect_rows(result, "doc_id", "text", "host", "n_lines", "n_dropped") == [
        (None, None, None, 0, 0),
        (1, "first\n\nhalf", 7, 5, 2),
        (2, "second\n\nhalf", None, 4, 1),
        (3, "chorus\nchorus\nchorus\n", None, 5, 1),
        (5, "Menu\nsmall host", None, 2, 0),
        (6, "", None, 0, 0),
        *[(7, "", None, 2, 2)] * 2,
        *[(8, "no host", None, 1, 0)] * 2,
    ]


def test_deduplicates_long_pages_by_url_host(spark):
    boilerplate = [f"line {i}" for i in range(40_000)]
    urls = [
        "http://Site.example/1",
        "https://site.example/2",
        "http://site.example",
        "no url",
    ]
    rows = [
        (url, "\n".join([*boilerplate[:777], url, *boilerplate[777:]])) for url in urls
    ]
    result = remove_site_lines(
        make_df(spark, "url string, text string", rows), url_host("url")
    )
    assert dict(collect_rows(result, "url", "text")) == {
        url: url for url in urls[:3]
    } | dict(rows[3:])


def test_handles_empty_input(spark):
    assert collect_rows(remove_site_lines(make_df(spark, PAGES_SCHEMA, []))) == []


def test_plan_has_no_python_udfs(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    for result in remove_site_lines(pages), find_boilerplate_lines(
        pages, pages.source, 0.1, 2
    ):
        assert not re.search("Python|Pandas|Arrow", get_physical_plan(result))
