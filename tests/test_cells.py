"""Test parsing of raw cell values against known examples and exact Python arithmetic."""

import random
import re
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from starmill.datatypes import BIGINT, FLAG, INT, TIME, schema_of
from starmill.functions import cells
from starmill.functions.dates import calendar_columns
from starmill.functions.free_dates import with_free_form_time
from starmill.functions.text import full_name
from starmill.jobs.cleaning import normalize_entered_dates, normalize_free_form_dates
from starmill.operators.normalize import cast_to_text, normalize, zero_fill
from tests.helpers import at, make_df, collect_rows, write_tables

# Synthetic invalid values. Every parser must return null for these without raising.
INVALID_CELLS = (
    None,
    "",
    " ",
    "\\N",
    "nan",
    "NaN",
    "inf",
    "-Infinity",
    "1,204",
    "12d",
    "7.5f",
    "0x1F",
    "$19.99",
    ".",
    "-",
    "e5",
    "1e",
    "1 2",
    "--1",
    "1.2.3",
    "\N{ARABIC-INDIC DIGIT ONE}",
    "\N{NO-BREAK SPACE}1",
    "1\x00",
    "\x1f1",
    "9" * 5000,
)


def assert_parses(spark, reader, expected):
    raw_df = make_df(spark, "cell string", [(cell,) for cell in expected])
    assert dict(collect_rows(raw_df, "cell", reader(F.col("cell")))) == expected


@pytest.mark.parametrize(
    "reader", [cells.read_integer, cells.read_amount, cells.read_flag, cells.read_time]
)
def test_invalid_values_parse_to_null(spark, reader):
    assert_parses(spark, reader, dict.fromkeys(INVALID_CELLS))


def test_integers_truncate_toward_zero_without_precision_loss(spark):
    expected = {
        "1.0": 1,
        "-1.9": -1,
        ".5": 0,
        "\t+12.\r\n": 12,
        "1e3": 1000,
        "9007199254740993": 9007199254740993,
        "9223372036854775807.9": 2**63 - 1,
        "9.223372036854775807999999999999999999999999999e18": 2**63 - 1,
        "9223372036854775808": None,
        "-9223372036854775808.9": -(2**63),
        "." + "9" * 60: 0,
        "0" * 100 + "7": 7,
        "0e99999999999": 0,
        "1e-99999999999": 0,
        "1e99999999999": None,
    }
    assert_parses(spark, cells.read_integer, expected)


def test_amounts_round_half_away_from_zero(spark):
    expected = {
        "0.00005": Decimal("0.0001"),
        "-0.00005": Decimal("-0.0001"),
        "2.00004" + "9" * 60: Decimal(2),
        "1.5E2": Decimal(150),
        "\v12.\f": Decimal(12),
        "99999999999999.99994": Decimal("99999999999999.9999"),
        "99999999999999.99995": None,
    }
    assert_parses(spark, cells.read_amount, expected)


def test_random_numbers_match_exact_fractions(spark):
    rng = random.Random(1)

    def random_digits():
        return "".join(rng.choices("0004599", k=rng.choice((0, 1, 2, 5, 14, 19, 45))))

    texts = (
        rng.choice(("", "-", " +"))
        + random_digits()
        + rng.choice((".", ""))
        + random_digits()
        + rng.choice(("", f"e{rng.randint(-60, 30)}"))
        for _ in range(4000)
    )
    exact = {
        text: Fraction(Decimal(text)) for text in texts if re.match(r"[ +-.]*\d", text)
    }

    def to_integer(value):
        return int(value) if -(2**63) <= int(value) < 2**63 else None

    def to_amount(value):
        unscaled = int(value * 10_000 + Fraction(1 if value > 0 else -1, 2))
        return Decimal(unscaled).scaleb(-4) if abs(unscaled) < 10**18 else None

    assert_parses(
        spark, cells.read_integer, {text: to_integer(exact[text]) for text in exact}
    )
    assert_parses(
        spark, cells.read_amount, {text: to_amount(exact[text]) for text in exact}
    )


def test_parses_boolean_flags(spark):
    expected = {
        **dict.fromkeys(("1", "t", "TRUE", " Yes\n", "y"), True),
        **dict.fromkeys(("0", "F", "false", "no", "\tN"), False),
        **dict.fromkeys(("2", "1.0", "on", "maybe", "ye\N{LATIN SMALL LETTER LONG S}")),
    }
    assert_parses(spark, cells.read_flag, expected)


def test_parses_timestamps(spark):
    expected = {
        "2014-01-02": "2014-01-02",
        " 2014-01-02T03:04\n": "2014-01-02 03:04",
        "2014-01-02 03:04:05.9999999999": "2014-01-02 03:04:05",
        "2014-01-02T03:04:05.678Z": "2014-01-02 03:04:05",
        "2014-01-02 23:04-08:00": "2014-01-02 23:04",
        "1/2/2014": "2014-01-02",
        "12/31/2014T23:59:59.9+14:00": "2014-12-31 23:59:59",
        "2/29/2012": "2012-02-29",
        "2014": "2014-01-01",
        "1678-01-01": "1678-01-01",
        "2261-12-31 23:59:59.9": "2261-12-31 23:59:59",
        "41640": "2014-01-01",
        "41640.1": "2014-01-01 02:24",
        "00000": "1899-12-30",
        "41640." + "9" * 40: "2014-01-01 23:59:59",
    }
    assert_parses(
        spark, cells.read_time, {cell: at(ts) for cell, ts in expected.items()}
    )


def test_invalid_timestamps_and_unsupported_formats_parse_to_null(spark):
    invalid_values = (
        "12:30",
        "2013-02-30",
        "2/29/2013",
        "13/1/2014",
        "2014-1-2",
        "2014-01",
        "2014-01-02Z",
        "2014-01-02 24:00",
        "2014-01-02 03:60",
        "2014-01-02 03:04:60",
        "2014-01-02 03:04.5",
        "2014-01-02 3:04",
        "2014-01-02 03",
        "1677-12-31",
        "2262",
        "0000",
        "416400",
        "-41640",
        "now",
    )
    assert_parses(spark, cells.read_time, dict.fromkeys(invalid_values))


def test_serial_dates_truncate_correctly_near_second_boundaries(spark):
    rng, expected = random.Random(2), {}
    for _ in range(1500):
        scale = rng.randint(5, 40)
        fraction = rng.randrange(1, 86_399) * 10**scale // 86_400 + rng.choice(
            (-1, 0, 1)
        )
        cell = f"41640.{fraction:0{scale}d}"
        expected[cell] = at("1899-12-30") + timedelta(
            seconds=int(Fraction(cell) * 86_400)
        )
    assert_parses(spark, cells.read_time, expected)


@pytest.mark.parametrize(
    "day_first, dotted", [(False, "2012-03-04"), (True, "2012-04-03")]
)
def test_parses_free_form_dates(spark, day_first, dotted):
    expected = {
        "03.04.12": dotted,
        "25.12.99": "1999-12-25",
        "5 Mar 2012": "2012-03-05",
        "Monday, the 5th of March, 2012 at 3:07 p.m.": "2012-03-05 15:07",
        "Sept. 1, 2011 12am": "2011-09-01",
        "05-MAR-12": "2012-03-05",
        "20120305": "2012-03-05",
        "2012/3/5 7:08:09.5 UTC": "2012-03-05 07:08:09",
        "Mon Mar  5 07:08:09 2012": "2012-03-05 07:08:09",
        "March 2012": "2012-03-01",
        **dict.fromkeys(
            ("30 Feb 2012", "12:30", "5 Foo 2012", "5 Mar 2012 25:00", "", None)
        ),
        "9" * 5000: None,
    }
    raw_df = make_df(spark, "cell string", [(cell,) for cell in expected])
    parsed_df = with_free_form_time(raw_df, "time", F.col("cell"), day_first)
    assert dict(collect_rows(parsed_df)) == {
        cell: ts and at(ts) for cell, ts in expected.items()
    }
    assert collect_rows(
        parsed_df.repartition(2).filter("year(time) < 2000"), "cell"
    ) == [("25.12.99",)]


def test_landed_dates_round_trip_across_formats(spark, tmp_path):
    rng = random.Random(4)
    formats = {
        "%Y-%m-%d %H:%M": "standard",
        "%d %b %Y %H:%M": "free_form",
        "%A, %B %d, %Y at %I:%M %p": "free_form",
        "%m.%d.%y %H:%M:%S": "free_form",
        "%Y%m%dT%H:%M": "free_form",
        "%Y%m%dT%H%M%S": "free_form",
        "%Y%m%d%H%M%S": "free_form",
        "%I:%M%p %d-%b-%y": "free_form",
        "%a, %d %b %Y %H:%M:%S +0200": "free_form",
        "%a %b %d %H:%M:%S CET %Y": "free_form",
    }
    timestamps = [
        at("1970-01-01") + timedelta(minutes=rng.randrange(50_000_000))
        for _ in range(50)
    ]
    cases = [
        (f"{ts:{fmt}}", ts, method)
        for fmt, method in formats.items()
        for ts in timestamps
    ]
    cases += [
        (None, None, "missing"),
        (" \\N", None, "missing"),
        ("soon", None, "unreadable"),
    ]
    rows = [
        {"row_id": row_id, "order_date": case[0]} for row_id, case in enumerate(cases)
    ]
    dates_df = normalize_free_form_dates(
        spark, write_tables(tmp_path, landed_headers=rows * 2)
    )
    assert [
        row[2:] for row in collect_rows(dates_df.filter("column_name = 'order_date'"))
    ] == cases


def test_entered_dates_resolve_two_digit_years_relative_to_run_ts(spark, tmp_path):
    expected = {
        "1/2/64": "2064-01-02",
        "1/2/65": "1965-01-02",
        "31.12.11": "2011-12-31",
        "32.12.11": "2032-12-11",
        "89-5-2 at 9pm": "1989-05-02 21:00",
        "5 Mar 66": "1966-03-05",
        "5 Mar 12:10:30": "2012-03-05 10:30",
        "Mar 5, 12:9am": "2012-03-05 09:00",
        "89/13/2": None,
    }
    data_dir = write_tables(tmp_path, entered_dates=list(enumerate(expected)))
    dates_df = normalize_entered_dates(spark, data_dir).filter(
        "column_name = 'order_date'"
    )
    assert dict(collect_rows(dates_df, "cell", "parsed")) == {
        cell: ts and at(ts) for cell, ts in expected.items()
    }
    later_run_df = normalize_entered_dates(spark, data_dir, run_ts=at("2016-06-01"))
    assert collect_rows(later_run_df.filter("cell = '1/2/65'"), "parsed") == [
        (at("2065-01-02"),)
    ]


def test_normalize_accepts_typed_columns_and_skips_missing_columns(spark):
    df = make_df(
        spark,
        "id int, flag double, done boolean, size string, seen timestamp",
        [
            (1, 0.9, True, "2147483648", at("1969-12-31 23:59:59.9")),
            (2, -2.0, None, "3.7", None),
            (3, float("nan"), False, None, None),
        ],
    )
    schema = schema_of(flag=FLAG, done=FLAG, size=INT, seen=TIME, absent=BIGINT)
    assert collect_rows(zero_fill(normalize(df, schema), ["size", "absent"])) == [
        (1, False, True, 0, at("1969-12-31 23:59:59")),
        (2, True, None, 3, None),
        (3, None, False, 0, None),
    ]


def test_cast_to_text_round_trips_through_normalize(spark):
    rows = [
        (-(2**63), True, Decimal("-0.125"), at("2012-03-04 05:06:07")),
        (100, False, Decimal(1200), at("2012-03-04")),
        (2**63 - 1, None, Decimal(0), None),
    ]
    typed_df = make_df(
        spark, "id bigint, flag boolean, amount decimal(18,4), time timestamp", rows
    )
    assert collect_rows(cast_to_text(typed_df)) == [
        ("-9223372036854775808", "t", "-0.125", "2012-03-04 05:06:07"),
        ("100", "f", "1200.0", "2012-03-04 00:00:00"),
        ("9223372036854775807", "\\N", "0.0", "\\N"),
    ]
    assert collect_rows(normalize(cast_to_text(typed_df), typed_df.schema)) == rows


def test_full_name_strips_only_outer_whitespace(spark):
    padded = "\N{NO-BREAK SPACE}Ana ", "Lee\N{IDEOGRAPHIC SPACE}\t"
    names_df = make_df(
        spark, "first string, last string", [(None, None), padded, (None, "Lee")]
    )
    assert collect_rows(names_df, full_name("first", "last")) == [
        ("",),
        ("Ana  Lee",),
        ("Lee",),
    ]


def test_weeks_start_on_monday(spark):
    dates_df = make_df(
        spark, "order_day date", [(at("2012-12-30"),), (at("2012-12-31"),)]
    )
    assert collect_rows(
        dates_df.select(*calendar_columns(F.col("order_day"))).drop("date_actual")
    ) == [
        (20121230, 2012, 4, 12, 30, 7),
        (20121231, 2012, 4, 12, 31, 1),
    ]
