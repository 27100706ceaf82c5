"""Test CSV file I/O and parsing of landed CSV records. All malformed input is synthetic."""

import csv
import io
import itertools
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from starmill.plans import extracts, staging
from starmill.sources import csv_files
from starmill.sources.csv_files import read_csv, write_csv
from starmill.sources.records import get_rejected_records, parse_valid_records
from starmill.sources.schemas import INPUT_TABLES
from starmill.sources.tables import HISTORY_START, ParquetSource
from tests.helpers import at, make_df, collect_rows
from tests.odd_tables import TEXTS

RUN, NEXT_RUN = at("2012-01-01"), at("2012-07-01")

EDGE_CASE_TEXTS = [
    *(text for text in TEXTS if text != "\\N"),
    *map("".join, itertools.product(("", *'a ,"\\\r\n#\t'), repeat=3)),
    " \\N",
    "\N{ZERO WIDTH NO-BREAK SPACE}a\N{LINE SEPARATOR}",
    "a\x00b",
]


def read_csv_records(folder):
    """Return each file's records, parsed with Python's csv module, in file name order."""
    contents = (path.read_bytes().decode() for path in sorted(folder.glob("*.csv")))
    return [list(csv.reader(io.StringIO(text, newline=""))) for text in contents]


def make_landed_records(spark, *rows, run_ts=RUN, first_id=0):
    rows_with_ids = [
        (row_id, run_ts, *row) for row_id, row in enumerate(rows, first_id)
    ]
    return make_df(spark, INPUT_TABLES["landed_records"], rows_with_ids)


def test_edge_case_text_round_trips_in_any_column(spark, tmp_path):
    rows = [(text, row_id, text) for row_id, text in enumerate(EDGE_CASE_TEXTS)]
    df = make_df(spark, "first string, id int, last string", rows)
    assert write_csv(df, str(tmp_path / "out")) == len(rows)
    assert collect_rows(
        read_csv(spark, str(tmp_path / "out"), df.schema)
    ) == collect_rows(df)
    actual = {
        int(row[1]): row[2]
        for file in read_csv_records(tmp_path / "out")
        for row in file[1:]
    }
    assert actual == {
        row_id: "\\N" if text is None else text for _, row_id, text in rows
    }


def test_typed_values_are_written_in_bulk_load_format(spark, tmp_path):
    rows = [
        (None,) * 4,
        (2**63 - 1, True, Decimal("0.0001"), at("1700-01-02 03:04:05.25")),
    ]
    df = make_df(
        spark, "id bigint, flag boolean, amount decimal(18,4), time timestamp", rows
    )
    write_csv(df.coalesce(1), str(tmp_path / "out"))
    assert read_csv_records(tmp_path / "out") == [
        [
            ["id", "flag", "amount", "time"],
            ["\\N"] * 4,
            ["9223372036854775807", "t", "0.0001", "1700-01-02 03:04:05.25"],
        ]
    ]
    assert collect_rows(read_csv(spark, str(tmp_path / "out"), df.schema)) == rows


def test_empty_input_writes_header_only(spark, tmp_path):
    assert (
        write_csv(make_df(spark, "id int, name string", []), str(tmp_path / "out")) == 0
    )
    assert read_csv_records(tmp_path / "out") == [[["id", "name"]]]


def test_write_fails_if_output_path_exists(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_csv(spark.range(1), str(tmp_path))


def test_read_rejects_mismatched_column_order(spark, tmp_path):
    df = make_df(spark, "a int, b int", [(1, 2)])
    write_csv(df, str(tmp_path / "out"))
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path / "out"), df.select("b", "a").schema).collect()


def test_exported_order_headers_are_sorted_by_date_across_files(
    spark, folders, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "RECORDS_PER_FILE", 500)
    source = ParquetSource(spark, folders["sample"]).dated(HISTORY_START)
    row_count = extracts.export(
        "headers", extracts.order_headers(source), str(tmp_path)
    )
    files = read_csv_records(tmp_path / "headers")
    dates = [record[1] for file in files for record in file[1:]]
    assert len(files) > 10
    assert len(dates) == row_count
    assert dates == sorted(dates)


def test_records_from_python_csv_writer_parse_losslessly(spark):
    def make_record(*fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return "resellers", buffer.getvalue().removesuffix("\r\n")

    rows = [
        (key, text, text)
        for key, text in enumerate(EDGE_CASE_TEXTS, 1)
        if text is not None
    ]
    landed_df = make_landed_records(spark, *(make_record(*row) for row in rows))
    assert (
        collect_rows(
            parse_valid_records(landed_df, "resellers").drop("row_id", "run_ts")
        )
        == rows
    )


def test_records_are_parsed_or_rejected_with_first_validation_error(spark):
    expected_reasons = {
        ("products", '" 7.9e0 ","\\N",,x'): None,
        ("products", '1,"' + '""' * 50_000 + '",,'): None,
        ("Products", ""): "unknown_file",
        ("products", None): "empty",
        ("products", ""): "empty",
        ("products", '1,"open'): "quoting",
        ("products", '1,"a"b,c,1'): "quoting",
        ("products", "1,a,b,1\n"): "quoting",
        ("products", " "): "field_count",
        ("products", "0,a,b,1,"): "field_count",
        ("products", "0.9,a,b,1"): "key",
        ("products", '"1,2",a,b,1'): "key",
        ("products", "9223372036854775808,a,b,1"): "key",
        ("products", "product_id,product_name,category,list_price"): "key",
    }
    landed_df = make_landed_records(spark, *expected_reasons)
    reasons = dict(collect_rows(get_rejected_records(landed_df), "row_id", "reason"))
    assert [reasons.get(row_id) for row_id in range(len(expected_reasons))] == list(
        expected_reasons.values()
    )
    assert collect_rows(parse_valid_records(landed_df, "products")) == [
        (0, RUN, 7, None, "", None),
        (1, RUN, 1, '"' * 50_000, "", None),
    ]


def test_restaging_a_run_replaces_only_its_rows(spark, mart):
    def stage(landed_df):
        draft = mart.draft()
        staging.stage_landed_items(draft, landed_df)
        return collect_rows(
            draft.publish().read(staging.STG_LANDED_ITEMS), "run_ts", "order_id"
        )

    malformed = ("items", "cut off")
    stage(
        make_landed_records(
            spark, malformed, ("items", "1,1,1,1,1,1"), ("items", "2,2,1,1,1,1")
        )
    )
    stage(
        make_landed_records(
            spark, ("items", "3,3,1,1,1,1"), run_ts=NEXT_RUN, first_id=10
        )
    )
    assert stage(make_landed_records(spark, malformed, ("items", "4,4,1,1,1,1"))) == [
        (RUN, 4),
        (NEXT_RUN, 3),
    ]
    assert collect_rows(mart.latest().read(staging.QUARANTINE), "csv_text") == [
        ("cut off",)
    ]
