"""Test WARC round trips and the fixity audit's detection of synthetic corruption."""

import gzip
from datetime import datetime

from starmill.llm.fixity import audit, build_forest
from starmill.llm.warc import (
    read_records,
    build_response_record,
    split_records,
    write_archives,
)
from tests.helpers import make_df, collect_rows
from tests.llm.corpus import generate_text

PAGES_SCHEMA = "page_id long, url string, html string, record int, file int"
FETCHED_AT = datetime(2024, 5, 6, 7, 8, 9)


def record(number):
    block = f"page {number:03d}".ljust(53).encode()
    header = f"WARC/1.0\r\nWARC-Record-ID: <{number:03d}>\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


RECORDS = list(map(record, range(100)))
RECORD_SIZE = len(RECORDS[0])


def replica(folder, **archives):
    (folder / "crawl").mkdir(parents=True)
    for name, records in archives.items():
        (folder / "crawl" / f"{name}.warc").write_bytes(b"".join(records))
    return str(folder)


def test_pages_round_trip(spark, tmp_path):
    rows = [(n, f"http://site.example/{n}", generate_text(n, 50)) for n in range(60)]
    rows += [
        rows[0],
        (None, None, None),
        (61, "http://a\r\nb", ""),
        (62, "u", RECORDS[0].decode()),
    ]
    rows += [(63, "long", "é" * 9_000_000)]
    write_archives(
        make_df(spark, PAGES_SCHEMA, rows),
        build_response_record(FETCHED_AT),
        str(tmp_path),
        1000,
    )

    records = collect_rows(read_records(spark, str(tmp_path), with_blocks=True))
    assert sorted(
        (row[6], row[7].partition(b"\r\n\r\n")[2].decode()) for row in records
    ) == sorted(
        ((url or "about:blank").replace("\r\n", ""), html or "")
        for _, url, html in rows
    )
    assert len({row[0] for row in records}) > 10
    for name, offset, length, _, record_type, _, _, block in records:
        raw_record = gzip.decompress(
            (tmp_path / name).read_bytes()[offset : offset + length]
        )
        assert (
            record_type == "response"
            and b"WARC-Date: 2024-05-06T07:08:09Z\r\n" in raw_record
        )
        assert raw_record.endswith(
            b"Content-Length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block)
        )


def test_reader_resumes_after_corrupt_records():
    first, second, third = map(gzip.compress, RECORDS[:3])
    parts = [
        b"noise",
        first,
        second[:30] + bytes(20),
        third,
        RECORDS[3],
        RECORDS[4][:-9],
    ]
    spans = list(split_records(memoryview(b"".join(parts))))
    assert [span["length"] for span in spans] == list(map(len, parts))
    assert ["header" in span for span in spans] == [
        False,
        True,
        False,
        True,
        True,
        False,
    ]


def test_audit_locates_each_corruption_type_by_majority_vote(spark, tmp_path):
    intact = dict.fromkeys(["clean", "flipped", "cut", "shifted", "grown"], RECORDS)
    intact["lost"] = [RECORDS[0]] * 2
    corrupted = {
        "clean": RECORDS,
        "flipped": [
            *RECORDS[:70],
            RECORDS[70].replace(b"page", b"rage"),
            *RECORDS[71:],
        ],
        "cut": [*RECORDS[:98], RECORDS[98][:20]],
        "shifted": [*RECORDS[:97], *RECORDS[98:]],
        "grown": [*RECORDS, record(100)],
    }
    contents = {"first": corrupted, "second": intact, "third one": intact}
    folders = {
        name: replica(tmp_path / name, **archives)
        for name, archives in contents.items()
    }
    findings_df = audit(spark, folders, range_bytes=1000, fan_out=4)
    assert collect_rows(
        findings_df, "replica", "file", "offset", "record_id", "finding"
    ) == [
        (
            "first",
            f"crawl/{name}.warc",
            position * RECORD_SIZE,
            f"<{number:03d}>",
            finding,
        )
        for name, position, number, finding in [
            ("cut", 98, 98, "changed"),
            ("cut", 99, 99, "missing"),
            ("flipped", 70, 70, "changed"),
            ("grown", 100, 100, "extra"),
            ("lost", 0, 0, "missing"),
            ("lost", 1, 0, "missing"),
            ("shifted", 97, 97, "missing"),
            ("shifted", 98, 98, "moved"),
            ("shifted", 99, 99, "moved"),
        ]
    ]


def test_merkle_traversal_reaches_only_corrupted_range(spark, tmp_path):
    corrupted = [*RECORDS[:42], record(999), *RECORDS[43:]]
    contents = {"a": RECORDS, "b": RECORDS, "c": corrupted}
    records_by_replica = {
        name: read_records(spark, replica(tmp_path / name, one=RECORDS, two=records))
        for name, records in contents.items()
    }
    forest = build_forest(records_by_replica, range_bytes=5 * RECORD_SIZE, fan_out=5)
    roots = dict(collect_rows(forest.roots()))
    assert roots["a"] == roots["b"] != roots["c"]
    assert collect_rows(
        forest.suspects().filter("replica = 'a'"), "file", "offset"
    ) == [("crawl/two.warc", position * RECORD_SIZE) for position in range(40, 45)]


def test_identical_and_empty_replicas_have_no_findings(spark, tmp_path):
    populated_dir = replica(tmp_path / "full", one=RECORDS)
    empty_dir = str(tmp_path / "empty")
    write_archives(
        make_df(spark, PAGES_SCHEMA, []), build_response_record(FETCHED_AT), empty_dir
    )
    assert collect_rows(audit(spark, {"a": populated_dir, "b": populated_dir})) == []
    assert collect_rows(audit(spark, {"a": empty_dir, "b": empty_dir})) == []
