"""Tests for streaming feeds: late-arriving and duplicate rows, restarts and batch replays."""

import itertools
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starmill import Mart, ParquetSource
from starmill.mart.model import CONTROL_LOADS, DIM_PRODUCT
from starmill.streaming import landed, orders
from tests.helpers import at, collect_rows, write_table, write_tables
from tests.shop import SHOP_TABLES, SHOP_SALES, line, order, sales

SPRING = at("2012-04-01")
SUMMER = at("2012-07-01")
AUTUMN = at("2012-10-01")


@pytest.fixture
def source(spark, tmp_path):
    return ParquetSource(spark, write_tables(tmp_path / "source", **SHOP_TABLES))


@pytest.fixture
def deliver(mart, tmp_path):
    """Return a helper that writes one input file per non-empty table and runs a feed to completion."""
    file_ids = itertools.count()

    def run_feed(start_feed, **tables):
        for name, rows in tables.items():
            (tmp_path / name).mkdir(exist_ok=True)
            if rows:
                write_table(tmp_path / name / f"{next(file_ids)}.parquet", name, rows)
        start_feed(
            *(str(tmp_path / name) for name in tables), mart=mart
        ).awaitTermination()
        return mart.latest()

    return run_feed


def test_fact_feed_loads_each_order_once(source, deliver):
    start_feed = partial(orders.start_fact_feed, source=source)
    headers = SHOP_TABLES["order_headers"]
    deliver(start_feed, order_headers=headers[2:])
    release = deliver(start_feed, order_headers=headers[:3])
    assert sales(release) == SHOP_SALES
    status = collect_rows(release.read(CONTROL_LOADS), "process_name", "last_message")
    assert status == [(orders.FACT_FEED, "Loaded 5 rows")]
    assert deliver(start_feed, order_headers=[]).number == release.number


@pytest.mark.parametrize("published", [False, True])
def test_daily_sales_feed_counts_orders_exactly_once_after_crash(
    source, deliver, monkeypatch, published
):
    start_feed = partial(orders.start_daily_sales_feed, source=source)
    original_apply_once = Mart.apply_once
    deliver(
        start_feed,
        order_headers=[order(1, "2012-03-01", True, 10, arrived="2012-03-08")],
    )

    def simulate_crash(*args):
        if published:
            original_apply_once(*args)
        raise OSError("lost")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Mart, "apply_once", simulate_crash)
        deliver(
            start_feed,
            order_headers=[order(2, "2012-03-01", True, 20, arrived="2013-01-01")],
        )
    totals_df = deliver(start_feed, order_headers=[]).read(orders.DAILY_SALES)
    assert collect_rows(totals_df, "channel", "orders", "total", "late_orders") == [
        ("internet", 2, 3, 1),
        ("reseller", 1, 2, 1),
    ]


def test_feed_fails_to_resume_when_checkpoint_is_missing(mart, deliver):
    mart.apply_once(DIM_PRODUCT.name, 3, lambda draft: None)
    with pytest.raises(FileNotFoundError, match="lost its checkpoint"):
        deliver(landed.start_product_feed, landed_records=[])


def test_headers_and_lines_match_regardless_of_arrival_order(spark, deliver):
    def ingest_orders(headers, lines):
        release = deliver(
            orders.start_order_match_feed, order_headers=headers, order_details=lines
        )
        return collect_rows(release.read(orders.ORDER_MATCHES))

    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(scratch_dir.glob("*"))
    assert ingest_orders([order(1, "2012-03-01", True, 10)], [line(1, 2, 100)]) == [
        (1, "no_lines", 20120301, 0, 0),
        (2, "no_header", None, 1, 5),
    ]
    undated_order = order(2, None, True, 10, arrived="2012-03-01")
    assert ingest_orders(
        [undated_order], [line(2, 1, 100), line(3, 2, 100, quantity=2)]
    ) == [
        (1, "matched", 20120301, 1, 5),
        (2, "matched", None, 2, 15),
    ]
    assert set(scratch_dir.glob("*")) == initial_paths


def test_late_product_record_does_not_overwrite_newer_record(deliver):
    def ingest_products(*records):
        rows = [
            (row_id, run_ts, "products", payload) for row_id, run_ts, payload in records
        ]
        return collect_rows(
            deliver(landed.start_product_feed, landed_records=rows).read(DIM_PRODUCT)
        )

    (initial_product,) = ingest_products((5, SUMMER, "1,Bell,Parts,6"))
    assert ingest_products(
        (1, SPRING, "1,Old,Parts,5"), (6, SUMMER, "1,Second,Parts,7")
    ) == [initial_product]
    assert ingest_products((4, SUMMER, "1,First,\\N,1.5")) == [
        (*initial_product[:2], "First", None, None, 1.5)
    ]


def test_late_customer_record_splits_and_merges_scd2_versions(deliver):
    def ingest_customers(*records):
        rows = [(*metadata, 1, "Ana", "Lee", None, city) for *metadata, city in records]
        release = deliver(landed.start_customer_feed, landed_customers=rows)
        columns = ("start_date", "end_date", "city", "is_current", "customer_sk")
        return collect_rows(release.read(landed.CUSTOMER_HISTORY), *columns)

    initial_history = ingest_customers((1, SPRING, "Oslo"), (9, AUTUMN, "Oslo"))
    assert [version[:4] for version in ingest_customers((5, SUMMER, "Rome"))] == [
        (SPRING, SUMMER, "Oslo", False),
        (SUMMER, AUTUMN, "Rome", False),
        (AUTUMN, None, "Oslo", True),
    ]
    assert ingest_customers((4, SUMMER, "Oslo"), (5, SUMMER, "Rome")) == initial_history


def test_header_feed_deduplicates_within_and_across_batches(deliver):
    def ingest_headers(*versions):
        rows = [
            {"row_id": row_id, "run_ts": run_ts, "order_id": 1, "totaldue": total}
            for row_id, run_ts, total in versions
        ]
        release = deliver(landed.start_header_feed, landed_headers=rows)
        return collect_rows(
            release.read(landed.STG_LATEST_HEADERS), "run_ts", "totaldue", "versions"
        )

    assert ingest_headers((1, SPRING, "1.5"), (1, SPRING, "1.5")) == [
        (SPRING, Decimal("1.5"), 1)
    ]
    assert ingest_headers((3, AUTUMN, "unreadable")) == [(AUTUMN, None, 2)]
    assert ingest_headers((1, SPRING, "1.5"), (2, SUMMER, "7")) == [(AUTUMN, None, 3)]


@pytest.mark.parametrize(
    "start_feed, table, row",
    [
        (
            landed.start_product_feed,
            "landed_records",
            lambda key: ("products", f"{key},Bell,Parts,6"),
        ),
        (landed.start_customer_feed, "landed_customers", lambda key: (key, "Ana")),
        (landed.start_header_feed, "landed_headers", lambda key: (key, "2012-03-01")),
    ],
)
def test_batch_does_not_rewrite_state_for_unaffected_keys(
    deliver, start_feed, table, row
):
    before = deliver(
        start_feed, **{table: [(key, SPRING, *row(key)) for key in range(1, 500)]}
    )
    after = deliver(start_feed, **{table: [(900, SUMMER, *row(900))]})
    for name, table_metadata in before.tables.items():
        assert set(table_metadata.folders) < set(after.tables[name].folders)
        assert after.tables[name].superseded == []
