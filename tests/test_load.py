"""End-to-end load tests against a persisted mart."""

import itertools
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from starmill import LoadOptions, ParquetSource, load_mart
from starmill.datatypes import FLAG, TIME, schema_of
from starmill.functions.dates import utc
from starmill.jobs.customer_history import dim_customer_refresh
from starmill.jobs.facts import fact_restatement
from starmill.mart import control
from starmill.mart.model import (
    CONTROL_LOADS,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_RESELLER,
    DIM_SALESPERSON,
    DIMENSIONS,
    FACT_INTERNET_SALES,
    STAR_TABLES,
)
from starmill.mart.store import Mart
from starmill.plans import corrections, handover
from starmill.plans.dimensions import MergeCounts
from starmill.plans.facts import diff_facts
from starmill.plans.staging import STG_LANDED_ITEMS, stage_landed_items
from starmill.plans.summaries import MONTHLY_PRODUCT_SALES, refresh_product_summary
from starmill.quality.audits import check_mart_constraints
from tests.helpers import at, make_df, collect_rows, measure_shuffle, write_tables
from tests.shop import SHOP_TABLES, SHOP_SALES, line, get_dimension_rows, order, sales

MONDAY = at("2012-03-05")
TUESDAY = at("2012-03-06")
START = at("2010-01-01")
LATE_ORDER = order(6, "2012-02-20", True, 10, arrived="2012-03-05")
LATE_SALE = ("internet", 6, 20120220, "Ana Lee", "Lamp", 7)


@pytest.fixture
def shop(spark, tmp_path):
    """Return a factory that builds a sample shop source with optional table overrides."""
    source_ids = itertools.count()
    return lambda **overrides: ParquetSource(
        spark,
        write_tables(
            tmp_path / f"source-{next(source_ids)}", **SHOP_TABLES | overrides
        ),
    )


@pytest.fixture
def loaded(shop, mart):
    return load_mart(shop(), mart, MONDAY)


def test_initial_load(loaded):
    release = loaded.release
    assert sales(release) == SHOP_SALES
    assert get_dimension_rows(release, DIM_CUSTOMER) == [
        (
            10,
            "Ana Lee",
            "ana@example.com",
            "Oslo",
            "Viken",
            "Norway",
            MONDAY,
            None,
            True,
        ),
        (20, "", None, None, None, None, MONDAY, None, True),
    ]
    assert get_dimension_rows(release, DIM_PRODUCT) == [(100, "Bell", "Parts", None, 6)]
    assert get_dimension_rows(release, DIM_RESELLER) == [(7, "Wheels, Inc.", "North")]
    assert get_dimension_rows(release, DIM_SALESPERSON) == [(2, "Bo Ek")]
    assert loaded.extracted == {
        "headers": 4,
        "items": 5,
        "customers": 3,
        "products": 1,
        "resellers": 2,
        "salespersons": 1,
    }
    assert collect_rows(release.read(CONTROL_LOADS)) == [
        (control.SALES_PROCESS, at("2012-03-02 08:30"), 16, 5, "OK", "Loaded 5 rows")
    ]


def test_late_arriving_order_requires_lookback(shop, mart, loaded):
    source = shop(order_headers=[*SHOP_TABLES["order_headers"], LATE_ORDER])
    without_lookback = load_mart(source, mart, TUESDAY).release
    assert diff_facts(loaded.release, without_lookback).isEmpty()

    release = load_mart(
        source, mart, TUESDAY, options=LoadOptions(lookback=timedelta(14))
    ).release
    assert sales(release) == sorted([*SHOP_SALES, LATE_SALE])
    assert control.watermark(release) == utc("2012-03-02 08:30")
    unchanged_partition = (FACT_INTERNET_SALES, [2011])
    assert release.folders(*unchanged_partition) == loaded.release.folders(
        *unchanged_partition
    )


def test_customers_use_scd2_and_products_use_scd1(shop, mart, loaded):
    updated_source = shop(
        order_headers=[order(6, "2012-03-05", True, 10)],
        order_details=[(7, 6, 100, None, 7, None)],
        persons=[(1, "Ana", "Moe", False, False)],
        products=[(100, "Gong", Decimal(8), None)],
    )
    report = load_mart(updated_source, mart, TUESDAY)
    assert report.merged[DIM_CUSTOMER.name] == MergeCounts(inserted=1, closed=1)
    assert report.merged[DIM_PRODUCT.name] == MergeCounts(inserted=0, overwritten=1)
    versions_df = report.release.read(DIM_CUSTOMER).filter("customer_pk = 10")
    assert collect_rows(
        versions_df, "customer_name", "start_date", "end_date", "is_current"
    ) == [
        ("Ana Lee", MONDAY, TUESDAY, False),
        ("Ana Moe", TUESDAY, None, True),
    ]
    assert {sale[1:5] for sale in sales(report.release) if sale[1] in (1, 6)} == {
        (1, 20110501, "Ana Lee", "Gong"),
        (6, 20120305, "Ana Moe", "Gong"),
    }


def test_changing_order_year_and_channel_leaves_no_stale_rows(shop, mart, loaded):
    source = shop(order_headers=[order(1, "2013-01-01", False, 20)])
    new_rows = [("reseller", 1, 20130101, "Wheels, Inc.", "Bell", 1)] * 2
    assert sales(load_mart(source, mart, TUESDAY).release) == sorted(
        [*SHOP_SALES[2:], *new_rows]
    )


def test_future_dated_order_logs_warning_and_watermark_can_be_cleared(
    shop, mart, caplog
):
    load_mart(shop(order_headers=[order(1, "2031-05-01", True, 10)]), mart, MONDAY)
    assert "An order is dated 2031-05-01" in caplog.text
    control.clear_watermark(mart)
    assert sales(load_mart(shop(), mart, TUESDAY).release) == SHOP_SALES


def test_empty_batch_writes_no_dimensions_or_facts(shop, mart, loaded):
    release = load_mart(shop(), mart, TUESDAY, cutoff=TUESDAY).release
    assert all(
        release.stored(table) == loaded.release.stored(table) for table in STAR_TABLES
    )
    assert control.watermark(release) == control.watermark(loaded.release)


def test_failure_at_any_step_updates_only_control_row(shop, mart, loaded):
    source = shop(order_headers=[order(6, "2012-03-05", True, 10)])
    for failing_step in ("dimensions", "facts", "publishing"):

        def inject_failure(step, failing_step=failing_step):
            if step == failing_step:
                raise OSError(f"lost during {step}")

        with pytest.raises(OSError, match=failing_step):
            load_mart(source, mart, TUESDAY, before_step=inject_failure)
        release = mart.latest()
        assert all(
            release.stored(table) == loaded.release.stored(table)
            for table in STAR_TABLES
        )
        assert collect_rows(release.read(CONTROL_LOADS).drop("process_name")) == [
            (at("2012-03-02 08:30"), 0, 0, "ERROR", f"lost during {failing_step}")
        ]


def test_staging_task_retries_do_not_affect_rows_or_counts(spark, shop, loaded):
    def fail_on_first_attempt(value):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")
        return value

    source = shop()
    flaky_udf = F.udf(fail_on_first_attempt, "bigint")
    source = source.with_tables(
        order_headers=source.table("order_headers").withColumn(
            "customer_id", flaky_udf("customer_id")
        ),
        order_details=source.table("order_details").withColumn(
            "product_id", flaky_udf("product_id")
        ),
    )
    report = load_mart(source, Mart.temporary(spark), MONDAY)
    assert sales(report.release) == SHOP_SALES
    assert (report.extracted, report.loaded) == (loaded.extracted, loaded.loaded)


def test_summary_refresh_is_idempotent_per_batch(shop, mart):
    late_source = shop(
        order_headers=[order(6, "2011-05-09", True, 10)],
        order_details=[line(7, 6, 100)],
    )
    for batch_id, source in ((1, shop()), (2, late_source), (2, late_source)):
        release = refresh_product_summary(source.dated(START), mart, batch_id)
    may_sales_df = release.read(MONTHLY_PRODUCT_SALES).filter("month < '2012-01-01'")
    assert collect_rows(may_sales_df) == [(date(2011, 5, 1), 100, 3, 2, 3, 15, 2)]


def test_backfill_adds_and_removes_orders_only_within_period(shop, mart, loaded):
    period = date(2012, 2, 1), date(2012, 3, 2)
    release = corrections.backfill_period(
        shop(order_headers=[LATE_ORDER]), mart, *period, TUESDAY
    )
    assert sales(release) == sorted(
        [LATE_SALE, *(sale for sale in SHOP_SALES if sale[1] != 2)]
    )


def test_custom_extract_binds_cutoff_and_normalises_output(shop, tmp_path):
    query = """
        SELECT order_date, customer_id - 10 AS is_trade, store_id
        FROM {order_headers} JOIN {customer_accounts} USING (customer_id)
        WHERE order_date >= :cutoff ORDER BY order_date
    """
    output_dir = tmp_path / "own"
    schema = schema_of(order_date=TIME, is_trade=FLAG)
    assert (
        handover.write_own_extract(
            shop(), query, str(output_dir), at("2012-01-15"), schema
        )
        == 3
    )
    (csv_file,) = output_dir.glob("*.csv")
    assert csv_file.read_text().splitlines() == [
        "order_date,is_trade,store_id",
        "2012-01-15 00:00:00,f,\\N",
        "2012-03-01 00:00:00,t,7",
        "2012-03-02 08:30:00,t,7",
    ]


def test_separate_extract_and_load_match_direct_load(spark, shop, loaded, tmp_path):
    extract_dir = str(tmp_path / "extracts")
    assert handover.write_extracts(shop(), extract_dir, START) == loaded.extracted
    release = handover.load_extracts(extract_dir, Mart.temporary(spark), MONDAY).release
    assert sales(release) == SHOP_SALES
    assert all(
        get_dimension_rows(release, table) == get_dimension_rows(loaded.release, table)
        for table in DIMENSIONS
    )
    assert collect_rows(release.read(CONTROL_LOADS)) == collect_rows(
        loaded.release.read(CONTROL_LOADS)
    )


def test_insert_only_batch_appends_and_key_lookup_prunes_partitions(shop, mart, loaded):
    source = shop(
        order_headers=[*SHOP_TABLES["order_headers"], order(6, "2012-03-05", True, 10)]
    )
    before = loaded.release
    after = load_mart(source, mart, TUESDAY).release
    for table in DIM_CUSTOMER, DIM_RESELLER, DIM_SALESPERSON:
        assert after.stored(table) == before.stored(table)
    assert collect_rows(after.unshared_rows(DIM_PRODUCT, before), "product_pk") == [
        (101,)
    ]
    matched_df = after.matching(
        FACT_INTERNET_SALES, make_df(mart.spark, "sale_pk long", [(1,)])
    )
    assert [file.split("/")[-2] for file in matched_df.inputFiles()] == ["part=2011"]


def test_backfill_does_not_duplicate_redated_order(shop, mart, loaded):
    source = shop(order_headers=[order(1, "2011-06-15", True, 10)])
    june = date(2011, 6, 1), date(2011, 7, 1)
    with pytest.raises(corrections.RedatedOrdersError, match="order 1 "):
        corrections.backfill_period(source, mart, *june, TUESDAY)
    assert mart.latest().number == loaded.release.number
    release = corrections.backfill_period(
        source, mart, *june, TUESDAY, move_redated=True
    )
    assert (
        sales(release)
        == [("internet", 1, 20110615, "Ana Lee", "Bell", 1)] * 2 + SHOP_SALES[2:]
    )


def test_restaging_run_without_valid_records_clears_its_rows(shop, mart):
    draft = mart.draft()
    initial_records = [
        (1, MONDAY, "items", "1,1,100,5,1,5"),
        (2, TUESDAY, "items", "2,2,100,5,1,5"),
    ]
    for records in initial_records, [(1, MONDAY, "items", "cut,off")]:
        stage_landed_items(draft, shop(landed_records=records).table("landed_records"))
    assert collect_rows(draft.read(STG_LANDED_ITEMS), "row_id") == [(2,)]


def test_buyer_only_correction_counts_as_restatement(spark, shop):
    columns = "row_id run_ts order_id order_date online_order customer_id store_id totaldue".split()
    changed_customer = 1, MONDAY, 1, "2011-05-01", "t", 20, None, "1"
    changed_store = 2, MONDAY, 2, "2012-03-01", "f", 20, "8", "2"
    unchanged = 3, MONDAY, 3, "2012-03-02", "t", 20, "7", "3"
    landed_rows = [
        dict(zip(columns, row)) for row in (changed_customer, changed_store, unchanged)
    ]
    assert collect_rows(
        fact_restatement(spark, shop(landed_headers=landed_rows).folder)
    ) == [
        ("internet", 20110501, 2, 2, 0, 0),
        ("reseller", 20120301, 1, 1, 0, 0),
    ]


def test_diff_facts_shuffles_only_lines_of_changed_orders(spark, mart):
    lines_df = spark.range(20_000).selectExpr(
        "nullif(id div 20, 0) AS sale_pk", "20120301 AS date_key", "int(id) AS quantity"
    )
    corrected_df = lines_df.withColumn(
        "quantity", F.expr("if(quantity IN (3, 50), -1, quantity)")
    )
    releases = []
    empty_df = make_df(spark, FACT_INTERNET_SALES.schema, [])
    for df in lines_df, corrected_df:
        draft = mart.draft()
        draft.overwrite(
            FACT_INTERNET_SALES, empty_df.unionByName(df, allowMissingColumns=True)
        )
        releases.append(draft.publish())
    changes_df = diff_facts(*releases)
    assert measure_shuffle(changes_df) < 200
    assert collect_rows(changes_df, "sale_pk", "quantity", "delta") == [
        (None, -1, 1),
        (None, 3, -1),
        (2, -1, 1),
        (2, 50, -1),
    ]


def test_customer_refresh_skips_and_counts_outdated_rows(spark, shop, caplog):
    landed_rows = [
        (1, at("2016-01-01"), 10, "Ana", "Newer"),
        (2, MONDAY, 20, "Old", "Name"),
    ]
    versions_df = dim_customer_refresh(spark, shop(landed_customers=landed_rows).folder)
    assert collect_rows(
        versions_df, "customer_pk", "customer_name", "start_date", "end_date"
    ) == [
        (10, "Ana Newer", at("2016-01-01"), None),
        (20, "", at("2015-01-01"), None),
        (20, "Old Name", MONDAY, at("2015-01-01")),
    ]
    assert "skipped 1 outdated rows" in caplog.text


def test_constraint_check_reports_unique_and_foreign_key_violations(
    spark, mart, loaded
):
    draft = mart.draft()
    draft.overwrite(DIM_PRODUCT, draft.read(DIM_PRODUCT).limit(0))
    draft.append(DIM_CUSTOMER, draft.read(DIM_CUSTOMER).drop("customer_sk"))
    draft.publish()
    failed_checks_df = check_mart_constraints(spark, "unused", mart=mart.root).filter(
        "NOT passed"
    )
    assert collect_rows(
        failed_checks_df, "table_name", "key_column", "rule", "violations"
    ) == [
        ("dim_customer", "customer_pk", "unique", 2),
        ("fact_internet_sales", "product_sk", "foreign_key", 3),
        ("fact_reseller_sales", "product_sk", "foreign_key", 1),
    ]
