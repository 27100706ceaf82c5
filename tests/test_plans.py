"""Check the query plan properties needed to scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from starmill.analytics.identity import customer_near_duplicates
from starmill.operators import itemsets
from starmill.operators.combine import join_summary, skewed_left_join
from starmill.operators.dedupe import keep_first
from starmill.plans import extracts
from starmill.reports.products import top_products
from starmill.session import configure
from starmill.sources.tables import HISTORY_START, ParquetSource
from tests.helpers import (
    get_physical_plan,
    collect_rows,
    settings,
    measure_shuffle,
    write_tables,
)
from tests.shop import SHOP_TABLES, order

# Make Spark plan a few thousand rows as it would a large table.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def hot_rows(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(0, 30_000, numPartitions=8)
    return df.select(key.alias("key"), F.rand(1).alias("value"))


def test_scan_pushes_down_cutoff_and_prunes_columns(spark, folders):
    source = ParquetSource(spark, folders["sample"]).dated(HISTORY_START)
    plan = get_physical_plan(
        extracts.salespersons(source, extracts.extract_orders(source))
    )
    (scan,) = (line for line in plan.splitlines() if "order_headers.parquet" in line)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(order_date,2010-01-01", scan
    )
    assert "ReadSchema: struct<order_date:timestamp,sales_person_id:bigint>" in scan


def test_join_summary_splits_skewed_partition(spark, hot_rows):
    with settings(spark, LARGE_DATA_CONF):
        joined_df = join_summary(hot_rows, hot_rows.groupBy("key").count(), "key")
        assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_left_join_splits_skewed_partition_on_right_side(spark, hot_rows):
    with settings(spark, LARGE_DATA_CONF):
        joined_df = skewed_left_join(spark.range(30_000).toDF("key"), hot_rows, "key")
        assert len(joined_df.collect()) == 30_000 + 9_999
    assert "skew=true" in get_physical_plan(joined_df)


def test_email_address_fanout_for_one_person_is_spread_across_tasks(spark, tmp_path):
    overrides = {
        "person_emails": [(n, 1, f"{n}@example.com") for n in range(2000)],
        "person_addresses": [(1, n, f"Town {n}", None) for n in range(300)],
    }
    source = ParquetSource(spark, write_tables(tmp_path, **SHOP_TABLES | overrides))
    customers_df = extracts.customers(source, extracts.extract_orders(source))
    assert customers_df.count() == 2000 * 300 + 1
    intermediate_files = [
        file for file in customers_df.inputFiles() if str(tmp_path) not in file
    ]
    rows_per_task_df = (
        spark.read.parquet(*intermediate_files).groupBy(F.input_file_name()).count()
    )
    assert max(collect_rows(rows_per_task_df, "count")) < (2000 * 300 / 3,)


@pytest.mark.parametrize("extract", [extracts.customers, extracts.customer_profiles])
def test_unskewed_person_details_are_shuffled_once_and_not_materialised(
    spark, tmp_path, extract
):
    # Synthetic email addresses, long enough to dominate the shuffle size.
    emails = [(n, 1, f"{str(n) * 20_000}@example.com") for n in range(2)]
    source = ParquetSource(
        spark, write_tables(tmp_path, **SHOP_TABLES | {"person_emails": emails})
    )
    with settings(spark, LARGE_DATA_CONF):
        df = extract(source, extracts.extract_orders(source))
        assert measure_shuffle(df, "dataSize") < 50_000
    assert all(str(tmp_path) in file for file in df.inputFiles())


@pytest.mark.parametrize("extract", [extracts.customers, extracts.customer_profiles])
def test_person_aggregation_and_join_paths_return_same_rows(
    spark, tmp_path, monkeypatch, extract
):
    # Synthetic people with duplicate keys, null names, no person row, or missing/duplicate details.
    accounts = [
        (10, 1),
        (10, 1),
        (11, 1),
        (12, 2),
        (13, 3),
        (14, 4),
        (15, None),
        (15, None),
    ]
    overrides = {
        "order_headers": [order(n, "2012-01-01", True, n) for n in range(10, 17)],
        "customer_accounts": accounts,
        "persons": [
            (1, "Ana", "Lee"),
            (1, None, "Moe"),
            (2, None, None),
            (4, "Bo"),
            (None, "X"),
        ],
        "person_emails": [
            (1, 1, None),
            (2, 1, "b"),
            (3, 1, "b"),
            (4, 3, "c"),
            (5, None, "d"),
        ],
        "person_addresses": [
            (1, 1, None, 2),
            (1, 2, "Oslo"),
            (1, 3, "Oslo", 2),
            (2, 4),
        ],
    }
    source = ParquetSource(spark, write_tables(tmp_path, **SHOP_TABLES | overrides))
    aggregation_rows = collect_rows(extract(source, extracts.extract_orders(source)))
    monkeypatch.setattr(extracts, "_ROWS_PER_PERSON", 0)
    assert (
        collect_rows(extract(source, extracts.extract_orders(source)))
        == aggregation_rows
    )
    assert aggregation_rows.count((15, *[None] * 6)) == 2


def test_large_baskets_with_low_overlap_generate_few_candidate_pairs(
    spark, monkeypatch
):
    pair_counts = []
    original_join = itemsets.join_in_blocks

    def join_and_record_count(*args):
        pair_counts.append(original_join(*args).count())
        return original_join(*args)

    monkeypatch.setattr(itemsets, "join_in_blocks", join_and_record_count)
    large_df = spark.range(40_000).selectExpr("id div 2000 AS basket", "id AS item")
    singletons_df = spark.range(160_000).selectExpr("id + 100", "id % 40000")
    pairs_df = spark.range(8).selectExpr("id div 2 + 50", "id % 2")
    result = itemsets.find_frequent_itemsets(
        large_df.union(singletons_df).union(pairs_df), "basket", "item", 5
    )
    assert collect_rows(result.by_size[2]) == [([0, 1], 5)]
    assert sum(pair_counts) < 200_000


def test_keep_first_partially_aggregates_before_shuffle(hot_rows):
    _, before_shuffle = get_physical_plan(keep_first(hot_rows, ["key"], "value")).split(
        "Exchange"
    )
    assert "partial_min_by" in before_shuffle


def test_top_products_applies_group_limit_before_shuffle(spark, folders):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_physical_plan(top_products(spark, folders["sample"])),
    )


def test_exploded_name_patterns_are_never_broadcast(spark, folders):
    plan = get_physical_plan(customer_near_duplicates(spark, folders["odd"]))
    assert re.findall(r"(\w+Join) \[pattern#", plan) == ["SortMergeJoin"] * 2


def test_configure_scales_with_shuffle_partitions_and_preserves_overrides(spark):
    size_key = "advisoryPartitionSizeInBytes"
    factor_key = "skewJoin.skewedPartitionFactor"
    large_session = spark.newSession()
    large_session.conf.set("spark.sql.shuffle.partitions", "20000")
    large_session.conf.set(f"spark.sql.adaptive.{factor_key}", "7")
    configure(large_session)
    assert spark.conf.get(f"spark.sql.adaptive.{size_key}") == "8m"
    assert large_session.conf.get(f"spark.sql.adaptive.{size_key}") == "256m"
    assert large_session.conf.get(f"spark.sql.adaptive.{factor_key}") == "7"


def test_extracts_do_not_force_broadcast_joins(spark, folders):
    source = ParquetSource(spark, folders["sample"]).dated(HISTORY_START)
    with settings(spark, LARGE_DATA_CONF):
        orders_df = extracts.order_headers(source)
        items_df = extracts.order_items(extracts.source_lines(source), orders_df)
        for df in (
            extracts.customers(source, orders_df),
            extracts.products(source, items_df),
        ):
            assert "Broadcast" not in get_physical_plan(df)
