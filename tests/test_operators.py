"""Compare operators with brute-force reference implementations on random data with a hot key."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from starmill.operators import history
from starmill.operators.allocation import allocate
from starmill.operators.combine import union_all
from starmill.operators.components import connected_components
from starmill.operators.dedupe import keep_first, nulls_last
from starmill.operators.itemsets import find_frequent_itemsets
from starmill.operators.keys import KeyColumn, profile_keys, count_key_violations
from starmill.operators.merge import (
    count_differences,
    insert_missing,
    compute_net_changes,
    upsert,
)
from starmill.operators.ordering import (
    with_row_numbers,
    with_cumulative_counts,
    with_unique_ids,
)
from starmill.operators.similarity import find_one_edit_pairs
from tests.helpers import (
    at,
    make_df,
    sort_rows,
    collect_rows,
    settings,
    measure_shuffle,
)

OBSERVATIONS_SCHEMA = "key int, start_date timestamp, city string"


@pytest.fixture(autouse=True)
def several_tasks(spark):
    """Disable AQE coalescing, since a single partition would hide cross-partition bugs."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


@pytest.fixture
def rng():
    return random.Random(7)


def generate_skewed_key(rng, num_keys):
    return 0 if rng.random() < 1 / 3 else rng.randrange(num_keys)


def day(offset):
    return at("2012-01-01") + timedelta(days=offset)


def test_keep_first_takes_all_columns_from_same_row(spark):
    rows = [(1, None, "a"), (1, "x", None), (1, "y", "b"), (None, None, None)]
    df = make_df(spark, "key int, a string, b string", rows)
    deduped_df = keep_first(df, ["key"], nulls_last("a", "b"), copies=F.count("*"))
    assert collect_rows(deduped_df) == [(None, None, None, 1), (1, "x", None, 3)]


def test_upsert_overwrites_only_listed_columns(spark):
    schema = "key int, name string, note string"
    target_df = make_df(spark, schema, [(1, "a", "x"), (2, "b", "y"), (3, None, "z")])
    source_df = make_df(
        spark, schema, [(2, None, "new"), (3, None, "new"), (4, "d", "new")]
    )
    assert collect_rows(upsert(target_df, source_df, "key", ["name"])) == [
        (1, "a", "x", "absent"),
        (2, None, "y", "updated"),
        (3, None, "z", "unchanged"),
        (4, "d", None, "inserted"),
    ]
    merged_df = insert_missing(target_df, source_df, "key")
    assert collect_rows(merged_df, "key", "note") == [
        (1, "x"),
        (2, "y"),
        (3, "z"),
        (4, "new"),
    ]


def test_dataframes_are_compared_as_multisets(spark):
    left_df = make_df(spark, "value int", [(None,), (1,), (1,), (1,), (2,)])
    right_df = make_df(spark, "value int", [(None,), (1,), (2,), (3,)])
    assert collect_rows(compute_net_changes(left_df, right_df)) == [(1, -2), (3, 1)]
    assert collect_rows(count_differences(left_df, right_df)) == [(5, 4, 3)]


def test_comparing_nearly_equal_dataframes_avoids_full_shuffle(spark):
    left_df = spark.range(0, 50_000, numPartitions=2).selectExpr(
        "id", "id * 7 AS value"
    )
    right_df = left_df.withColumn("value", F.expr("if(id = 5, NULL, value)"))
    diff_df = count_differences(left_df, right_df)
    assert measure_shuffle(diff_df) < 10_000
    assert collect_rows(diff_df) == [(50_000, 50_000, 2)]


def test_count_differences_is_sensitive_to_null_position(spark):
    schema = "a int, b int, list array<int>"
    left_df = make_df(spark, schema, [(1, None, []), (2, 2, [3, None])])
    right_df = make_df(spark, schema, [(None, 1, []), (2, 2, [None, 3])])
    assert collect_rows(count_differences(left_df, right_df)) == [(2, 2, 4)]


def build_expected_scd2_history(observations):
    versions = defaultdict(list)
    for key, start, city in sorted(observations, key=lambda row: row[1]):
        if not versions[key] or (versions[key][-1][1] or "") != (city or ""):
            versions[key].append((start, city))
    return sort_rows(
        (key, start, city, end, end is None)
        for key, key_versions in versions.items()
        for (start, city), (end, _) in zip(
            key_versions, [*key_versions[1:], (None, None)]
        )
    )


@pytest.fixture
def sightings(rng):
    key_runs = sorted(
        {(generate_skewed_key(rng, 30), rng.randrange(12)) for _ in range(250)}
    )
    return [
        (key, day(run), rng.choice(("Oslo", "Oslo", "oslo", "", None)))
        for key, run in key_runs
    ]


def test_scd2_history_matches_for_full_incremental_and_replayed_loads(spark, sightings):
    df = make_df(spark, OBSERVATIONS_SCHEMA, sightings)
    columns = ("key", ["city"])
    assert collect_rows(
        history.build_history(df, *columns)
    ) == build_expected_scd2_history(sightings)

    in_first_batch = F.col("start_date") < "2012-01-06"
    versions_df = history.build_history(df.filter(in_first_batch), *columns)
    for batch_df in (df.filter(~in_first_batch), df):
        extended_df = history.extend_history(
            versions_df.filter("is_current"), batch_df, *columns
        )
        actual = collect_rows(
            versions_df.filter("NOT is_current").unionByName(extended_df)
        )
        assert actual == build_expected_scd2_history(sightings)
        versions_df = make_df(spark, versions_df.schema, actual)


def test_join_as_of_matches_version_valid_at_event_time(spark, sightings):
    events = [
        (key, day(half_days / 2))
        for key in (None, *range(32))
        for half_days in range(-1, 26)
    ]
    versions_df = history.build_history(
        make_df(spark, OBSERVATIONS_SCHEMA, sightings), "key", ["city"]
    )
    events_df = make_df(spark, "key int, time timestamp", events)
    expected_history = build_expected_scd2_history(sightings)

    def get_version_start(key, time):
        return max(
            (row[1] for row in expected_history if row[0] == key and row[1] <= time),
            default=None,
        )

    actual = collect_rows(
        history.join_as_of(events_df, versions_df, "key", "time"),
        "key",
        "time",
        "start_date",
    )
    assert actual == sort_rows((*event, get_version_start(*event)) for event in events)


def test_find_version_violations(spark, rng):
    versions = []
    for sk in range(150):
        start = rng.randrange(20)
        duration = rng.choice((0, 1, 1, 2, 9, None))
        end = None if duration is None else day(start + duration)
        versions.append(
            (
                sk,
                rng.choice((None, *[generate_skewed_key(rng, 30)] * 20)),
                day(start),
                end,
            )
        )

    expected = {(sk, "null_key", None) for sk, key, *_ in versions if key is None}
    for (sk, key, start, end), other in itertools.permutations(versions, 2):
        if key is not None and key == other[1]:
            if end is None and other[3] is None:
                expected.add((sk, "several_current", key))
            if max(start, other[2]) < min(end or day(99), other[3] or day(99)):
                expected.add((sk, "overlap", key))
    df = make_df(
        spark, "sk int, key int, start_date timestamp, end_date timestamp", versions
    )
    df = df.withColumn("is_current", F.isnull("end_date"))
    assert collect_rows(history.find_version_violations(df, "key", "sk")) == sort_rows(
        expected
    )


def test_key_profile_and_violation_counts(spark, rng):
    values = [None, -(2**63), 2**63 - 1, *range(-130, 130)]
    child_ids = [*rng.choices(values, k=400), *[63] * 200, None]
    parent_ids = rng.sample(values, 150)
    child_df, parent_df = (
        make_df(spark, "id bigint", zip(ids)) for ids in (child_ids, parent_ids)
    )
    keys = [
        KeyColumn({"name": "full"}, child_df, "id", parent_df, "id"),
        KeyColumn({"name": "none"}, child_df.limit(0), "id", parent_df, "id"),
    ]
    non_null_ids = [value for value in child_ids if value is not None]
    orphans = [value for value in non_null_ids if value not in parent_ids]
    null_count = len(child_ids) - len(non_null_ids)
    duplicate_count = len(non_null_ids) - len(set(non_null_ids))
    assert collect_rows(profile_keys(keys)) == [
        (
            "full",
            len(child_ids),
            null_count,
            duplicate_count,
            len(orphans),
            len(set(orphans)),
        ),
        ("none", 0, 0, 0, 0, 0),
    ]
    expected_violations = [
        ("full", null_count, duplicate_count, len(set(orphans))),
        ("none", 0, 0, 0),
    ]
    assert collect_rows(count_key_violations(keys)) == expected_violations


def test_row_numbers_are_consecutive_across_partitions(spark, rng):
    rows = [
        (generate_skewed_key(rng, 20), value) for value in rng.sample(range(5000), 700)
    ]
    numbered_df = with_row_numbers(
        make_df(spark, "a int, b int", rows), ["a", "b"], "number", after=2**40
    )
    expected = [
        (*row, row_number) for row_number, row in enumerate(sorted(rows), 2**40 + 1)
    ]
    assert collect_rows(numbered_df) == expected


def test_unique_ids_stay_small_with_skewed_partitions(spark):
    df = spark.range(0, 50_000, numPartitions=2).union(
        spark.range(0, 300, numPartitions=40)
    )
    ids = [
        row_id for (row_id,) in collect_rows(with_unique_ids(df, "n", after=100), "n")
    ]
    assert len(set(ids)) == 50_300
    assert ids[0] == 101
    assert ids[-1] < 2**22


def test_cumulative_counts_span_partitions(spark, rng):
    counts = Counter(
        (generate_skewed_key(rng, 6), rng.randrange(200)) for _ in range(900)
    )

    def count_below_and_above(group, value):
        group_counts = [
            (other, count)
            for (row_group, other), count in counts.items()
            if row_group == group
        ]
        below = sum(count for other, count in group_counts if other < value)
        return below, sum(count for other, count in group_counts if other > value)

    histogram = [(*key, count) for key, count in counts.items()]
    df = with_cumulative_counts(
        make_df(spark, "g int, value int, tied bigint", histogram), ["g"], "value"
    )
    assert collect_rows(df) == sorted(
        (*row, *count_below_and_above(*row[:2])) for row in histogram
    )


def test_allocated_shares_are_exact_at_any_magnitude(spark, rng):
    values = [
        None,
        *map(Decimal, ("0", "-7.5", "0.0001", "3", "3", "99999999999999.9999")),
    ]
    members = [
        (line_id, generate_skewed_key(rng, 90), rng.choice(values))
        for line_id in range(300)
    ]
    amounts = {group: rng.choice(values) for group in range(80)} | {0: values[-1]}

    expected = []
    for group, amount in amounts.items():
        weights = {
            key: Fraction(max(weight or 0, 0))
            for key, row_group, weight in members
            if row_group == group
        }
        weights = (
            weights if any(weights.values()) else dict.fromkeys(weights, Fraction(1))
        )
        units = int((amount or 0) * 10_000)
        shares = {
            key: int(units * weights[key] / sum(weights.values())) for key in weights
        }
        for key, share in shares.items():
            share += (units - sum(shares.values())) * (
                key == max(weights, key=weights.get)
            )
            expected.append(
                (key, group, None if amount is None else Decimal(share).scaleb(-4))
            )

    allocated_df = allocate(
        make_df(spark, "line int, g int, size decimal(18,4)", members),
        make_df(spark, "g int, tax decimal(18,4)", amounts.items()),
        group_key="g",
        member_key="line",
        weight="size",
        amounts=["tax"],
    )
    assert collect_rows(allocated_df) == sorted(expected)


def test_connected_components_handles_long_chain_star_and_cycle(spark, rng):
    chain = rng.sample(range(300), 300)
    star = range(1000, 1200)
    edges = [
        *itertools.pairwise(chain),
        *((star[5], node) for node in star),
        (-1, -2),
        (-2, -1),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in collect_rows(
        connected_components(make_df(spark, "a long, b long", edges))
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [[-2, -1], sorted(chain), list(star)]


@pytest.mark.parametrize("min_baskets", [1, 4])
def test_frequent_itemset_counts_are_exact_for_large_baskets(spark, rng, min_baskets):
    baskets = [
        {generate_skewed_key(rng, 14) for _ in range(rng.randrange(1, 8))}
        for _ in range(120)
    ]
    baskets += [set(range(start, 130)) for start in range(5)]
    max_size = 2 if min_baskets == 1 else 3
    baskets = baskets if min_baskets == 1 else baskets[:-2]
    support_counts = Counter(
        items
        for basket in baskets
        for size in range(1, max_size + 1)
        for items in itertools.combinations(sorted(basket), size)
    )
    lines = [
        (basket_id, item)
        for basket_id, basket in enumerate(baskets)
        for item in (*basket, None)
    ]
    df = make_df(spark, "basket int, item int", lines * 2)
    result = find_frequent_itemsets(df, "basket", "item", min_baskets, max_size)
    actual = {
        tuple(items): count
        for items, count in collect_rows(union_all(result.by_size.values()))
    }
    assert result.basket_count == len(baskets)
    assert actual == {
        items: count for items, count in support_counts.items() if count >= min_baskets
    }


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    same_length = len(shorter) == len(longer)
    positions = range(len(longer))
    return any(
        shorter[:i] + shorter[i + same_length :] == longer[:i] + longer[i + 1 :]
        for i in positions
    )


def test_find_one_edit_pairs_returns_all_matches(spark, rng):
    def generate_name():
        letters = rng.choices("ab\N{GRINNING FACE}", k=rng.randrange(1, 6))
        return rng.choice(("", "", "", "n" * 300)) + "".join(letters)

    rows = [
        (key, "ab" if key % 3 else generate_name(), generate_skewed_key(rng, 2))
        for key in range(330)
    ]
    expected = [
        (left[0], right[0], int(left[1] != right[1]))
        for left, right in itertools.combinations(rows, 2)
        if left[2] == right[2] and is_one_edit_apart(left[1], right[1])
    ]
    people_df = make_df(spark, "id int, name string, city int", rows)
    assert (
        collect_rows(find_one_edit_pairs(people_df, "id", "name", ["city"])) == expected
    )
