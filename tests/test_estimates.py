"""Test sketch estimates against exact results on the largest sample and the edge-case tables."""

from bisect import bisect_left, bisect_right

import pytest

from starmill.analytics import estimates
from tests.helpers import collect_rows, run_sql


@pytest.fixture(params=["large", "odd"])
def data_dir(request, folders):
    return folders[request.param]


def test_distinct_buyers_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        data_dir,
        """
        SELECT channel, period, count(*), count(DISTINCT customer_id)
        FROM all_channel_orders,
             unnest(['all', strftime(order_date, '%Y'), strftime(order_date, '%Y-%m')]) p(period)
        WHERE order_date >= '2010-01-01' AND customer_id IS NOT NULL
        GROUP BY ALL
        """,
    )
    estimated = collect_rows(estimates.approx_distinct_buyers(spark, data_dir))
    assert estimated == [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2)) for row in exact
    ]


def test_quantiles_are_observed_totals_within_rank_tolerance(spark, data_dir):
    exact = run_sql(
        data_dir,
        """
        SELECT channel, year(order_date), count(*), list(total_due ORDER BY total_due)
        FROM all_channel_orders
        WHERE order_date >= '2010-01-01' AND total_due IS NOT NULL
        GROUP BY ALL
        """,
    )
    estimated = collect_rows(estimates.approx_order_quantiles(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for row, (*_, count, totals) in zip(estimated, exact):
        for value, quantile in zip(row[3:], estimates.QUANTILES.values(), strict=True):
            assert value in totals
            assert bisect_left(totals, value) <= (quantile + 0.002) * count + 1
            assert bisect_right(totals, value) >= (quantile - 0.002) * count - 1


def test_reports_heavy_hitters_and_excludes_infrequent_keys(spark, data_dir):
    estimated = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_dominant_keys(spark, data_dir))
    }
    for column, table in estimates.MONITORED_KEYS.items():
        counts = run_sql(
            data_dir,
            f"SELECT {column}, count(*) FROM {table} WHERE {column} NOT NULL GROUP BY 1",
        )
        total = sum(count for _, count in counts)
        for key, count in counts:
            if reported := estimated.pop((column, key), None):
                assert count >= 0.005 * total
                assert reported == (pytest.approx(count, abs=0.005 * total), total)
            else:
                assert count < 0.01 * total
    assert estimated == {}
