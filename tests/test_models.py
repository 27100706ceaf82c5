"""Model tests covering holdout accuracy, data leakage and edge-case rows."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import islice

import numpy as np
import pytest

from starmill.analytics.anomalies import order_anomaly_scores
from starmill.analytics.behaviour import customer_segments, repeat_purchase_model
from starmill.analytics.forecast import demand_forecast
from starmill.analytics.recommendations import product_recommendations
from tests.helpers import at, collect_rows, run_sql, write_tables
from tests.odd_tables import generate_edge_case_tables

PURCHASES_SQL = """
    SELECT DISTINCT customer_id, product_id, order_date < '2013-07-01'
    FROM recent_lines JOIN products USING (product_id)
    WHERE online_order_flag AND customer_id IS NOT NULL
"""


def test_forecast_beats_historical_mean_baseline(spark, folders):
    demand = run_sql(
        folders["large"],
        """
        SELECT parent_id, order_day, count(DISTINCT sales_order_id)
        FROM recent_lines
        JOIN products USING (product_id)
        JOIN code_lists ON code_id = subcategory_id AND parent_id IS NOT NULL
        GROUP BY ALL
        """,
    )
    cutoff = at("2013-10-01").date()
    baseline = Counter()
    for category, day, order_count in demand:
        if day < cutoff:
            baseline[category] += order_count / (cutoff - at("2010-01-01").date()).days
    actual = Counter({row[:2]: row[2] for row in demand})

    forecast = {
        row[:2]: row[2]
        for row in collect_rows(demand_forecast(spark, folders["large"]))
    }
    assert set(forecast) == {
        (key, cutoff + timedelta(days)) for key in baseline for days in range(92)
    }
    squared_error = sum((forecast[key] - actual[key]) ** 2 for key in forecast)
    assert squared_error <= 0.8 * sum(
        (baseline[key[0]] - actual[key]) ** 2 for key in forecast
    )


def test_forecast_learns_weekly_seasonality_despite_invalid_rows_and_outlier(
    spark, tmp_path
):
    days = [at("2010-01-01") + timedelta(offset) for offset in range(1369)]
    order_dates = [day for day in days for _ in range(4 if day.weekday() == 5 else 1)]
    order_dates += [None, *[at("2012-11-20")] * 1000]
    data_dir = write_tables(
        tmp_path,
        order_headers=list(enumerate(order_dates)),
        order_details=[
            (4 * order_id + line_index, order_id, product_id)
            for order_id in range(len(order_dates))
            for line_index, product_id in enumerate((1, 1, 404, None))
        ],
        products=[(1, None, None, 20)],
        code_lists=[(20, "subcategory", None, 30)],
    )
    forecast = collect_rows(demand_forecast(spark, data_dir))
    assert len(forecast) == 92
    for category, day, predicted in forecast:
        assert (category, predicted) == (
            30,
            pytest.approx(4 if day.weekday() == 5 else 1, rel=0.1),
        )


def test_forecast_preserves_yearly_seasonal_peak(spark, tmp_path):
    def get_order_count(day):
        return 500 if day.month == 11 and 27 <= day.day <= 29 else 10

    days = [at("2010-01-01") + timedelta(offset) for offset in range(1369)]
    order_dates = [day for day in days for _ in range(get_order_count(day))]
    data_dir = write_tables(
        tmp_path,
        order_headers=list(enumerate(order_dates)),
        order_details=[(order_id, order_id, 1) for order_id in range(len(order_dates))],
        products=[(1, None, None, 20)],
        code_lists=[(20, "subcategory", None, 30)],
    )
    forecast = collect_rows(demand_forecast(spark, data_dir), "day", "forecast")
    assert len(forecast) == 92
    assert forecast == [
        (day, pytest.approx(get_order_count(day), rel=0.1)) for day, _ in forecast
    ]


def test_recommendations_are_independent_of_block_size(spark, folders, monkeypatch):
    expected = collect_rows(product_recommendations(spark, folders["odd"]))
    monkeypatch.setattr("starmill.operators.combine._ROWS_PER_BLOCK", 2)
    assert collect_rows(product_recommendations(spark, folders["odd"])) == expected


def test_repeat_purchase_model_meets_auc_and_calibration_thresholds(spark, folders):
    scores_pdf = repeat_purchase_model(spark, folders["large"]).toArrow().to_pandas()
    num_positive = scores_pdf.ordered_again.sum()
    num_negative = (~scores_pdf.ordered_again).sum()
    rank_sum = scores_pdf.probability.rank()[scores_pdf.ordered_again].sum()
    auc = (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    )
    assert auc >= 0.8
    assert scores_pdf.probability.mean() == pytest.approx(
        scores_pdf.ordered_again.mean(), abs=0.1
    )


@pytest.mark.parametrize("tables", ["large", "odd"])
def test_segments_are_compact_and_non_empty(spark, folders, tables):
    rows = np.array(
        collect_rows(customer_segments(spark, folders[tables])), dtype=float
    )
    features, labels = np.log1p(rows[:, 1:4].clip(0)), rows[:, 4].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    nearest_labels = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_labels == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (features**2).sum()


@pytest.mark.parametrize("tables", ["large", "odd"])
def test_recommendations_are_complete_exclude_purchases_and_beat_best_sellers(
    spark, folders, tables
):
    purchased = defaultdict(set)
    holdout = defaultdict(set)
    for customer, product, is_training in run_sql(folders[tables], PURCHASES_SQL):
        (purchased if is_training else holdout)[customer].add(product)
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )

    recommended = defaultdict(list)
    for customer, rank, product in collect_rows(
        product_recommendations(spark, folders[tables])
    ):
        recommended[customer].append(product)
        assert rank == len(set(recommended[customer]))
        assert product in buyer_counts and product not in purchased[customer]
    lengths = {customer: len(products) for customer, products in recommended.items()}
    candidate_counts = {
        customer: len(buyer_counts) - len(products)
        for customer, products in purchased.items()
    }
    assert lengths == {
        customer: min(count, 10)
        for customer, count in candidate_counts.items()
        if count
    }

    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    def recommend_best_sellers(customer):
        return islice(
            (product for product in ranking if product not in purchased[customer]), 10
        )

    def count_hits(recommend):
        return sum(
            not holdout[customer].isdisjoint(recommend(customer))
            for customer in recommended
        )

    if tables == "large":
        assert count_hits(recommended.get) > count_hits(recommend_best_sellers)


@pytest.mark.parametrize(
    "model, horizon",
    [
        (demand_forecast, "2013-10-01"),
        (repeat_purchase_model, "2013-07-01"),
        (product_recommendations, "2013-07-01"),
    ],
)
def test_holdout_orders_do_not_leak_into_predictions(
    spark, folders, tmp_path, model, horizon
):
    tables = generate_edge_case_tables()
    train_orders = [
        order
        for order in tables["order_headers"]
        if order[1] and order[1] < at(horizon)
    ]
    without_holdout, with_holdout = (
        collect_rows(model(spark, data_dir).drop("ordered_again"))
        for data_dir in (
            write_tables(tmp_path, **tables | {"order_headers": train_orders}),
            folders["odd"],
        )
    )
    assert len(without_holdout) > 0
    assert with_holdout == [
        (*row[:-1], pytest.approx(row[-1], rel=1e-9)) for row in without_holdout
    ]


def test_only_injected_anomalies_are_flagged(spark, tmp_path):
    rng = random.Random(3)
    anomalies = {7: "amount", 150: "quantity", 299: "price"}

    def sample_value(order_id, metric, baseline):
        return round(
            baseline
            * rng.uniform(0.9, 1.1)
            * (500 if anomalies.get(order_id) == metric else 1)
        )

    headers = [
        {
            "sales_order_id": key,
            "order_date": at("2012-01-01"),
            "customer_id": key % 10,
            "total_due": Decimal(sample_value(key, "amount", 100 * (1 + key % 10))),
        }
        for key in range(300)
    ]
    lines = [
        (
            key,
            key,
            key % 3,
            Decimal(sample_value(key, "price", 50)),
            sample_value(key, "quantity", 10),
            None,
        )
        for key in range(300)
    ]
    data_dir = write_tables(
        tmp_path,
        order_headers=[
            *headers,
            {"sales_order_id": 300, "order_date": at("2012-01-01")},
        ],
        order_details=[*lines, (300, 300, None, None, None, None)],
        products=[(key, "Bell", Decimal(50), None) for key in range(3)],
    )
    scores = collect_rows(
        order_anomaly_scores(spark, data_dir), "sales_order_id", "flagged", "reason"
    )
    assert scores == [(key, key in anomalies, anomalies.get(key)) for key in range(301)]
