"""Check each report against hand-calculated results for a small sample dataset."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from starmill.catalog import all_jobs
from tests.helpers import at, collect_rows, write_tables
from tests.shop import SHOP_TABLES, line, order

SPRING = at("2011-04-01")
SUMMER = at("2011-07-01")
FIRST_DAY = date(2011, 3, 31)
MARCH_2011 = date(2011, 3, 1)
MARCH_2012 = date(2012, 3, 1)


def with_amounts(header, subtotal, tax):
    return header | {"sub_total": Decimal(subtotal), "tax_amt": Decimal(tax)}


# Customer 10 is an individual; customer 20 is a store in the North territory. All unit prices are 5.
TABLES = SHOP_TABLES | {
    "order_headers": [
        with_amounts(order(1, "2011-03-31", True, 10), 15, 1),
        with_amounts(order(2, "2012-03-01", False, 20), 10, 2),
        with_amounts(order(3, "2012-03-02", True, 20), 15, 3),
        with_amounts(order(4, "2012-03-04", True, 10), 5, 4),
    ],
    "order_details": [
        line(1, 1, 100, quantity=2),
        line(2, 1, 101),
        line(3, 2, 404, quantity=2),
        line(4, 3, 100, quantity=3),
        line(5, 4, 100),
    ],
    "landed_customers": [
        (1, SPRING, 10, "Ana", "Lee", None, "Oslo", None, "Norway"),
        (2, SUMMER, 10, "Ana", "Lee", None, "Rome", "", "Italy"),
        (3, at("2013-07-01"), 10, "Ana", "Lee", None, "Bern", None, None),
        (4, at("2013-07-01"), 20, None, None, None, "Lund", None, None),
    ],
}


def build_expected_daily_sales(territory, sales):
    days = [FIRST_DAY + timedelta(offset) for offset in range(340)]
    rolling_totals = [
        sum(v for sale_date, v in sales.items() if 0 <= (day - sale_date).days < 28)
        for day in days
    ]
    return [
        (territory, d, int(d in sales), sales.get(d, 0), r)
        for d, r in zip(days, rolling_totals)
    ]


def build_expected_rollup(channel, periods, **categories):
    labels = {
        "every": (False, "(all)"),
        "none": (True, "(none)"),
        "parts": (True, "Parts"),
    }
    return [
        (channel, p, *labels[name], *totals)
        for p in periods
        for name, totals in categories.items()
    ]


IN_2011 = ("2011", "2011-Q1", "2011-03")
IN_2012 = ("2012", "2012-Q1", "2012-03")
EXPECTED_REPORTS = {
    "customer_cohorts": [
        (MARCH_2011, 0, 1, 1.0, 1),
        (MARCH_2011, 12, 1, 1.0, 4),
        (MARCH_2012, 0, 1, 1.0, 3),
    ],
    "customer_rfm": [(10, 0, 2, 5, 3, 3, 3), (20, 2, 1, 3, 1, 1, 1)],
    "daily_sales_calendar": [
        *build_expected_daily_sales("(none)", {FIRST_DAY: 15, date(2012, 3, 4): 5}),
        *build_expected_daily_sales("North", {MARCH_2012: 10, date(2012, 3, 2): 15}),
    ],
    "fact_amount_allocation": [
        (1, 1, Decimal("0.6667"), None),
        (2, 1, Decimal("0.3333"), None),
        (3, 2, 2, None),
        (4, 3, 3, None),
        (5, 4, 4, None),
    ],
    "fact_customer_as_of": [
        (1, None, None, None, None),
        (3, None, None, None, None),
        (4, SUMMER, "Rome", "Italy", False),
    ],
    "fact_late_customer_repair": [
        (1, 2, "kept", "Rome"),
        (3, 1, "repaired", "Lund"),
        (4, 1, "kept", "Rome"),
    ],
    "fact_order_grain": [
        ("internet", 1, 20110331, 2, 3, 15, 15, 1, None, 1),
        ("internet", 3, 20120302, 1, 3, 15, 15, 3, None, 3),
        ("internet", 4, 20120304, 1, 1, 5, 5, 4, None, 4),
        ("reseller", 2, 20120301, 1, 2, 10, 10, 2, None, 2),
        ("reseller", 3, 20120302, 1, 3, 15, 15, 3, None, 3),
    ],
    "internet_sales_by_geography": [
        (2011, "(none)", "(none)", "Bern", 1, 1, 2, 1),
        (2012, "(none)", "(none)", "Bern", 1, 1, 1, 4),
        (2012, "(none)", "(none)", "Lund", 1, 1, 1, 3),
    ],
    "price_realization": [
        ("internet", 100, 6, 5.0, 5, pytest.approx(5 / 6)),
        ("internet", 101, 1, 5.0, 5, None),
        ("reseller", 100, 3, 5.0, 5, pytest.approx(5 / 6)),
    ],
    "product_monthly_growth": [
        (100, MARCH_2011, 10, 10, None, None),
        (100, MARCH_2012, 20, 20, 10, 1.0),
        (101, MARCH_2011, 5, 5, None, None),
        (404, MARCH_2012, 10, 10, None, None),
    ],
    "reseller_ranking": [(2012, "North", 7, "Wheels, Inc.", 25, 1, 1.0)],
    "sales_rollup": [
        *build_expected_rollup(
            "internet", ["all"], every=(4, 3, 35), none=(1, 1, 5), parts=(3, 3, 30)
        ),
        *build_expected_rollup(
            "internet", IN_2011, every=(2, 1, 15), none=(1, 1, 5), parts=(1, 1, 10)
        ),
        *build_expected_rollup("internet", IN_2012, every=(2, 2, 20), parts=(2, 2, 20)),
        *build_expected_rollup(
            "reseller",
            ["all", *IN_2012],
            every=(2, 2, 25),
            none=(1, 1, 10),
            parts=(1, 1, 15),
        ),
    ],
    "salesperson_performance": [(2, date(2012, 1, 1), "Bo Ek", 1, 1, 10, None)],
    "top_products": [
        ("internet", 2011, "(none)", 1, 101, "Lamp", 5),
        ("internet", 2011, "Parts", 1, 100, "Bell", 10),
        ("internet", 2012, "Parts", 1, 100, "Bell", 20),
        ("reseller", 2012, "Parts", 1, 100, "Bell", 15),
    ],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("reports"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_returns_expected_rows(spark, shop, name):
    assert collect_rows(all_jobs()[name](spark, shop)) == sorted(EXPECTED_REPORTS[name])
