"""Test proposed data entry corrections against hand-computed cases and booked order lines."""

from decimal import Decimal

from starmill.analytics.keying import entered_line_corrections
from tests.helpers import collect_rows, run_sql, write_tables

PRIVATE, STORE, UNLISTED = 3, 4, 5
LISTED, FREE = 1, 2


def _money(text):
    return text and Decimal(text)


def test_corrects_entry_errors_and_leaves_typical_lines_unchanged(spark, tmp_path):
    # The data entry errors below are synthetic.
    cases = [
        ((PRIVATE, LISTED, "20", 1), (None, "20", None, 1)),
        ((PRIVATE, LISTED, "21.5", 7), (None, "21.5", None, 7)),
        ((PRIVATE, LISTED, "199.9", 1), ("times_10", "19.99", None, 1)),
        ((PRIVATE, LISTED, "0.2", 11), ("hundredth", "20", "doubled_digit", 1)),
        ((PRIVATE, LISTED, "20", 12), (None, "20", "pack_of_12", 1)),
        ((STORE, LISTED, "13", 12), (None, "13", None, 12)),
        ((STORE, LISTED, "1300", 122), ("times_100", "13", "doubled_digit", 12)),
        ((UNLISTED, LISTED, "2", 10), ("tenth", "20", "extra_zero", 1)),
        ((PRIVATE, FREE, "2000", 0), (None, "2000", None, 0)),
        ((PRIVATE, None, None, None), (None, None, None, None)),
    ]
    booked_lines = [(1, LISTED, Decimal(20), 1), (2, LISTED, Decimal(13), 12)] * 1000
    # Check for data leakage: training on orders under review would make their values look typical.
    booked_lines += [(PRIVATE, LISTED, Decimal(200), 12)] * 50
    data_dir = write_tables(
        tmp_path,
        products=[(LISTED, "Lamp", Decimal(20)), (FREE, "Sample", Decimal(0))],
        customer_accounts=[{"customer_id": 1}, {"customer_id": 0, "store_id": 9}],
        order_headers=[
            {"sales_order_id": n, "customer_id": n % 2} for n in (1, 2, PRIVATE, STORE)
        ],
        order_details=[(n, *line) for n, line in enumerate(booked_lines)],
        entered_lines=[
            (n, order_id, product_id, _money(price), quantity)
            for n, ((order_id, product_id, price, quantity), _) in enumerate(cases)
        ],
    )
    columns = "price_slip", "proposed_price", "quantity_slip", "proposed_qty"
    actual = collect_rows(
        entered_line_corrections(spark, data_dir), "sales_order_detail_id", *columns
    )
    assert actual == [
        (n, price_error, _money(price), *quantity)
        for n, (_, (price_error, price, *quantity)) in enumerate(cases)
    ]


def test_flagged_lines_meet_precision_and_recall_thresholds(spark, folders):
    query = """
        SELECT sales_order_detail_id
        FROM entered_lines AS entered JOIN order_details AS booked USING (sales_order_detail_id)
        WHERE entered.unit_price / nullif(booked.unit_price, 0) NOT BETWEEN 0.2 AND 5
            OR entered.order_qty / nullif(booked.order_qty, 0) > 5
    """
    true_errors = set(run_sql(folders["large"], query))
    corrections_df = entered_line_corrections(spark, folders["large"])
    flagged = set(
        collect_rows(
            corrections_df.filter("error_chance >= 0.5"), "sales_order_detail_id"
        )
    )
    assert len(true_errors & flagged) >= 0.9 * len(flagged)
    assert len(true_errors & flagged) >= 0.8 * len(true_errors)
