"""A synthetic shop dataset, small enough to verify a load by hand."""

from decimal import Decimal

from starmill.plans.facts import sales_lines
from tests.helpers import at, collect_rows


def order(order_id, order_date, is_online, customer_id, arrived=None):
    return {
        "sales_order_id": order_id,
        "order_date": order_date and at(order_date),
        "online_order_flag": is_online,
        "customer_id": customer_id,
        "sales_person_id": None if is_online else 2,
        "total_due": Decimal(order_id),
        "modified_date": at(arrived or order_date),
    }


def line(line_id, order_id, product_id, quantity=1):
    return line_id, order_id, product_id, Decimal(5), quantity, Decimal(5 * quantity)


SHOP_TABLES = {
    "order_headers": [
        order(1, "2011-05-01 10:00:00.5", True, 10),
        order(2, "2012-03-01", False, 20),
        order(3, "2012-03-02 08:30:00.9", True, 20),
        order(4, "2012-01-15", None, 10),
        order(5, None, True, 10, arrived="2012-01-01"),
    ],
    "order_details": [
        line(1, 1, 100),
        line(2, 1, 100),
        line(3, 2, 404, quantity=2),
        line(4, 3, 100, quantity=3),
        line(5, 4, 100),
        line(6, 5, 100),
        line(7, 6, 101, quantity=7),
    ],
    "customer_accounts": [(10, 1, None, None), (20, None, 7, 5)],
    "persons": [(1, "Ana", "Lee", False, False), (2, "Bo", "Ek", True, True)],
    "person_emails": [(1, 1, "lee@example.com"), (2, 1, "ana@example.com")],
    "person_addresses": [(1, 1, "Oslo", 2)],
    "products": [(100, "Bell", Decimal(6), 4), (101, "Lamp", None, None)],
    "stores": [(7, "Wheels, Inc.")],
    "code_lists": [
        (1, "country", "Norway", None),
        (2, "state", "Viken", 1),
        (3, "category", "Parts", None),
        (4, "subcategory", "Bells", 3),
        (5, "territory", "North", None),
    ],
}

# Expected output of sales() after a full load of SHOP_TABLES.
SHOP_SALES = [
    ("internet", 1, 20110501, "Ana Lee", "Bell", 1),
    ("internet", 1, 20110501, "Ana Lee", "Bell", 1),
    ("internet", 3, 20120302, "", "Bell", 3),
    ("reseller", 2, 20120301, "Wheels, Inc.", None, 2),
    ("reseller", 3, 20120302, "Wheels, Inc.", "Bell", 3),
]


def sales(release):
    columns = (
        "channel",
        "sale_pk",
        "date_key",
        "buyer_name",
        "product_name",
        "quantity",
    )
    return collect_rows(sales_lines(release), *columns)


def get_dimension_rows(release, dimension):
    """Return the dimension's rows without the surrogate key column."""
    columns = (name for name in dimension.schema.names if name != dimension.surrogate)
    return collect_rows(release.read(dimension), *columns)
