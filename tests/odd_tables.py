"""Small edge-case input tables. All names, addresses and malformed records are synthetic.

The tables satisfy only the constraints that the real tables guarantee: unique, non-null ids.
Any other value may be null, orphaned, extreme or hard to parse. Most foreign key columns are
skewed, with a third of their values referencing a single hot key.
"""

import random
from datetime import timedelta
from decimal import Decimal

from tests.helpers import at

TEXTS = (
    "Ana",
    "ana",
    "Anna",
    "Ann",
    " Ana\t",
    "\N{NO-BREAK SPACE}Lee\N{EM SPACE}",
    "José",
    "Jose\N{COMBINING ACUTE ACCENT}",
    "Éva",
    "\N{GRINNING FACE}a",
    "\N{FULLWIDTH TILDE}",
    "",
    " ",
    "NA",
    "null",
    "\\N",
    "a,b",
    'say "hi"',
    "back\\slash",
    "two\nlines",
    "cr\r\nlf",
    "#1",
    "(none)",
    "(all)",
    "x" * 2000,
    None,
)
CITIES = ("Oslo", "Oslo", "Oslo", "oslo", "", "\\N", None)
EMAILS = (
    "a@example.com",
    " A@Example.com ",
    "b@example.com",
    "Ä@example.com",
    "x",
    "",
    None,
)
AMOUNTS = ("0", "0.0001", "-12.5", "19.99", "250", "1234.5678", "9999999999.9999", None)
EDGE_TIMES = (
    "1899-05-05",
    "1999-12-31 23:59:59",
    "2000-01-01",
    "2009-12-31 23:59:59.999999",
    "2010-01-01",
    "2011-12-31 23:59:59.5",
    "2012-01-01",
    "2012-02-29",
    "2012-10-01",
    "2012-12-31 23:59:59.999",
    "2013-01-01",
    "2013-07-01",
    "2015-01-01",
    "2015-03-01",
)
NUMBER_CELLS = (
    "7",
    " 7.0 ",
    "-1.9",
    ".5",
    "12.",
    "1e3",
    "1.5E2",
    "0.00005",
    "9007199254740993",
    "1e30",
    "99999999999999.99995",
    "0",
    "1,204",
    "nan",
    "inf",
    "12d",
    "\\N",
    "",
    None,
)
FLAG_CELLS = (
    "t",
    "TRUE",
    " Yes ",
    "1",
    "y",
    "f",
    "No",
    "0",
    "2",
    "on",
    "",
    "\\N",
    None,
)
TIME_CELLS = (
    "2012-03-04",
    "2012-03-04T05:06:07.999Z",
    "2013-11-30 23:59+02:00",
    "3/4/2011 05:06",
    "2010",
    "41640.1",
    "1677-12-31",
    "2013-02-30",
    "12:30",
    "5 Mar 2012",
    "",
    "\\N",
    None,
)
MALFORMED_RECORDS = (
    "",
    None,
    '1,"open',
    '1,a"b,c',
    "1",
    "1,2,3,4,5,6,7",
    "id,name,x",
    "1,a\nb,c",
)
RUN_TIMESTAMPS = tuple(
    map(at, ("2010-07-01", "2011-07-01 08:00:00.25", "2012-01-01", "2013-01-01"))
)


def _format_csv_field(value):
    text = "\\N" if value is None else str(value)
    return '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text


def generate_edge_case_tables(seed=0):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_ids(count, start):
        return [
            *range(start, start + count - 4),
            0,
            -start,
            2**53 + start,
            2**63 - start,
        ]

    def random_fk(keys):
        orphan_key = 404_000 + rng.randrange(3)
        return rng.choices(
            [keys[0], choice(keys), orphan_key, None], weights=[6, 10, 1, 1]
        )[0]

    def random_amount():
        return (text := choice(AMOUNTS)) and Decimal(text)

    def random_timestamp():
        typical_ts = at("2009-10-01") + timedelta(days=rng.uniform(0, 1550))
        return at(choice(EDGE_TIMES)) if rng.random() < 0.2 else typical_ts

    order_ids = make_ids(150, 1000)
    customer_ids = make_ids(40, 100)
    person_ids = make_ids(40, 500)
    product_ids = make_ids(12, 10)
    store_ids = make_ids(8, 5)
    code_ids = make_ids(12, 1)

    def make_header(order_id):
        order_date = random_timestamp()
        modified_date = order_date + timedelta(
            days=choice((0, 0, 0, -3, 7, 8, 45, 400))
        )
        is_online = choice((True, True, False, None))
        party_ids = (random_fk(customer_ids), random_fk(person_ids))
        amounts = (random_amount() for _ in range(4))
        return (
            order_id,
            choice((*[order_date] * 12, None)),
            is_online,
            *party_ids,
            1,
            None,
            *amounts,
            modified_date,
        )

    def make_line(line_id):
        quantity = choice((1, 1, 2, 3, 0, -1, 2**31 - 1, None))
        return (
            line_id,
            random_fk(order_ids) or 0,
            random_fk(product_ids),
            random_amount(),
            quantity,
            random_amount(),
        )

    def make_landed_rows(count, make_cells):
        rows = [
            (row_id, choice(RUN_TIMESTAMPS), *make_cells())
            for row_id in make_ids(count, 1)
        ]
        return rng.sample(rows, count) + rng.sample(rows, count // 5)

    def make_landed_header():
        numbers = (choice(NUMBER_CELLS) for _ in range(8))
        leading_cells = (
            random_fk(order_ids),
            choice(TIME_CELLS),
            choice(FLAG_CELLS),
            random_fk(customer_ids),
        )
        return *leading_cells, *numbers, choice(TIME_CELLS)

    def make_landed_customer():
        names = choice((*TEXTS[:4] * 8, *TEXTS)), choice(
            ("Lee", "Lee", "Lee", "", None)
        )
        return (
            random_fk(customer_ids),
            *names,
            choice(EMAILS[-3:]),
            choice(CITIES),
            "North",
            choice(("", None)),
        )

    def make_landed_record():
        random_text = lambda: choice(TEXTS)
        random_number = lambda: choice(NUMBER_CELLS)
        file_name, fields = choice(
            (
                (
                    "items",
                    (
                        random_fk(order_ids),
                        random_number(),
                        random_fk(product_ids),
                        random_number(),
                        random_number(),
                        random_number(),
                    ),
                ),
                (
                    "products",
                    (
                        random_fk(product_ids),
                        random_text(),
                        random_text(),
                        random_number(),
                    ),
                ),
                ("resellers", (random_number(), random_text(), random_text())),
                ("salespersons", (random_fk(person_ids), random_text(), random_text())),
            )
        )
        record = (
            choice(MALFORMED_RECORDS)
            if rng.random() < 0.15
            else ",".join(map(_format_csv_field, fields))
        )
        return choice((*[file_name] * 30, "Items")), record

    address_keys = sorted(
        {(random_fk(person_ids) or 0, rng.randrange(150)) for _ in range(50)}
    )
    addresses = [(*key, choice(TEXTS), random_fk(code_ids)) for key in address_keys]
    return {
        "order_headers": [make_header(order_id) for order_id in order_ids],
        "order_details": [make_line(line_id) for line_id in make_ids(900, 1)],
        "customer_accounts": [
            (
                key,
                random_fk(person_ids),
                choice((None, random_fk(store_ids))),
                random_fk(code_ids),
            )
            for key in customer_ids
        ],
        "persons": [
            (key, choice(TEXTS), choice(TEXTS), rng.random() < 0.6, rng.random() < 0.7)
            for key in person_ids
        ],
        "person_emails": [
            (key, random_fk(person_ids) or 0, choice(EMAILS)) for key in make_ids(30, 1)
        ],
        "person_addresses": addresses + addresses[:5],
        "products": [
            (key, choice(TEXTS), random_amount(), random_fk(code_ids))
            for key in product_ids
        ],
        "stores": [(key, choice(TEXTS)) for key in store_ids],
        "code_lists": [
            (key, "state", choice(TEXTS), random_fk(code_ids)) for key in code_ids
        ],
        "landed_headers": make_landed_rows(120, make_landed_header),
        "landed_customers": make_landed_rows(200, make_landed_customer),
        "landed_records": make_landed_rows(600, make_landed_record),
        "entered_dates": [
            (key, choice(TIME_CELLS), choice(TEXTS)) for key in make_ids(40, 1)
        ],
        "entered_lines": [make_line(line_id)[:-1] for line_id in make_ids(60, 1)],
    }
