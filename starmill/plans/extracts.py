"""Build a batch's six extracts: headers, items, customers, products, resellers and salespersons.

Only :func:`order_headers` reads the source's orders. The others take the batch as an argument,
so a load can derive them from its staged copy.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.combine import (
    block_count,
    join_in_blocks,
    join_summary,
    skewed_left_join,
    union_all,
)
from starmill.operators.dedupe import nulls_last
from starmill.operators.normalize import normalize
from starmill.parallel import run_together
from starmill.scratch import materialize, materialize_measured
from starmill.sources.csv_files import write_csv
from starmill.sources.schemas import (
    CUSTOMERS_SCHEMA,
    EXTRACT_SCHEMAS,
    HEADERS_SCHEMA,
    ITEMS_SCHEMA,
)
from starmill.sources.tables import Source

NAME_COLUMNS = ("first_name", "last_name")
LOCATION_COLUMNS = ("city", "state", "country")

_CUSTOMER_TABLES = ("customer_accounts", "persons", "person_emails", "person_addresses")
# Skew threshold: persons with more rows across these tables are joined, not collected into one row.
_ROWS_PER_PERSON = 100

# The IDs break ties, so a high-volume date or a large order is split across multiple files.
_EXPORT_ORDER = {
    "headers": ("order_date", "order_id"),
    "items": ("order_date", "order_id", "order_detail_id"),
}

_HEADER_RENAMES = {
    "sales_order_id": "order_id",
    "online_order_flag": "online_order",
    "bill_to_address_id": "billtoaddressid",
    "ship_to_address_id": "shiptoaddressid",
    "sub_total": "subtotal",
    "tax_amt": "taxamt",
    "total_due": "totaldue",
    "modified_date": "created_at",
}
_LINE_RENAMES = {
    "sales_order_id": "order_id",
    "sales_order_detail_id": "order_detail_id",
}


def extract_orders(source: Source) -> DataFrame:
    """Read the source orders and rename their columns to match the extract."""
    return source.table("order_headers").withColumnsRenamed(_HEADER_RENAMES)


def source_lines(source: Source) -> DataFrame:
    """Read the source order lines and map them to the extract's columns."""
    return (
        source.table("order_details")
        .withColumnsRenamed(_LINE_RENAMES)
        .select(*ITEMS_SCHEMA.names)
    )


def with_account(source: Source, rows: DataFrame, *columns: str) -> DataFrame:
    """Add ``columns`` from each row's customer account, or nulls if no account matches."""
    accounts = source.table("customer_accounts").select("customer_id", *columns)
    return rows.join(accounts, "customer_id", "left")


def build_code_lookup(
    source: Source, key: str, name: str, parent_name: str | None = None
) -> DataFrame:
    """Build a lookup from ``key`` to a code's ``name`` and, optionally, its parent's name."""
    codes = source.table("code_lists")
    lookup_df = codes.select(
        F.col("code_id").alias(key), F.col("code_name").alias(name), "parent_id"
    )
    if parent_name:
        parents = codes.select("code_id", "code_name").toDF("parent_id", parent_name)
        lookup_df = lookup_df.join(parents, "parent_id", "left")
    return lookup_df.drop("parent_id")


def with_territory(source: Source, rows: DataFrame, *columns: str) -> DataFrame:
    """Add account ``columns`` as in :func:`with_account`, plus the account's ``territory`` name."""
    territories = build_code_lookup(source, "territory_id", "territory")
    return with_account(source, rows, "territory_id", *columns).join(
        territories, "territory_id", "left"
    )


def build_product_catalog(source: Source) -> DataFrame:
    """Return all products with their ``subcategory`` and ``category`` names."""
    categories = build_code_lookup(source, "subcategory_id", "subcategory", "category")
    return source.table("products").join(categories, "subcategory_id", "left")


def _filter_by_batch_keys(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Semi-join ``df`` to the batch's distinct keys, so a hot key is shuffled once per task."""
    return df.join(batch.select(key).distinct(), key, "left_semi")


def order_headers(source: Source) -> DataFrame:
    """Return the normalized source orders with each customer's ``store_id``."""
    orders = with_account(source, extract_orders(source), "store_id")
    return normalize(orders, HEADERS_SCHEMA).select(*HEADERS_SCHEMA.names)


def order_items(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the lines belonging to ``orders``, with their order date."""
    return lines.join(orders.select("order_id", "order_date"), "order_id")


def _extract_emails(source: Source) -> DataFrame:
    return source.table("person_emails").selectExpr(
        "person_id", "email_address AS email"
    )


def _extract_locations(source: Source) -> DataFrame:
    states = build_code_lookup(source, "state_id", "state", "country")
    addresses = source.table("person_addresses")
    return addresses.join(states, "state_id", "left").select(
        "person_id", *LOCATION_COLUMNS
    )


def _extract_accounts(source: Source, orders: DataFrame) -> DataFrame:
    return _filter_by_batch_keys(
        source.table("customer_accounts"), orders, "customer_id"
    )


def _pair_emails_with_locations(source: Source) -> DataFrame:
    """Return every distinct email and location combination for each person in ``persons``.

    The larger side of each person's join is salted to distribute their pairs across tasks.
    """
    key = "person_id"
    detail_columns = ("email", *LOCATION_COLUMNS)
    is_email = F.col("is_email")
    detail_dfs = {True: _extract_emails(source), False: _extract_locations(source)}
    details = union_all(
        df.withColumn("is_email", F.lit(flag)) for flag, df in detail_dfs.items()
    )
    details = details.select(
        key, "is_email", F.struct(*detail_columns).alias("detail")
    ).distinct()
    email_count = F.count_if(is_email)
    location_count = F.count_if(~is_email)
    persons = (
        union_all(
            [
                source.table("persons").select(
                    key, F.struct(*NAME_COLUMNS).alias("name")
                ),
                details,
            ]
        )
        .groupBy(key)
        .agg(
            F.min("name").alias("name"),
            (F.least(email_count, location_count) > 0).alias("has_both"),
            (email_count > location_count).alias("cuts_emails"),
            block_count(F.greatest(email_count, location_count)).alias("blocks"),
        )
        .filter(F.isnotnull("name"))
    )
    details = materialize(skewed_left_join(persons, details, key))
    is_salted = is_email == F.col("cuts_emails")
    smaller_df = details.filter(~is_salted).select(
        key, "blocks", F.col("detail").alias("other")
    )
    pairs = join_in_blocks(
        details.filter("has_both").filter(is_salted), smaller_df, [key], "detail"
    )
    merged_columns = (
        F.coalesce(f"detail.{name}", f"other.{name}").alias(name)
        for name in detail_columns
    )
    return union_all([pairs, details.filter("NOT has_both")]).select(
        key, "name.*", *merged_columns
    )


def _join_customers(source: Source, orders: DataFrame) -> DataFrame:
    persons = materialize(_pair_emails_with_locations(source))
    return skewed_left_join(
        _extract_accounts(source, orders), persons, "person_id"
    ).select(*CUSTOMERS_SCHEMA.names)


def _join_profiles(source: Source, orders: DataFrame) -> DataFrame:
    names = source.table("persons").select(
        "person_id", F.struct(*NAME_COLUMNS).alias("name")
    )
    persons = (
        union_all([names, _extract_emails(source), _extract_locations(source)])
        .groupBy("person_id")
        .agg(
            F.min("name").alias("name"),
            F.min("email").alias("email"),
            F.min_by(F.struct(*LOCATION_COLUMNS), nulls_last(*LOCATION_COLUMNS)).alias(
                "place"
            ),
        )
        .filter(F.isnotnull("name"))
        .select("person_id", "name.*", "email", "place.*")
    )
    buyers = join_summary(
        _extract_accounts(source, orders), persons, "person_id", "left"
    )
    return buyers.select(*CUSTOMERS_SCHEMA.names)


def _aggregate_person_details(source: Source, orders: DataFrame) -> DataFrame:
    """Return the accounts in ``orders`` with each person's name, ``emails`` and ``places``."""
    key = "person_id"
    accounts = _extract_accounts(source, orders).select("person_id", "customer_id")
    input_dfs = [
        accounts,
        source.table("persons").select(key, F.struct(*NAME_COLUMNS).alias("name")),
        _extract_emails(source).select(key, F.struct("email").alias("email")),
        _extract_locations(source).select(
            key, F.struct(*LOCATION_COLUMNS).alias("place")
        ),
    ]
    # Each account with a null person_id gets its own group.
    combined_df = union_all(input_dfs).withColumn(
        "alone", F.when(F.isnull(key), F.col("customer_id"))
    )
    person_exists = F.count("name") > 0
    return (
        combined_df.dropna(how="all", subset=[key, "alone"])
        .repartition(key, "alone")
        .groupBy(key, "alone")
        .agg(
            F.collect_list("customer_id").alias("accounts"),
            F.min("name").alias("name"),
            F.when(person_exists, F.collect_set("email")).alias("emails"),
            F.when(person_exists, F.collect_set("place")).alias("places"),
        )
        .select(
            F.explode("accounts").alias("customer_id"), "name.*", "emails", "places"
        )
    )


def _build_customer_rows(
    source: Source,
    orders: DataFrame,
    flatten: Callable[[DataFrame], DataFrame],
    join_skewed: Callable[[Source, DataFrame], DataFrame],
) -> DataFrame:
    """Build customer rows using ``flatten`` on aggregated persons and ``join_skewed`` for hot keys.

    Aggregating shuffles names, emails and locations only once. Joining takes several shuffles,
    but distributes the rows of a skewed person key across tasks.
    """
    key = "person_id"
    person_ids = union_all(
        source.table(name).select(key) for name in _CUSTOMER_TABLES
    ).dropna()
    key_counts = person_ids.groupBy(key).count()
    skewed_keys, metrics = materialize_measured(
        key_counts.filter(F.col("count") > _ROWS_PER_PERSON).select(key)
    )

    def filter_source(join_type: str) -> Source:
        tables = {
            name: source.table(name).join(skewed_keys, key, join_type)
            for name in _CUSTOMER_TABLES
        }
        return source.with_tables(**tables)

    non_skewed_source = filter_source("left_anti") if metrics["rows"] else source
    df = flatten(_aggregate_person_details(non_skewed_source, orders)).select(
        *CUSTOMERS_SCHEMA.names
    )
    return (
        df.unionByName(join_skewed(filter_source("left_semi"), orders))
        if metrics["rows"]
        else df
    )


def customers(source: Source, orders: DataFrame) -> DataFrame:
    """Return every distinct email and location combination for each account in ``orders``."""

    def explode_details(persons: DataFrame) -> DataFrame:
        return persons.select("*", F.inline_outer("emails")).select(
            "*", F.inline_outer("places")
        )

    return _build_customer_rows(source, orders, explode_details, _join_customers)


def customer_profiles(source: Source, orders: DataFrame) -> DataFrame:
    """Return each customer's first row from :func:`customers` in ascending order, nulls last.

    The minimum email and location are selected independently, which avoids a Cartesian product
    for persons with many of both.
    """

    def to_sort_key(location: Column) -> Column:
        fields = {name: location[name] for name in LOCATION_COLUMNS}
        pairs = ((F.isnull(field), field.alias(name)) for name, field in fields.items())
        return F.struct(*(part for pair in pairs for part in pair))

    def select_min_details(persons: DataFrame) -> DataFrame:
        email = F.array_min("emails.email")
        location = F.array_min(F.transform("places", to_sort_key))
        return persons.withColumns({"email": email, "place": location}).select(
            "*", "place.*"
        )

    return _build_customer_rows(source, orders, select_min_details, _join_profiles)


def products(source: Source, items: DataFrame) -> DataFrame:
    """Return the catalog products referenced by ``items``, with their category."""
    sold_products = _filter_by_batch_keys(
        build_product_catalog(source), items, "product_id"
    )
    return sold_products.select(*EXTRACT_SCHEMAS["products"].names)


def resellers(source: Source, orders: DataFrame) -> DataFrame:
    """Return the distinct store and territory pairs for ``orders``, including null stores."""
    buyers = orders.select("customer_id", "store_id").distinct()
    return (
        with_territory(source, buyers)
        .select("store_id", "territory")
        .distinct()
        .join(source.table("stores"), "store_id", "left")
        .select(*EXTRACT_SCHEMAS["resellers"].names)
    )


def sales_staff(source: Source) -> DataFrame:
    """Return all salespersons. Names are null for non-employees."""
    name_columns = (
        F.when(F.col("is_employee"), F.col(name)).alias(name) for name in NAME_COLUMNS
    )
    staff = source.table("persons").filter("is_sales_person")
    if "sales_person" in source.layout:
        # A separate sales_person table may contain IDs that are missing from persons.
        staff = source.table("sales_person").join(staff, "person_id", "left")
    return staff.select(F.col("person_id").alias("salesperson_id"), *name_columns)


def salespersons(source: Source, orders: DataFrame) -> DataFrame:
    """Return the salespersons referenced by ``orders``."""
    renamed_orders = orders.withColumnRenamed("sales_person_id", "salesperson_id")
    return _filter_by_batch_keys(sales_staff(source), renamed_orders, "salesperson_id")


def export(name: str, extract: DataFrame, folder: str) -> int:
    """Write an extract to ``<folder>/<name>`` as CSV and return its row count.

    Headers and lines are globally sorted by ascending order date across the output files.
    """
    if name in _EXPORT_ORDER:
        extract = extract.orderBy(*_EXPORT_ORDER[name])
    return write_csv(extract.select(*EXTRACT_SCHEMAS[name].names), f"{folder}/{name}")


def export_all(
    source: Source, orders: DataFrame, items: DataFrame, folder: str, **ready: DataFrame
) -> dict[str, int]:
    """Write a batch's six extracts concurrently and return their row counts by name.

    Precomputed extracts passed in ``ready`` are reused.
    """
    extract_builders = {
        "headers": lambda: orders,
        "items": lambda: items,
        "customers": partial(customers, source, orders),
        "products": partial(products, source, items),
        "resellers": partial(resellers, source, orders),
        "salespersons": partial(salespersons, source, orders),
    }

    def write_extract(name: str) -> int:
        return export(
            name, ready[name] if name in ready else extract_builders[name](), folder
        )

    return run_together(
        source.spark, {name: partial(write_extract, name) for name in extract_builders}
    )
