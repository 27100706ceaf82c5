"""Table definitions for the sales mart: the star schema, staging tables and control table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructType

from starmill.datatypes import (
    BIGINT,
    DATE,
    FLAG,
    INT,
    MONEY,
    SMALLINT,
    TEXT,
    TIME,
    schema_of,
)
from starmill.sources.schemas import HEADERS_SCHEMA, ITEMS_SCHEMA


@dataclass(frozen=True, eq=False)
class Table:
    """The schema, constraints and storage layout of a mart table.

    Attributes:
        key: The natural key: non-null and unique (among current rows for SCD Type 2 tables).
        surrogate: An immutable surrogate key, generated on insert.
        required: Columns that must be non-null, in addition to the key constraints.
        parents: The dimensions referenced by foreign key, each through its ``member_key``.
        partition: A SQL partition expression. Each value has its own folder, overwritten separately.
        cluster: A SQL clustering expression. Rows sharing a value go in as few files as size allows.
        ranged_by: An integer column whose min and max are recorded per folder for data skipping.
        bookkeeping: Internal ETL columns that are not part of the business model.
    """

    name: str
    schema: StructType
    key: str | None = None
    surrogate: str | None = None
    required: tuple[str, ...] = ()
    parents: tuple[Table, ...] = ()
    partition: str | None = None
    cluster: str | None = None
    ranged_by: str | None = None
    bookkeeping: tuple[str, ...] = ()

    @property
    def member_key(self) -> str | None:
        """The column referenced by foreign keys in other tables."""
        return self.surrogate or self.key

    @property
    def keeps_history(self) -> bool:
        """Whether the table retains expired versions of each natural key (SCD Type 2)."""
        return "is_current" in self.schema.names


CONTROL_LOADS = Table(
    "control_loads",
    schema_of(
        process_name=TEXT,
        last_run=TIME,
        rows_extracted=BIGINT,
        rows_loaded=BIGINT,
        last_status=TEXT,
        last_message=TEXT,
    ),
    key="process_name",
)

STG_SALES_ORDERS = Table("stg_sales_orders", HEADERS_SCHEMA)

# Order date and channel are denormalized onto order lines, so that lines can be exported in date
# order without another join and each fact load shuffles only its own channel's lines.
_HEADER_FIELDS = schema_of(order_date=TIME, online_order=FLAG, store_id=BIGINT)
STG_SALES_ORDER_ITEMS = Table(
    "stg_sales_order_items",
    schema_of(ITEMS_SCHEMA, _HEADER_FIELDS),
    bookkeeping=tuple(_HEADER_FIELDS.names),
)

DIM_DATE = Table(
    "dim_date",
    schema_of(
        date_key=INT,
        date_actual=DATE,
        year=SMALLINT,
        quarter=SMALLINT,
        month=SMALLINT,
        day=SMALLINT,
        weekday=SMALLINT,
    ),
    key="date_key",
    required=("date_actual",),
)

# Expired versions are stored in a separate partition, so a merge never reads or rewrites them.
DIM_CUSTOMER = Table(
    "dim_customer",
    schema_of(
        customer_sk=BIGINT,
        customer_pk=BIGINT,
        customer_name=TEXT,
        email=TEXT,
        city=TEXT,
        state=TEXT,
        country=TEXT,
        start_date=TIME,
        end_date=TIME,
        is_current=FLAG,
    ),
    key="customer_pk",
    surrogate="customer_sk",
    required=("customer_pk",),
    partition="is_current",
)

DIM_PRODUCT = Table(
    "dim_product",
    schema_of(
        product_sk=BIGINT,
        product_pk=BIGINT,
        product_name=TEXT,
        product_category=TEXT,
        product_subcategory=TEXT,
        list_price=MONEY,
    ),
    key="product_pk",
    surrogate="product_sk",
)

# The "country" column holds the reseller's sales territory.
DIM_RESELLER = Table(
    "dim_reseller",
    schema_of(reseller_sk=BIGINT, reseller_pk=BIGINT, reseller_name=TEXT, country=TEXT),
    key="reseller_pk",
    surrogate="reseller_sk",
)

DIM_SALESPERSON = Table(
    "dim_salesperson",
    schema_of(salesperson_pk=BIGINT, salesperson_name=TEXT),
    key="salesperson_pk",
)


def _define_sales_fact(name: str, buyer_dim: Table) -> Table:
    """Define a fact table at order line grain, partitioned by year and clustered by month.

    ``subtotal``, ``tax``, ``freight`` and ``total`` are order-level amounts repeated on each line.
    """
    return Table(
        name,
        schema_of(
            sale_sk=BIGINT,
            sale_pk=BIGINT,
            date_key=INT,
            **{buyer_dim.surrogate: BIGINT},
            product_sk=BIGINT,
            quantity=INT,
            unit_price=MONEY,
            subtotal=MONEY,
            tax=MONEY,
            freight=MONEY,
            total=MONEY,
            load_ts=TIME,
        ),
        surrogate="sale_sk",
        parents=(DIM_DATE, buyer_dim, DIM_PRODUCT),
        partition="date_key div 10000",
        cluster="date_key div 100",
        ranged_by="sale_pk",
    )


FACT_INTERNET_SALES = _define_sales_fact("fact_internet_sales", DIM_CUSTOMER)
FACT_RESELLER_SALES = _define_sales_fact("fact_reseller_sales", DIM_RESELLER)

STAGING_TABLES = (STG_SALES_ORDERS, STG_SALES_ORDER_ITEMS)
DIMENSIONS = (DIM_DATE, DIM_CUSTOMER, DIM_PRODUCT, DIM_RESELLER, DIM_SALESPERSON)
FACTS = (FACT_INTERNET_SALES, FACT_RESELLER_SALES)
STAR_TABLES = (*DIMENSIONS, *FACTS)
MART_TABLES = (CONTROL_LOADS, *STAGING_TABLES, *STAR_TABLES)


@dataclass(frozen=True)
class Channel:
    """A sales channel and its fact table. An order may belong to both channels or to neither.

    Attributes:
        condition: A SQL predicate on order headers that selects the channel's orders.
        buyer_id: The order header column that holds the natural key of the ``buyers`` dimension.
    """

    name: str
    condition: str
    fact: Table
    buyers: Table
    buyer_id: str


INTERNET = Channel(
    "internet", "online_order", FACT_INTERNET_SALES, DIM_CUSTOMER, "customer_id"
)
RESELLER = Channel(
    "reseller", "store_id IS NOT NULL", FACT_RESELLER_SALES, DIM_RESELLER, "store_id"
)
CHANNELS = (INTERNET, RESELLER)
