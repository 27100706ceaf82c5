"""Explicit schemas for the input tables and extracts. Schema inference is never used."""

from starmill.datatypes import BIGINT, FLAG, INT, MONEY, TEXT, TIME, schema_of

# Source tables from the order-entry system.
ORDER_ENTRY_TABLES = {
    "order_headers": schema_of(
        sales_order_id=BIGINT,
        order_date=TIME,
        online_order_flag=FLAG,
        customer_id=BIGINT,
        sales_person_id=BIGINT,
        bill_to_address_id=BIGINT,
        ship_to_address_id=BIGINT,
        sub_total=MONEY,
        tax_amt=MONEY,
        freight=MONEY,
        total_due=MONEY,
        modified_date=TIME,
    ),
    "order_details": schema_of(
        sales_order_detail_id=BIGINT,
        sales_order_id=BIGINT,
        product_id=BIGINT,
        unit_price=MONEY,
        order_qty=INT,
        line_total=MONEY,
    ),
    "customer_accounts": schema_of(
        customer_id=BIGINT, person_id=BIGINT, store_id=BIGINT, territory_id=BIGINT
    ),
    "persons": schema_of(
        person_id=BIGINT,
        first_name=TEXT,
        last_name=TEXT,
        is_sales_person=FLAG,
        is_employee=FLAG,
    ),
    "person_emails": schema_of(
        email_address_id=BIGINT, person_id=BIGINT, email_address=TEXT
    ),
    "person_addresses": schema_of(
        person_id=BIGINT, address_id=BIGINT, city=TEXT, state_id=BIGINT
    ),
    "products": schema_of(
        product_id=BIGINT, product_name=TEXT, list_price=MONEY, subcategory_id=BIGINT
    ),
    "stores": schema_of(store_id=BIGINT, store_name=TEXT),
    "code_lists": schema_of(
        code_id=BIGINT, kind=TEXT, code_name=TEXT, parent_id=BIGINT
    ),
}

# Ingestion metadata: a landed row's position in its file, and the run that wrote the file.
LANDING_SCHEMA = schema_of(row_id=BIGINT, run_ts=TIME)

CUSTOMERS_SCHEMA = schema_of(
    customer_id=BIGINT,
    first_name=TEXT,
    last_name=TEXT,
    email=TEXT,
    city=TEXT,
    state=TEXT,
    country=TEXT,
)

# Raw extracts landed by earlier runs.
LANDED_TABLES = {
    "landed_headers": schema_of(
        LANDING_SCHEMA,
        order_id=BIGINT,
        order_date=TEXT,
        online_order=TEXT,
        customer_id=BIGINT,
        store_id=TEXT,
        sales_person_id=TEXT,
        billtoaddressid=TEXT,
        shiptoaddressid=TEXT,
        subtotal=TEXT,
        taxamt=TEXT,
        freight=TEXT,
        totaldue=TEXT,
        created_at=TEXT,
    ),
    "landed_customers": schema_of(LANDING_SCHEMA, CUSTOMERS_SCHEMA),
    "landed_records": schema_of(LANDING_SCHEMA, file_name=TEXT, csv_text=TEXT),
}

# Tables whose updated state is delivered in later_relations.
MUTABLE_TABLES = ("persons", "person_emails", "person_addresses", "products", "stores")

# Stacked tables union several relations: all their columns, plus a `relation` discriminator.
_STACKED_BASE_SCHEMA = schema_of(row_id=BIGINT, relation=TEXT)
_SOURCE_COLUMNS = {
    BIGINT: "salesorderid customerid salespersonid billtoaddressid shiptoaddressid productid"
    " salesorderdetailid personid storeid territoryid businessentityid emailaddressid addressid"
    " stateprovinceid productsubcategoryid productcategoryid countryregionid",
    INT: "orderqty",
    FLAG: "onlineorderflag",
    TIME: "orderdate modifieddate",
    MONEY: "subtotal taxamt freight totaldue unitprice linetotal listprice",
    TEXT: "firstname lastname emailaddress city name countryregioncode",
}
STACKED_TABLES = {
    "later_relations": schema_of(
        _STACKED_BASE_SCHEMA,
        **{
            c.name: c.dataType
            for table in MUTABLE_TABLES
            for c in ORDER_ENTRY_TABLES[table]
        },
    ),
    "source_relations": schema_of(
        _STACKED_BASE_SCHEMA,
        **{
            name: dtype
            for dtype, names in _SOURCE_COLUMNS.items()
            for name in names.split()
        },
    ),
}

# Raw user input from order forms.
FORM_TABLES = {
    "entered_dates": schema_of(row_id=BIGINT, order_date=TEXT, created_at=TEXT),
    "entered_lines": schema_of(
        sales_order_detail_id=BIGINT,
        sales_order_id=BIGINT,
        product_id=BIGINT,
        unit_price=MONEY,
        order_qty=INT,
    ),
}

INPUT_TABLES = ORDER_ENTRY_TABLES | LANDED_TABLES | STACKED_TABLES | FORM_TABLES

# Order headers after normalization.
HEADERS_SCHEMA = schema_of(
    order_id=BIGINT,
    order_date=TIME,
    online_order=FLAG,
    customer_id=BIGINT,
    store_id=BIGINT,
    sales_person_id=BIGINT,
    billtoaddressid=BIGINT,
    shiptoaddressid=BIGINT,
    subtotal=MONEY,
    taxamt=MONEY,
    freight=MONEY,
    totaldue=MONEY,
    created_at=TIME,
)

ITEMS_SCHEMA = schema_of(
    order_id=BIGINT,
    order_detail_id=BIGINT,
    product_id=BIGINT,
    unit_price=MONEY,
    order_qty=INT,
    line_total=MONEY,
)

# Schemas of the records in landed_records, keyed by file_name.
RECORD_SCHEMAS = {
    "items": ITEMS_SCHEMA,
    "products": schema_of(
        product_id=BIGINT, product_name=TEXT, category=TEXT, list_price=MONEY
    ),
    "resellers": schema_of(store_id=BIGINT, store_name=TEXT, territory=TEXT),
    "salespersons": schema_of(salesperson_id=BIGINT, first_name=TEXT, last_name=TEXT),
}

# Schemas of the six extracts in a load, keyed by name.
EXTRACT_SCHEMAS = {
    "headers": HEADERS_SCHEMA,
    "customers": CUSTOMERS_SCHEMA,
    **RECORD_SCHEMAS,
}

# The key column that identifies a record within its run.
RECORD_KEYS = {
    "items": "order_detail_id",
    "products": "product_id",
    "resellers": "store_id",
    "salespersons": "salesperson_id",
}
