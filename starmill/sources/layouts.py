"""Storage layouts for the input tables in a directory or database.

A layout maps each table name to a source relation or a function that derives it from other tables.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill.datatypes import BIGINT, TEXT, schema_of
from starmill.operators.combine import union_all
from starmill.sources.schemas import INPUT_TABLES


@dataclass(frozen=True)
class Relation:
    """A source table. ``columns`` lists the source column names in ``schema`` field order."""

    name: str
    schema: StructType
    columns: Sequence[str]


TableReader = Callable[[str], DataFrame]
Layout = Mapping[str, Relation | Callable[[TableReader], DataFrame]]

# Source table and column names match the input schemas exactly.
FLAT = {
    name: Relation(name, schema, schema.names) for name, schema in INPUT_TABLES.items()
}

# Maps each code kind to its parent kind, if any.
_CODE_KINDS = {
    "country": None,
    "state": "country",
    "territory": None,
    "category": None,
    "subcategory": "category",
}
_CODES = schema_of(code=BIGINT, code_name=TEXT)


def _code_id(kind: str, key_column: str) -> Column:
    """Hash a code kind and its natural key into a surrogate key, preserving nulls.

    The numeric or string natural key is unique only within its kind, so the hash includes the
    kind to make the result unique across kinds.
    """
    return F.when(
        F.isnotnull(key_column), F.xxhash64(F.lit(kind), F.col(key_column).cast(TEXT))
    )


def _code_lists(table: TableReader) -> DataFrame:
    return union_all(
        table(kind).select(
            _code_id(kind, "code").alias("code_id"),
            F.lit(kind).alias("kind"),
            "code_name",
            (_code_id(parent_kind, "parent") if parent_kind else F.lit(None)).alias(
                "parent_id"
            ),
        )
        for kind, parent_kind in _CODE_KINDS.items()
    )


def _customer_accounts(table: TableReader) -> DataFrame:
    return table("account").withColumn(
        "territory_id", _code_id("territory", "territory_id")
    )


def _products(table: TableReader) -> DataFrame:
    return table("product").withColumn(
        "subcategory_id", _code_id("subcategory", "subcategory_id")
    )


def _persons(table: TableReader) -> DataFrame:
    persons_df = table("person")
    for role in ("sales_person", "employee"):
        role_df = table(role).withColumn(f"is_{role}", F.lit(True))
        persons_df = persons_df.join(role_df, "person_id", "left")
    return persons_df.fillna(False)


def _person_addresses(table: TableReader) -> DataFrame:
    addresses_df = table("address_link").join(table("address"), "address_id", "left")
    state_id = _code_id("state", "state_id").alias("state_id")
    return addresses_df.select("person_id", "address_id", "city", state_id)


def _relation(name: str, schema: StructType, columns: str) -> Relation:
    return Relation(name, schema, columns.split())


# The sixteen source tables of the order-entry system with their original table and column names,
# plus the input tables derived from them.
NORMALIZED = {
    "order_headers": _relation(
        "Sales.SalesOrderHeader",
        INPUT_TABLES["order_headers"],
        "SalesOrderID OrderDate OnlineOrderFlag CustomerID SalesPersonID BillToAddressID"
        " ShipToAddressID SubTotal TaxAmt Freight TotalDue ModifiedDate",
    ),
    "order_details": _relation(
        "Sales.SalesOrderDetail",
        INPUT_TABLES["order_details"],
        "SalesOrderDetailID SalesOrderID ProductID UnitPrice OrderQty LineTotal",
    ),
    "account": _relation(
        "Sales.Customer",
        INPUT_TABLES["customer_accounts"],
        "CustomerID PersonID StoreID TerritoryID",
    ),
    "stores": _relation("Sales.Store", INPUT_TABLES["stores"], "BusinessEntityID Name"),
    "territory": _relation("Sales.SalesTerritory", _CODES, "TerritoryID Name"),
    "sales_person": _relation(
        "Sales.SalesPerson", schema_of(person_id=BIGINT), "BusinessEntityID"
    ),
    "employee": _relation(
        "HumanResources.Employee", schema_of(person_id=BIGINT), "BusinessEntityID"
    ),
    "person": _relation(
        "Person.Person",
        schema_of(person_id=BIGINT, first_name=TEXT, last_name=TEXT),
        "BusinessEntityID FirstName LastName",
    ),
    "person_emails": _relation(
        "Person.EmailAddress",
        INPUT_TABLES["person_emails"],
        "EmailAddressID BusinessEntityID EmailAddress",
    ),
    "address_link": _relation(
        "Person.BusinessEntityAddress",
        schema_of(person_id=BIGINT, address_id=BIGINT),
        "BusinessEntityID AddressID",
    ),
    "address": _relation(
        "Person.Address",
        schema_of(address_id=BIGINT, city=TEXT, state_id=BIGINT),
        "AddressID City StateProvinceID",
    ),
    "state": _relation(
        "Person.StateProvince",
        schema_of(_CODES, parent=TEXT),
        "StateProvinceID Name CountryRegionCode",
    ),
    "country": _relation(
        "Person.CountryRegion",
        schema_of(code=TEXT, code_name=TEXT),
        "CountryRegionCode Name",
    ),
    "product": _relation(
        "Production.Product",
        INPUT_TABLES["products"],
        "ProductID Name ListPrice ProductSubcategoryID",
    ),
    "subcategory": _relation(
        "Production.ProductSubcategory",
        schema_of(_CODES, parent=BIGINT),
        "ProductSubcategoryID Name ProductCategoryID",
    ),
    "category": _relation(
        "Production.ProductCategory", _CODES, "ProductCategoryID Name"
    ),
    "customer_accounts": _customer_accounts,
    "persons": _persons,
    "person_addresses": _person_addresses,
    "products": _products,
    "code_lists": _code_lists,
}

LAYOUTS = {"flat": FLAT, "normalized": NORMALIZED}
