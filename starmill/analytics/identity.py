"""Entity resolution for duplicate records in the customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.text import full_name, lower_ascii
from starmill.operators.combine import join_summary
from starmill.operators.components import connected_components
from starmill.operators.similarity import find_one_edit_pairs
from starmill.plans.extracts import NAME_COLUMNS
from starmill.scratch import materialize
from starmill.sources.landed import get_latest_records
from starmill.sources.tables import ParquetSource, Source


def _person_links(source: Source, max_email_holders: int) -> DataFrame:
    """Build edges from each person to the lowest ``person_id`` sharing their address or email."""
    addresses = source.table("person_addresses").select(
        "person_id", F.col("address_id").cast("string").alias("contact")
    )
    is_email = F.col("contact").contains("@")
    emails = (
        source.table("person_emails")
        .select("person_id", lower_ascii(F.trim("email_address")).alias("contact"))
        .filter(is_email)
    )
    valid_contacts = addresses.unionByName(emails).join(
        source.table("persons"), "person_id", "left_semi"
    )
    contacts = materialize(valid_contacts.distinct())
    person_count = F.col("holders")
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("person_id").alias("lowest"), F.count("*").alias("holders"))
        .filter((person_count > 1) & (~is_email | (person_count <= max_email_holders)))
    )
    return join_summary(contacts, shared_contacts, "contact").selectExpr(
        "person_id AS a", "lowest AS b"
    )


def customer_identity_clusters(
    spark: SparkSession, data_dir: str, max_email_holders: int = 20
) -> DataFrame:
    """Cluster accounts by person or household, linking shared addresses and emails transitively.

    An email shared by more than ``max_email_holders`` people is treated as a placeholder and
    ignored. ``cluster_id`` is the lowest ``customer_id`` in the cluster.
    """
    source = ParquetSource(spark, data_dir)
    components = connected_components(_person_links(source, max_email_holders))
    households = (
        source.table("persons")
        .join(components.withColumnRenamed("node", "person_id"), "person_id", "left")
        .select("person_id", F.coalesce("component", "person_id").alias("household"))
    )
    accounts = materialize(
        join_summary(
            source.table("customer_accounts"), households, "person_id", "left"
        ).select("customer_id", "household")
    )
    clusters = accounts.groupBy("household").agg(
        F.min("customer_id").alias("lowest"), F.count("*").alias("accounts")
    )
    return join_summary(accounts, clusters, "household", "left").select(
        "customer_id",
        F.coalesce("lowest", "customer_id").alias("cluster_id"),
        F.coalesce("accounts", F.lit(1)).alias("cluster_size"),
    )


def customer_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of current customers with the same city and state and names within one edit."""
    landed = (
        ParquetSource(spark, data_dir)
        .table("landed_customers")
        .drop("email", "country")
    )
    customers = materialize(
        get_latest_records(landed, "customer_id")
        .select(
            "customer_id",
            lower_ascii(full_name(*NAME_COLUMNS)).alias("name"),
            "city",
            "state",
        )
        .filter("name != '' AND city != '' AND state != ''")
    )
    pairs = find_one_edit_pairs(
        customers, "customer_id", "name", within=["city", "state"]
    )
    return pairs.withColumnsRenamed({"low": "customer_a", "high": "customer_b"})
