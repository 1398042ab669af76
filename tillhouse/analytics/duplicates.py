"""Duplicate customer account detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.functions.text import folded
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import salted_lookup
from tillhouse.quality.cleansing import MISSING_CONTACT


def group_duplicate_customers(customers_df: DataFrame) -> DataFrame:
    """Group accounts connected by shared emails or phones, using the lowest customer ID as the group ID.

    Accounts that share a contact get an edge to the lowest ID only, not to each other, so a switchboard number
    on a million accounts produces only a million edges. The joins are salted by account to avoid skew.
    """
    contact_cols = F.posexplode(F.array(folded("email"), folded("phone"))).alias(
        "kind", "contact"
    )
    contacts_df = customers_df.select("customer_id", contact_cols).filter(
        ~F.col("contact").isin("", MISSING_CONTACT)
    )
    contact_stats_df = contacts_df.groupBy("kind", "contact").agg(
        F.expr("min(customer_id) AS a"), F.expr("count(*) AS accounts")
    )
    shared_contacts_df = materialize(
        contact_stats_df.filter("accounts > 1").drop("accounts")
    )
    edges_df = salted_lookup(
        contacts_df, shared_contacts_df, ["kind", "contact"], "customer_id", "inner"
    ).filter("a <> customer_id")

    components_df = materialize(
        connected_components(edges_df.selectExpr("a", "customer_id AS b"))
    )
    groups_df = components_df.groupBy("component").agg(
        F.expr("min(node) AS group_id"), F.expr("count(*) AS group_size")
    )
    members_df = salted_lookup(
        components_df, materialize(groups_df), ["component"], by="node"
    )
    return customers_df.join(
        members_df.withColumnRenamed("node", "customer_id"), "customer_id", "left"
    ).selectExpr(
        "customer_id",
        "coalesce(group_id, customer_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )
