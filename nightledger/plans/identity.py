"""Linked identities: clients sharing a phone number or a passport, directly or through a chain."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions import phone_digits
from nightledger.operators.graph import connected_components
from nightledger.plans.defaults import REPORT_DAY
from nightledger.plans.replay import WarehouseReplay


def identity_links(clients: DataFrame) -> DataFrame:
    """Edges between a client node and the nodes of its phone and passport.

    Node names sort client nodes (``c:``) before passports (``n:``) and phones
    (``p:``), so the smallest node of a component is its smallest client id.
    """
    client = F.concat(F.lit("c:"), F.col("client_id"))
    phone = phone_digits(F.col("phone"))
    passport = F.col("passport_num")
    by_phone = clients.where(phone.isNotNull()).select(client.alias("a"), F.concat(F.lit("p:"), phone).alias("b"))
    by_passport = clients.where(passport.isNotNull() & (passport != F.lit(""))).select(
        client.alias("a"), F.concat(F.lit("n:"), passport).alias("b"))
    return by_phone.unionByName(by_passport)


def identity_clusters(clients: DataFrame) -> DataFrame:
    """Clusters of two or more linked clients: client_id, cluster_id (smallest member) and size."""
    components = connected_components(identity_links(clients))
    members = (components.where(F.col("node").startswith("c:"))
               .select(F.substring("node", 3, 1 << 20).alias("client_id"),
                       F.substring("component", 3, 1 << 20).alias("cluster_id")))
    sizes = members.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return members.join(sizes, "cluster_id").where(F.col("cluster_size") >= 2).select(
        "client_id", "cluster_id", "cluster_size")


def shared_identity_clusters(spark: SparkSession, source_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Clients of the client dimension linked by shared phones or passports, grouped into clusters."""
    clients = WarehouseReplay(spark, source_dir).dimension("clients", day)
    return identity_clusters(clients)
