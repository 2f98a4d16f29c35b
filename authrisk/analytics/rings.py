"""Find accounts linked directly or transitively by shared devices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, row_number

from authrisk.functions.rules import BLOCK
from authrisk.operators.conform import filter_with_user_id
from authrisk.operators.graph import connected_components, find_nearest_origins
from authrisk.operators.timeline import Timeline
from authrisk.runtime import materialize_to_parquet

# Devices with more users than this are treated as public (e.g. kiosks or common fingerprints) and do not link accounts.
MAX_PRIVATE_DEVICE_USERS = 20


def build_device_edges(
    logins: DataFrame, max_users: int = MAX_PRIVATE_DEVICE_USERS
) -> DataFrame:
    """Build user (`node`) to device (`hub`) edges for devices with between 2 and `max_users` users.

    Keeping `max_users + 1` users is enough to identify a public device, and Spark applies that limit before the shuffle.
    """
    device_window = Window.partitionBy("hub")
    return (
        filter_with_user_id(logins)
        .selectExpr("user_id AS node", "device_hash AS hub")
        .distinct()
        .withColumn("nth", row_number().over(device_window.orderBy("node")))
        .where(col("nth") <= max_users + 1)
        .withColumn("users", count("*").over(device_window))
        .where(col("users").between(2, max_users))
        .select("node", "hub")
    )


def find_shared_device_rings(logins: DataFrame) -> DataFrame:
    """Return each linked user with their ring's ID (its smallest user ID), user count and device count."""
    edges = materialize_to_parquet(connected_components(build_device_edges(logins)))
    rings = edges.groupBy("component").agg(
        F.min("node").alias("ring_id"),
        count_distinct("node").alias("ring_size"),
        count_distinct("hub").alias("ring_devices"),
    )
    members = Timeline.of(
        edges.selectExpr("component", "node AS user_id"),
        "component",
        order=("user_id",),
    )
    return members.lookup(rings).rows().drop("component")


def find_users_linked_to_blocked(
    logins: DataFrame, scored_logins: DataFrame
) -> DataFrame:
    """Return users with a blocked login and users linked to them, with the nearest blocked user and `hops` to it."""
    blocked_users = (
        filter_with_user_id(scored_logins)
        .where(col("decision") == BLOCK)
        .selectExpr("user_id AS node")
        .distinct()
    )
    reachable_users = find_nearest_origins(build_device_edges(logins), blocked_users)
    return reachable_users.selectExpr(
        "node AS user_id", "hops", "origin AS origin_user_id"
    )
