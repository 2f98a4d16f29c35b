"""Tests for connected components and shortest distances on graph topologies that stress distributed traversal."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id, xxhash64

from authrisk.analytics.rings import build_device_edges
from authrisk.operators.graph import connected_components, find_nearest_origins
from authrisk.operators.skew import prepared_join
from authrisk.runtime import input_bytes
from tests.brute_force.basics import group_by
from tests.compare import assert_rows_equal
from tests.running import LARGE_INPUT_OVERRIDES, configured


def create_links_df(spark, nodes_by_hub):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [
                {"node": node, "hub": hub}
                for hub, nodes in enumerate(nodes_by_hub)
                for node in nodes
            ]
        )
    )


def build_chain_edges(nodes):
    return list(zip(nodes, nodes[1:]))


@pytest.mark.parametrize("limits", [{}, LARGE_INPUT_OVERRIDES])
def test_long_chain_and_star_each_form_one_component(spark, set_limits, limits):
    set_limits(**limits)
    chain_nodes = random.Random(0).sample(range(-100, 100), 200)
    star_edges = [(2**63 - 1, node) for node in range(1000, 1100)]
    components_df = connected_components(
        create_links_df(
            spark, build_chain_edges(chain_nodes) + star_edges + [(500, 501, 502)]
        )
    )
    assert (
        input_bytes(components_df) < 2**20
    ), "size estimates should not compound from pass to pass"
    components = [
        {row.node for row in rows}
        for rows in group_by(components_df.collect(), "component").values()
    ]
    assert sorted(components, key=len) == [
        {500, 501, 502},
        {2**63 - 1, *range(1000, 1100)},
        set(chain_nodes),
    ]


@pytest.mark.parametrize(
    "limits, length", [({}, 9), (LARGE_INPUT_OVERRIDES, 9), ({}, 501)]
)
def test_finds_nearest_origin_and_breaks_ties_by_smallest_id(
    spark, set_limits, limits, length
):
    set_limits(**limits)
    chain_nodes = [2**63 - 1, *range(length - 2), -(2**63) + 1]
    origins_df = spark.createDataFrame(
        pa.table({"node": [chain_nodes[0], chain_nodes[-1], 9000]})
    )
    expected = [{"node": 9000, "hops": 0, "origin": 9000}]
    for index, node in enumerate(chain_nodes):
        hops, origin = min(
            (index, chain_nodes[0]), (length - 1 - index, chain_nodes[-1])
        )
        expected.append({"node": node, "hops": hops, "origin": origin})
    assert_rows_equal(
        find_nearest_origins(
            create_links_df(spark, [*build_chain_edges(chain_nodes), (7000, 7001)]),
            origins_df,
        ),
        expected,
    )


def test_search_traverses_high_degree_node_and_hub(spark, set_limits):
    set_limits(**LARGE_INPUT_OVERRIDES)
    spokes = range(100, 1100)
    hub_members = range(2000, 3000)
    links_df = create_links_df(
        spark, [(1, 2), *((2, node) for node in spokes), (spokes[-1], *hub_members)]
    )
    hops = {1: 0, 2: 1} | dict.fromkeys(spokes, 2) | dict.fromkeys(hub_members, 3)
    expected = [
        {"node": node, "hops": distance, "origin": 1} for node, distance in hops.items()
    ]
    assert_rows_equal(
        find_nearest_origins(links_df, spark.sql("SELECT 1L AS node")), expected
    )


def test_prepared_join_spreads_hot_key_across_partitions_without_dropping_rows(
    spark, set_limits
):
    set_limits(**LARGE_INPUT_OVERRIDES)
    links_df = spark.range(12_000).selectExpr(
        "if(id % 3 = 0, -1L, id) AS node", "id AS hub"
    )
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with configured(spark, shuffle_conf), prepared_join(
        links_df, "node", by=xxhash64("hub")
    ) as join_hubs:
        nodes_df = spark.sql("SELECT explode(array(-1, 1, 3, NULL)) AS node")
        joined_rows = (
            join_hubs(nodes_df).withColumn("task", spark_partition_id()).collect()
        )
    assert sorted(row.hub for row in joined_rows) == sorted([1, *range(0, 12_000, 3)])
    assert max(map(len, group_by(joined_rows, "task").values())) < len(joined_rows) / 3


def test_device_edges_include_only_devices_with_two_to_twenty_users(spark):
    logins_df = spark.sql(
        "SELECT users AS device_hash, explode(sequence(1, users)) AS user_id FROM VALUES 1, 2, 20, 21, 500 AS t(users)"
    )
    assert dict(
        build_device_edges(logins_df.union(logins_df)).groupBy("hub").count().collect()
    ) == {2: 2, 20: 20}
