"""Graph connectivity between entities with a shared attribute, such as accounts on the same device.

A graph is a table of distinct bipartite links (`node`, `hub`): nodes that share a hub are neighbours. Neighbour pairs
are never enumerated. Each iteration is materialized, so query plans stay short and losing an executor costs at most one
iteration.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from authrisk.operators.skew import prepared_join, salted_join
from authrisk.runtime import new_scratch_path, materialize_to_parquet
from authrisk.sources.folder import AppendOnlyFolder


def connected_components(links: DataFrame) -> DataFrame:
    """Return `links` with a `component` column identifying each node's connected component.

    Each iteration merges every node into the lowest-ranked of itself and its neighbours, until no edges remain. Ranking
    alternates between id order, which contracts a star in one step, and a new pseudo-random order, which contracts even
    a long chain in a logarithmic number of iterations (Bögeholz, Brand and Todor, 2020).
    """
    links = materialize_to_parquet(links)
    hub_labels = links.groupBy("hub").agg(F.min("node").alias("component"))
    labelled_links = materialize_to_parquet(
        salted_join(links, hub_labels, ["hub"], by=xxhash64("node"))
    )
    edges = labelled_links.where("node <> component").selectExpr(
        "node AS a", "component AS b"
    )

    mappings = []
    while not edges.isEmpty():
        candidates = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (old, new)")
        rank = xxhash64(lit(len(mappings)), "new") if len(mappings) % 2 else col("new")
        mappings.append(
            materialize_to_parquet(
                candidates.groupBy("old").agg(min_by("new", rank).alias("new"))
            )
        )
        contracted_edges = _relabel_nodes(
            _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
        ).where("a <> b")
        edges = materialize_to_parquet(
            contracted_edges.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
        )

    # The mappings shrink with each iteration, so compose them in reverse order.
    while len(mappings) > 1:
        last_mapping = mappings.pop()
        mappings[-1] = materialize_to_parquet(
            _relabel_nodes(mappings[-1], "new", last_mapping)
        )
    return (
        _relabel_nodes(labelled_links, "component", mappings[0])
        if mappings
        else labelled_links
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    lookup = mapping.selectExpr(f"old AS {column}", "new AS _renamed")
    joined = salted_join(df, lookup, [column], by=xxhash64(*df.columns), how="left")
    return joined.withColumn(column, coalesce("_renamed", column)).drop("_renamed")


def find_nearest_origins(links: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each `node` reachable from the distinct `origins`, with its nearest `origin` and the distance in `hops`.

    Runs a multi-source breadth-first search, breaking ties by the smallest origin. Links are materialized and
    partitioned once, and only the frontier is shuffled, advancing one hop per iteration. A neighbour of the frontier is
    either unvisited or in one of the last two layers, so iterations never read older layers. The links of high-degree
    nodes and hubs are spread across several tasks.
    """
    scratch_path = new_scratch_path(links.sparkSession)
    layer = origins.selectExpr("node", "node AS origin", "0 AS hops")
    layer_reader = links.sparkSession.read.schema(layer.schema).option(
        "recursiveFileLookup", True
    )
    links = materialize_to_parquet(links)
    with (
        prepared_join(links, "node", by=xxhash64("hub")) as join_on_node,
        prepared_join(links, "hub", by=xxhash64("node")) as join_on_hub,
    ):
        for hops in count():
            layer.write.parquet(f"{scratch_path}/{hops}")
            if not AppendOnlyFolder(
                links.sparkSession, f"{scratch_path}/{hops}"
            ).has_rows():
                return layer_reader.parquet(scratch_path)
            recent_layers = layer_reader.parquet(
                *{f"{scratch_path}/{hops}", f"{scratch_path}/{max(hops - 1, 0)}"}
            )
            frontier = layer_reader.parquet(f"{scratch_path}/{hops}")
            frontier_hubs = (
                join_on_node(frontier)
                .groupBy("hub", "hops")
                .agg(F.min("origin").alias("origin"))
            )
            candidates = (
                join_on_hub(frontier_hubs)
                .selectExpr("node", "origin", "hops + 1 AS hops")
                .unionByName(recent_layers)
            )
            nearest = candidates.groupBy("node").agg(
                F.min("origin").alias("origin"), F.min("hops").alias("hops")
            )
            layer = nearest.where(col("hops") > hops)
