"""Self-join a corpus on the Jaccard similarity of word n-grams, using a MinHash LSH forest.

1. Documents with identical shingle sets are collapsed into one node, so duplicates add no further cost.
2. The prefix length is reduced until the target recall is reached. Nodes that share a prefix in any tree form a bucket
   of candidates, identified by its lowest node (the `leader` in that tree).
3. Large, heavily overlapping buckets are merged into a cluster (`crowd`), whose members are compared pairwise only
   once. Each member is stored as its symmetric difference from the cluster's consensus shingles, which is small for
   templated pages. Members very close to the consensus form a clique. Jaccard distance satisfies the triangle
   inequality, so they can all be linked without being compared.
4. For all other pairs, a node's text is sent once per distinct leader, regardless of how many trees they share.
5. Large clusters and buckets are split into blocks. Each pair of blocks with comparisons remaining forms a tile, which
   can be processed by any task.
6. Each tile computes an exact similarity matrix. To avoid double counting, a pair is counted only under its leader in
   the first tree where the two nodes share a bucket. A tile returns one row per node rather than one per pair.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from authrisk.llm.batches import split_batches_by_text_size
from authrisk.llm.documents import DOC_KEY_DDL, doc_id, keyed, pack_rows
from authrisk.llm.minhash import (
    FULL_DEPTH,
    LSHForest,
    find_consensus_shingles,
    jaccard_matrix,
    compute_shingle_sets,
)
from authrisk.operators.graph import connected_components
from authrisk.operators.skew import bloom_prefilter, salted_join, split_by_bloom_filter
from authrisk.runtime import union_all, materialize_to_parquet

BLOCK_TEXTS = 512

_SHINGLES_PER_TEXT = 1024
_CONSENSUS_SAMPLE_SIZE = 9

# A bucket forms a cluster once it exceeds this fraction of a block, and merges into a larger bucket that contains at
# least this fraction of its nodes.
_CLUSTER_FRACTION = 1 / 8

_DIGEST_COLUMNS = ("high", "low")
_SIGNATURE_SCHEMA = f"{DOC_KEY_DDL}, shingles long, high long, low long, paths array<long>, probe_depth int"


def jaccard_join(
    docs: DataFrame, forest: LSHForest = LSHForest(), block_texts: int = BLOCK_TEXTS
) -> DataFrame:
    """Group near-duplicate documents, returning `doc_id`, `class_id`, `n_links` and a `kept` flag for each row.

    Two documents are linked if the Jaccard similarity of their shingles is at least the forest's threshold. `n_links`
    is the number of other documents a document is linked to, including exact duplicates. A class is a connected
    component of the link graph, identified by its lowest `doc_id`, which is the document that is kept. There are no
    false positives, and no links are dropped because of size limits.

    Null, empty and blank texts are treated as duplicates of each other. A text shorter than one shingle links only to
    texts with the same words. Duplicate rows count as one document and get the same result.

    Args:
        docs: Input documents.
        forest: Similarity definition and LSH search parameters.
        block_texts: Approximate number of texts per block, or fewer for long texts. Does not affect the result.
    """
    classes = _assign_duplicate_classes(docs, forest, block_texts)
    is_kept = col("doc") == col("class")
    return classes.select(
        doc_id(), col("class.id").alias("class_id"), "n_links", is_kept.alias("kept")
    )


def remove_near_duplicates(
    docs: DataFrame, forest: LSHForest = LSHForest(), block_texts: int = BLOCK_TEXTS
) -> DataFrame:
    """Deduplicate `docs`, keeping exactly one row with the lowest id per `jaccard_join` class, even if rows repeat.

    A Bloom filter lets most retained rows skip the shuffle.
    """
    row_counts = (
        _assign_duplicate_classes(docs, forest, block_texts)
        .groupBy("doc", "class")
        .count()
    )
    duplicates = materialize_to_parquet(row_counts.where("count > 1 OR doc <> class"))
    candidate_rows, passthrough_rows = split_by_bloom_filter(
        pack_rows(docs), duplicates, "doc"
    )
    deduplicated_rows = candidate_rows.join(
        duplicates.where("doc <> class"), "doc", "left_anti"
    ).dropDuplicates(["doc"])
    return passthrough_rows.union(deduplicated_rows).select("row.*")


def _assign_duplicate_classes(
    docs: DataFrame, forest: LSHForest, block_texts: int
) -> DataFrame:
    def compute_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            yield pa.RecordBatch.from_struct_array(
                forest.signatures(batch["text"])
            ).add_column(0, "doc", batch["doc"])

    signatures = materialize_to_parquet(
        keyed(docs).mapInArrow(compute_signatures, _SIGNATURE_SCHEMA)
    )
    signature_aggs = (
        first(name).alias(name) for name in ("shingles", "paths", "probe_depth")
    )
    nodes = materialize_to_parquet(
        signatures.dropDuplicates(["doc"])
        .groupBy(*_DIGEST_COLUMNS)
        .agg(F.min("doc").alias("doc"), count("*").alias("count"), *signature_aggs)
        .withColumn("node", monotonically_increasing_id())
    )
    depth = forest.search_depth(dict(nodes.groupBy("probe_depth").count().collect()))

    candidates = _with_leaders(nodes, forest.trees, depth)
    candidate_texts = materialize_to_parquet(
        bloom_prefilter(keyed(docs), candidates, "doc")
        .dropDuplicates(["doc"])
        .join(candidates, "doc")
    )
    verified_links = materialize_to_parquet(
        union_all(_verify_candidates(candidate_texts.drop("doc"), forest, block_texts))
    )

    components = (
        connected_components(verified_links.select("node", "hub").distinct())
        .select("node", "component")
        .distinct()
    )
    link_counts = verified_links.groupBy("node").agg(F.sum("links").alias("links"))
    duplicate_nodes = materialize_to_parquet(
        nodes.join(link_counts.join(components, "node"), "node", "left")
        .where("count > 1 OR links > 0")
        .select(
            *_DIGEST_COLUMNS,
            "doc",
            "count",
            coalesce("component", "node").alias("component"),
            (col("count") - 1 + coalesce("links", lit(0))).alias("n_links"),
        )
    )
    representatives = duplicate_nodes.groupBy("component").agg(
        F.min("doc").alias("class")
    )
    node_classes = salted_join(
        duplicate_nodes.drop("doc"), representatives, ["component"], by=col("high")
    )
    doc_classes = salted_join(
        signatures.select("doc", *_DIGEST_COLUMNS),
        node_classes,
        _DIGEST_COLUMNS,
        xxhash64("doc"),
        "left",
        sizes=duplicate_nodes,
    )
    return doc_classes.withColumn("class", coalesce("class", "doc")).fillna(
        0, ["n_links"]
    )


def _with_leaders(nodes: DataFrame, trees: int, depth: int) -> DataFrame:
    """Return the nodes that have at least one candidate, with their per-tree `leaders` (-1 for singleton buckets)."""
    prefix = shiftrightunsigned("path", 8 * (FULL_DEPTH - depth)).alias("prefix")
    node_buckets = nodes.select(
        "node", posexplode("paths").alias("tree", "path")
    ).select("node", "tree", prefix)
    buckets = node_buckets.groupBy("tree", "prefix").agg(
        F.min("node").alias("leader"), count("*").alias("count")
    )
    shared_buckets = materialize_to_parquet(buckets.where("count > 1"))
    leaders_by_tree = (
        salted_join(
            node_buckets,
            shared_buckets,
            ["tree", "prefix"],
            by=xxhash64("node"),
            sizes=shared_buckets,
        )
        .groupBy("node")
        .agg(map_from_entries(collect_list(struct("tree", "leader"))).alias("by_tree"))
    )
    leaders = array(*(coalesce(col("by_tree")[tree], lit(-1)) for tree in range(trees)))
    return materialize_to_parquet(
        nodes.join(leaders_by_tree, "node").select(
            "node", "doc", "count", "shingles", leaders.alias("leaders")
        )
    )


def _explode_leaders(nodes: DataFrame) -> DataFrame:
    """Return one row per node and distinct leader."""
    return nodes.withColumn(
        "leader", explode(array_remove(array_distinct("leaders"), -1))
    ).drop("count")


def _verify_candidates(
    texts: DataFrame, forest: LSHForest, block_texts: int
) -> Iterator[DataFrame]:
    """Yield DataFrames with each linked `node`, a `hub` shared with nodes in its class, and a partial `links` count."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, forest)

    def verify_in_tiles(payloads: DataFrame, tiling_nodes: DataFrame) -> DataFrame:
        tile_rows = payloads.join(_tiles(tiling_nodes, block_texts), "node").select(
            *payloads.columns, inline("tiles")
        )
        return tile_rows.groupBy("leader", "left", "right").applyInArrow(
            verify_tile, "node long, hub long, links long"
        )

    if (clusters := _find_large_clusters(texts, block_texts)) is None:
        yield verify_in_tiles(texts, texts.withColumn("clique", expr("bigint(NULL)")))
        return

    # Treat each cluster as a clique in the per-bucket pass, so that pairs within a cluster are skipped.
    members = materialize_to_parquet(
        _with_consensus_differences(
            materialize_to_parquet(texts.drop("leaders").join(clusters, "node")), forest
        )
    )
    yield verify_in_tiles(
        texts, texts.join(members.selectExpr("node", "crowd AS clique"), "node", "left")
    )

    # Compare pairs within each cluster as a single-tree forest, under the cluster's leader.
    cluster_nodes = members.withColumn("leaders", array(bitwise_not("crowd")))
    tiling_cols = {
        "clique": when(col("is_close"), col("crowd")),
        "shingles": length("difference") / 8,
    }
    yield verify_in_tiles(
        cluster_nodes.drop("crowd", "is_close"), cluster_nodes.withColumns(tiling_cols)
    )

    clique_members = members.where("is_close").selectExpr(
        "node", "crowd AS hub", "count AS copies"
    )
    clique_sizes = materialize_to_parquet(
        clique_members.groupBy("hub").agg(
            count("*").alias("count"), F.sum("copies").alias("documents")
        )
    )
    members_with_sizes = salted_join(
        clique_members,
        clique_sizes.where("count > 1"),
        ["hub"],
        by=xxhash64("node"),
        sizes=clique_sizes,
    )
    yield members_with_sizes.selectExpr("node", "hub", "documents - copies AS links")


def _find_large_clusters(nodes: DataFrame, block_texts: int) -> DataFrame | None:
    """Return each clustered `node` with its negative cluster id (`crowd`), or None if there are no large clusters.

    A loosely similar group produces a large bucket in every tree, each covering a different subset of the group. Each
    node votes for its largest bucket, each bucket merges into the largest one that enough of its nodes voted for, and
    each node is assigned to the largest of its buckets' merge targets. Results are exact for any clustering.
    """
    members = _explode_leaders(nodes).select("node", "leader")
    large_buckets = materialize_to_parquet(
        members.groupBy("leader")
        .count()
        .where(col("count") > block_texts * _CLUSTER_FRACTION)
    )
    if large_buckets.isEmpty():
        return None
    members = materialize_to_parquet(
        salted_join(
            members, large_buckets, ["leader"], by=xxhash64("node"), sizes=large_buckets
        )
    )
    node_votes = members.withColumn(
        "largest", F.max(struct("count", "leader")).over(Window.partitionBy("node"))
    )
    vote_counts = node_votes.groupBy("leader", "count", "largest").agg(
        count("*").alias("votes")
    )
    merge_targets = vote_counts.where(
        (col("votes") >= col("count") * _CLUSTER_FRACTION)
        | expr("leader = largest.leader")
    )
    merge_targets = merge_targets.groupBy("leader").agg(
        F.max("largest").alias("joined")
    )
    targets_by_node = salted_join(
        members, merge_targets, ["leader"], by=xxhash64("node"), sizes=large_buckets
    ).groupBy("node")
    return targets_by_node.agg(bitwise_not(F.max("joined")["leader"]).alias("crowd"))


def _with_consensus_differences(members: DataFrame, forest: LSHForest) -> DataFrame:
    """Replace each member's text with its symmetric `difference` from the cluster's consensus shingles.

    `is_close` flags members near the consensus. The consensus is computed from a small sample of members; results are
    exact for any choice of consensus.
    """

    def compute_consensus(cluster_sample: pa.Table) -> pa.Table:
        shingles = find_consensus_shingles(
            compute_shingle_sets(
                cluster_sample["text"].combine_chunks(), forest.shingle_words
            )
        )
        return pa.table(
            {"crowd": cluster_sample["crowd"][:1], "centre": [shingles.tobytes()]}
        )

    def compute_differences(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            consensus_sets = [
                np.frombuffer(buffer, np.uint64)
                for buffer in batch["centre"].to_pylist()
            ]
            shingle_sets = compute_shingle_sets(batch["text"], forest.shingle_words)
            differences = [
                np.setxor1d(*pair, assume_unique=True)
                for pair in zip(shingle_sets, consensus_sets)
            ]
            diff_sizes, set_sizes, consensus_sizes = (
                np.array(list(map(len, arrays)))
                for arrays in (differences, shingle_sets, consensus_sets)
            )
            result = batch.select(["node", "count", "shingles", "crowd"])
            result = result.append_column(
                "is_close",
                pa.array(
                    forest.is_within_half(diff_sizes, set_sizes + consensus_sizes)
                ),
            )
            yield result.append_column(
                "difference", pa.array([diff.tobytes() for diff in differences])
            )

    sample_rank = row_number().over(
        Window.partitionBy("crowd").orderBy(xxhash64("node"))
    )
    sampled_members = members.withColumn("drawn", sample_rank).where(
        col("drawn") <= _CONSENSUS_SAMPLE_SIZE
    )
    consensus = sampled_members.groupBy("crowd").applyInArrow(
        compute_consensus, "crowd long, centre binary"
    )
    members_with_consensus = salted_join(
        members,
        consensus,
        ["crowd"],
        xxhash64("node"),
        sizes=members.groupBy("crowd").count(),
    )
    schema = "node long, count long, shingles long, crowd long, is_close boolean, difference binary"
    return members_with_consensus.mapInArrow(compute_differences, schema)


def _tiles(nodes: DataFrame, block_texts: int) -> DataFrame:
    """Assign each `node` to its `tiles`.

    For each leader, the blocks of the largest clique are numbered after the remaining (`loose`) blocks and are paired
    only with those blocks.
    """

    def count_blocks(total_weight: Column, node_count: Column) -> Column:
        return least(greatest(ceil(total_weight / block_texts), lit(1)), node_count)

    weight = greatest(col("shingles") / _SHINGLES_PER_TEXT, lit(1))
    members = _explode_leaders(nodes).select(
        "node", "clique", "leader", weight.alias("weight")
    )
    clique_sizes = members.groupBy("leader", "clique").agg(
        count("*").alias("count"), F.sum("weight").alias("weight")
    )
    largest_clique = F.max(
        when(isnotnull("clique"), struct("count", "clique", "weight"))
    )
    clique_weight = zeroifnull(largest_clique["weight"])
    clique_size = zeroifnull(largest_clique["count"])
    bucket_sizes = materialize_to_parquet(
        clique_sizes.groupBy("leader").agg(
            F.sum("count").alias("count"),
            largest_clique["clique"].alias("core"),
            count_blocks(clique_weight, clique_size).alias("tight"),
            count_blocks(
                F.sum("weight") - clique_weight, F.sum("count") - clique_size
            ).alias("loose"),
        )
    )
    in_largest_clique = col("clique") == col("core")
    node_hash = xxhash64("node")
    num_loose_blocks = col("loose")
    num_paired_blocks = when(in_largest_clique, num_loose_blocks).otherwise(
        num_loose_blocks + col("tight")
    )
    tile = struct(
        "leader", coalesce("clique", "node").alias("clique"), "block", "left", "right"
    )
    return (
        salted_join(members, bucket_sizes, ["leader"], by=node_hash, sizes=bucket_sizes)
        .withColumn(
            "block",
            when(
                in_largest_clique, num_loose_blocks + pmod(node_hash, "tight")
            ).otherwise(pmod(node_hash, num_loose_blocks)),
        )
        .withColumn(
            "other",
            explode(
                when(num_paired_blocks > 0, sequence(lit(0), num_paired_blocks - 1))
            ),
        )
        .withColumns(
            {"left": least("block", "other"), "right": greatest("block", "other")}
        )
        .groupBy("node")
        .agg(collect_list(tile).alias("tiles"))
    )


def _verify_tile(tile: pa.Table, forest: LSHForest) -> pa.Table:
    """Return each linked node with its linked document count (`links`) and lowest reachable node (`hub`) in the tile."""
    blocks, nodes, cliques, doc_counts = (
        tile[name].to_numpy() for name in ("block", "node", "clique", "count")
    )
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("left", "right")
    )
    leaders = (
        tile["leaders"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    tile_leader = tile["leader"][0].as_py()

    pending_pairs = ((blocks[left, None] < blocks[right]) | (left[:, None] < right)) & (
        cliques[left, None] != cliques[right]
    )
    assigned_pairs = np.zeros_like(pending_pairs)
    for tree_leaders in leaders.T[(leaders >= 0).any(axis=0)]:
        same_bucket = (tree_leaders[left, None] == tree_leaders[right]) & (
            tree_leaders[right] >= 0
        )
        assigned_pairs |= (
            pending_pairs & same_bucket & (tree_leaders[right] == tile_leader)
        )
        pending_pairs &= ~same_bucket

    adjacency = np.zeros((len(tile), len(tile)), bool)
    if assigned_pairs.any():
        if "text" in tile.column_names:
            shingle_sets = compute_shingle_sets(
                tile["text"].combine_chunks(), forest.shingle_words
            )
        else:
            shingle_sets = [
                np.frombuffer(buffer, np.uint64)
                for buffer in tile["difference"].to_pylist()
            ]
        similarities = jaccard_matrix(
            shingle_sets, tile["shingles"].to_numpy(), left, right
        )
        adjacency[np.ix_(left, right)] = assigned_pairs & (
            similarities >= forest.threshold
        )
        adjacency |= adjacency.T
    result = pa.table(
        {
            "node": nodes,
            "hub": _label_connected_components(adjacency, nodes),
            "links": adjacency @ doc_counts,
        }
    )
    return result.filter(adjacency.any(axis=1))


def _label_connected_components(adjacency: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    labels = nodes.copy()
    unvisited = adjacency.any(axis=1)
    for start in np.argsort(nodes):
        frontier = np.array([start])[unvisited[[start]]]
        while len(frontier):
            labels[frontier], unvisited[frontier] = nodes[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels
