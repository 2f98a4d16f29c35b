"""Exact deduplication via a tree merge of sorted digest runs, using only built-in Spark functions."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)

from authrisk.operators.skew import bloom_prefilter, salted_join
from authrisk.runtime import materialize_to_parquet

# Entries merge only if all of these match. Byte length and checksum are independent guards against digest collisions.
_DEDUP_KEY = ("digest", "n_bytes", "checksum")


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded text."""
    return unhex(sha2(text, 256))


def find_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    normalise: Callable[[Column], Column] = lambda text: text,
    digest: Callable[[Column], Column] = sha256,
    rounds: int = 3,
    check_collisions: bool = True,
) -> DataFrame:
    """Group documents with identical text and choose one id to keep per group.

    Returns each row's `doc_id`, the `keep_id` retained for its group, `group_size`, `kept` and the text's `digest`.

    Each partition sorts its digests into a run, and partitions are assigned round-robin to the 2^`rounds` leaves of a
    binomial tree. In round k, each node whose index has bit k set sends its run to the node with that bit cleared,
    which merges all the runs it receives. At every level, entries with the same digest are merged into one entry with
    the preferred id, provided their length and an independent checksum also match.

    Each node is partitioned across tasks by digest, so even the root is not limited to a single task, and a text with
    a billion duplicates takes only one entry per run.

    Null and empty texts are treated as equal. Duplicate rows each count towards `group_size` and get the same result.
    A null id is kept only if its group has no other id.

    Args:
        docs: Input documents.
        keep: Which id to keep in each duplicate group.
        normalise: Transformation applied to texts before comparison.
        digest: Hash function applied to the normalised text.
        rounds: Height of the merge tree. Must be at least 1.
        check_collisions: Whether to verify the final groups byte for byte and raise `ValueError` if different texts
            share a digest, length and checksum. Requires a second scan, but only shuffles texts in duplicate groups.
    """
    if rounds < 1:
        raise ValueError("the merge tree needs at least one round")
    keep_agg = {"smallest": F.min, "largest": F.max}[keep]
    text = normalise(coalesce("text", lit("")))
    checksummed_docs = docs.select(
        "doc_id",
        text.alias("text"),
        octet_length(text).alias("n_bytes"),
        xxhash64(text).alias("checksum"),
    )
    digest_cols = {"digest": digest(col("text"))}
    entries = materialize_to_parquet(
        checksummed_docs.withColumns(
            digest_cols | {"node": spark_partition_id() % 2**rounds}
        ).drop("text")
    )

    # Wrapping the id in a struct ranks null ids last and forces sort-based rather than hash aggregation.
    null_rank = isnull("doc_id") if keep == "smallest" else isnotnull("doc_id")
    runs = entries.select(
        "node",
        *_DEDUP_KEY,
        struct(null_rank, "doc_id").alias("keeper"),
        lit(1).alias("count"),
    )
    for level in range(rounds):
        target_node = col("node").bitwiseAND(~(1 << level)).alias("node")
        runs = runs.groupBy(target_node, *_DEDUP_KEY).agg(
            keep_agg("keeper").alias("keeper"), F.sum("count").alias("count")
        )
    duplicate_groups = materialize_to_parquet(
        runs.where("count > 1").select(
            *_DEDUP_KEY, col("keeper.doc_id").alias("keep_id"), "count"
        )
    )
    if check_collisions:
        distinct_texts = (
            bloom_prefilter(
                checksummed_docs.drop("doc_id"), duplicate_groups, "checksum"
            )
            .distinct()
            .withColumns(digest_cols)
        )
        if (
            collision_count := distinct_texts.groupBy(*_DEDUP_KEY)
            .count()
            .where("count > 1")
            .count()
        ):
            raise ValueError(
                f"{collision_count} groups hold different texts with the same digest, length and checksum"
            )

    members = salted_join(
        entries,
        duplicate_groups,
        _DEDUP_KEY,
        by=xxhash64("doc_id"),
        how="left",
        sizes=duplicate_groups,
    )
    keep_id = coalesce("keep_id", "doc_id")
    return members.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("count", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "digest",
    )
