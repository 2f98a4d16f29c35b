"""Detect hot keys that are too large for one task, and compute range boundaries that split their rows into slices.

As in Spark's range partitioning, sampling is used only to choose boundaries and size the shuffle. The data collected to
the driver grows with the number of shuffle partitions, up to a fixed limit.
"""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    get,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from authrisk.functions.search import struct_array_literal
from authrisk.runtime import (
    cached,
    get_size_limit,
    compute_task_count,
    materialize_to_parquet,
)

# Internal columns for a row's key hash and, for rows with a hot key, the slice index.
KEY_HASH_COLUMN = "_lane"
SLICE_COLUMN = "_slice"

_SAMPLES_PER_HOT_KEY = 200
_SAMPLES_PER_SLICE = 8
_SLICES_PER_PARTITION = 4
_MAX_PARTITIONS = 16_384


@dataclass(frozen=True)
class HotKeys:
    """A log's hot keys and the range boundaries used to partition their rows.

    Attributes:
        lanes: The hot keys' `KEY_HASH_COLUMN` values; always fewer than the number of shuffle partitions.
        cuts: The inclusive upper bound on the sort key of every slice except the last, in ascending order.
        place: The schema of the sort key: key hash, key columns and ordering columns.
        partitions: The number of partitions the slices are distributed across.
        flooded: Whether duplicates of a single row could fill a slice.
    """

    lanes: list[int]
    cuts: list[Row]
    place: StructType
    partitions: int
    flooded: bool

    def includes_row(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return _key_hash_in(self.lanes)

    def slice(self, log: DataFrame) -> DataFrame:
        """Return the hot-key rows of `log` with `SLICE_COLUMN` added, materialized once and repartitioned by slice."""
        hot_df = log.where(self.includes_row())
        if self.flooded:
            # Range boundaries cannot split identical rows, but `distinct` drops duplicates before they are shuffled.
            hot_df = hot_df.distinct()
        # The slice index is the number of boundaries below a row. Binary search uses one compiled projection per level.
        sort_key = struct(*self.place.names)
        slice_index = col(SLICE_COLUMN)
        hot_df = hot_df.withColumn(SLICE_COLUMN, lit(0))
        for level in reversed(range(len(self.cuts).bit_length())):
            pivots = struct_array_literal(
                self.cuts[2**level - 1 :: 2 ** (level + 1)], self.place
            )
            hot_df = hot_df.withColumn(
                SLICE_COLUMN,
                2 * slice_index
                + when(get(pivots, slice_index) < sort_key, 1).otherwise(0),
            )
        return materialize_to_parquet(hot_df).repartitionById(
            self.partitions, SLICE_COLUMN
        )


def estimate_size_and_hot_keys(sort_keys: DataFrame) -> tuple[int, HotKeys | None]:
    """Estimate a log's row count and find the keys larger than an average partition, given each row's sort key."""
    spark = sort_keys.sparkSession
    min_hot_rows = get_size_limit(spark, "hotKeyRows")
    min_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_hot_rows)
    # PySpark ignores the `seed` keyword unless `fraction` is also passed by keyword.
    with cached(sort_keys.sample(fraction=fraction, seed=0)) as sample:
        counts = (
            sample.rollup(KEY_HASH_COLUMN)
            .count()
            .where(isnull(KEY_HASH_COLUMN) | (col("count") > min_hot_rows * fraction))
        )
        top_counts = dict(counts.orderBy(desc("count")).take(_MAX_PARTITIONS + 1))
        sample_size = top_counts.pop(None, 0)
        row_count = round(sample_size / fraction)
        num_partitions = min(
            max(min_partitions, compute_task_count(spark, row_count)), _MAX_PARTITIONS
        )
        hot_threshold = max(sample_size / num_partitions, min_hot_rows * fraction)
        key_hashes = [
            key_hash for key_hash, count in top_counts.items() if count > hot_threshold
        ]
        if not key_hashes:
            return row_count, None
        subsample_fraction = min(
            1.0, _SAMPLES_PER_SLICE * _SLICES_PER_PARTITION / hot_threshold
        )
        subsample = sample.where(_key_hash_in(key_hashes)).sample(
            fraction=subsample_fraction, seed=1
        )
        sampled_sort_keys = subsample.agg(
            sort_array(collect_list(struct("*")))
        ).first()[0]

    sort_key_counts = Counter(sampled_sort_keys)
    boundaries = list(sort_key_counts)[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]
    needs_dedup = max(sort_key_counts.values(), default=0) >= _SAMPLES_PER_SLICE
    return row_count, HotKeys(
        key_hashes,
        boundaries,
        sort_keys.schema,
        min(num_partitions, len(boundaries) + 1),
        needs_dedup,
    )


def _key_hash_in(key_hashes: list[int]) -> Column:
    return expr(
        f"{KEY_HASH_COLUMN} IN ({', '.join(f'{key_hash}L' for key_hash in key_hashes)})"
    )
