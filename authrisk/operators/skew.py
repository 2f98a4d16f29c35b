"""Skew-resistant joins and running sums that stay parallel when one key accounts for a large share of the rows."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from authrisk.runtime import cached, is_small, get_size_limit, materialize_to_parquet

_MAX_SALTED_KEYS = 4096
_ROWS_PER_SALT = 128
_KEYS_PER_FILTER_WORD = 4
_MIN_FILTER_WORDS = 2**18


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    by: Column,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left equi-join, salting the most frequent keys to distribute their rows across tasks.

    Only the hashes of at most 4,096 keys are broadcast, so no other key has more than 1/4,096 of the rows.

    Args:
        rows: The left side, which may contain hot keys.
        other: The right side. Its rows for a hot key are replicated once per salt value.
        on: The join keys, which must have the same types on both sides.
        by: A hash that distinguishes rows with the same key, used to derive the salt.
        how: "inner" or "left".
        sizes: The per-key `count` of `rows`, if known. Otherwise it is computed first, unless the input is small.
    """
    if sizes is None:
        if is_small(rows):
            return rows.join(other, list(on), how)
        sizes = rows.groupBy(*on).count()
    hot_keys = _find_hot_keys(sizes, on)
    return (
        _salt_rows(rows, hot_keys, on, by)
        .join(_replicate_for_salts(other, hot_keys, on), [*on, "_salt"], how)
        .drop("_salt")
    )


@contextmanager
def prepared_join(
    rows: DataFrame, key: str, by: Column
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable inner `salted_join`: `rows` is salted and cached once, so calls shuffle only the other side."""
    hot_keys = (
        None
        if is_small(rows)
        else materialize_to_parquet(_find_hot_keys(rows.groupBy(key).count(), [key]))
    )
    if hot_keys is None or hot_keys.isEmpty():
        with cached(rows.repartition(key)) as partitioned:
            yield lambda other: partitioned.join(other, key)
        return

    def join(other: DataFrame) -> DataFrame:
        with_cast_key = other.withColumn(key, col(key).cast(rows.schema[key].dataType))
        return partitioned.join(
            _replicate_for_salts(with_cast_key, hot_keys, [key]), [key, "_salt"]
        ).drop("_salt")

    with cached(
        _salt_rows(rows, hot_keys, [key], by).repartition(key, "_salt")
    ) as partitioned:
        yield join


def _find_hot_keys(sizes: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the hashes of the most frequent keys and the number of salt values for each."""
    num_partitions = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        sizes.where(col("count") > _ROWS_PER_SALT)
        .select(xxhash64(*on).alias("_hot"), "count")
        .orderBy(desc("count"), "_hot")
        .limit(_MAX_SALTED_KEYS)
        .groupBy("_hot")
        .agg(
            least(ceil(F.max("count") / _ROWS_PER_SALT), lit(4 * num_partitions)).alias(
                "_salts"
            )
        )
    )


def _salt_rows(
    rows: DataFrame, hot_keys: DataFrame, on: Sequence[str], by: Column
) -> DataFrame:
    return _add_salt_column(rows, hot_keys, on, pmod(by, coalesce("_salts", lit(1))))


def _replicate_for_salts(
    df: DataFrame, hot_keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    return _add_salt_column(
        df,
        hot_keys,
        on,
        explode(sequence(lit(0).cast("long"), coalesce("_salts", lit(1)) - 1)),
    )


def _add_salt_column(
    df: DataFrame, hot_keys: DataFrame, on: Sequence[str], salt: Column
) -> DataFrame:
    joined = df.join(broadcast(hot_keys), xxhash64(*on) == col("_hot"), "left")
    return joined.withColumn("_salt", salt).drop("_hot", "_salts")


def bloom_prefilter(rows: DataFrame, filter_keys: DataFrame, key: str) -> DataFrame:
    """Return the `rows` whose `key` is in `filter_keys`, plus a few false positives, without shuffling them.

    Use this to reduce the input to an exact join.
    """
    return split_by_bloom_filter(rows, filter_keys, key)[0]


def split_by_bloom_filter(
    rows: DataFrame, filter_keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into possible matches and definite non-matches of `key` in `filter_keys`.

    Broadcasts a Bloom filter that sets three bits of one 64-bit word per key. It uses one word per four rows of
    `filter_keys`, for a false positive rate of about 1%, but its size is capped by the `filterWords` limit.
    """
    required_words = (
        0 if is_small(filter_keys) else filter_keys.count() // _KEYS_PER_FILTER_WORD
    )
    num_words = min(
        max(required_words, _MIN_FILTER_WORDS),
        get_size_limit(rows.sparkSession, "filterWords"),
    )
    word_index = f"(xxhash64({key}) >>> 18) % {num_words}"
    bitmask = " | ".join(
        f"shiftleft(1L, int((xxhash64({key}) >>> {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    keys = filter_keys.select(col(key).cast(rows.schema[key].dataType.simpleString()))
    bitmap = broadcast(
        keys.groupBy(expr(f"{word_index} AS _word")).agg(
            expr(f"bit_or({bitmask}) AS _bits")
        )
    )
    might_contain = expr(f"{word_index} = _word AND (~_bits & ({bitmask})) = 0")
    return rows.join(bitmap, might_contain, "left_semi"), rows.join(
        bitmap, might_contain, "left_anti"
    )


def with_offsets(
    rows: DataFrame,
    value: Column,
    group: Sequence[str],
    block: str,
    order: Sequence[str],
) -> DataFrame:
    """Add `offset`, the exclusive prefix sum of `value` within each group.

    Each window partition holds either a single block of a group or one subtotal per block.

    Args:
        rows: The input. It is read twice, so it should be materialized or cheap to recompute.
        value: The non-null expression to sum.
        group: Non-null grouping columns. If empty, the sum runs over the whole table.
        block: A non-null column that splits each group into contiguous ranges.
        order: Columns that order the rows within a block.
    """

    def sum_preceding(
        summand: Column, partition_columns: Sequence[str | Column], by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_columns)
            .orderBy(*by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(summand).over(window), lit(0))

    subtotals = rows.groupBy(*group, block).agg(F.sum(value).alias("_subtotal"))
    block_offsets = subtotals.select(
        *group, block, sum_preceding(col("_subtotal"), group, [block]).alias("_opening")
    )
    offset = col("_opening") + sum_preceding(value, [*group, block], order)
    return (
        rows.join(block_offsets, [*group, block])
        .withColumn("offset", offset)
        .drop("_opening")
    )


def with_sorted_offsets(
    rows: DataFrame, value: Column, order: Sequence[str], group: Sequence[str] = ()
) -> DataFrame:
    """Apply `with_offsets` to data with no natural block column, using materialized range partitions as blocks."""
    partitioned = rows.repartitionByRange(*group, *order).withColumn(
        "_range", spark_partition_id()
    )
    return with_offsets(
        materialize_to_parquet(partitioned), value, group, "_range", order
    ).drop("_range")
