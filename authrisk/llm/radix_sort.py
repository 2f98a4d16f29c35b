"""Row ranking by integer keys with a distributed least-significant-digit radix sort.

The keys are packed into one composite key, using only as many bits as their ranges need. Each pass is a stable counting
sort on one digit. Rows are bucketed by digit and by the block of their current position. A prefix sum over the bucket
counts gives each bucket's global offset, and a row's new position is that offset plus its index within the bucket.

A bucket is never larger than a block, so there is no skew even when all rows share a digit. Unlike range partitioning,
no sampling is involved, and retried tasks produce the same positions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    lit,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from authrisk.runtime import materialize_to_parquet

DIGIT_BITS = 12

_BLOCKS_PER_PARTITION = 4
_SIGN_BIT = -(2**63)


@dataclass(frozen=True)
class _KeyField:
    """A bit field of the composite key: an unsigned `value` of width `bits` at bit offset `lowest`."""

    value: Column
    lowest: int
    bits: int


def with_positions(
    rows: DataFrame, keys: Sequence[Column], digit_bits: int = DIGIT_BITS
) -> DataFrame:
    """Add a zero-based, contiguous `position` column in ascending order of `keys`.

    Nulls sort first. Ties are broken by a hash of all columns, and duplicate rows get consecutive positions.

    Args:
        rows: A narrow DataFrame that is materialized or cheap to recompute. Each pass shuffles it once and writes it
            to the shared scratch directory.
        keys: Integer sort keys, most significant first. Apply `bitwise_not` to a key for descending order.
        digit_bits: Digit width in bits. A table of 2^`digit_bits` totals is broadcast. Does not affect the result.
    """
    if not 1 <= digit_bits <= 20:
        raise ValueError(f"a digit must have 1 to 20 bits, got {digit_bits}")
    keys = [key.cast("long") for key in keys]
    count, *key_stats = rows.agg(
        F.count("*"), *(array(F.min(key), F.max(key), F.count(key)) for key in keys)
    ).first()
    fields = _build_key_fields(keys, key_stats, count)
    key_bits = sum(field.bits for field in fields)

    # Initial positions are 64-bit row hashes. After the first pass, positions are bounded by the row count.
    block_bits = (
        _BLOCKS_PER_PARTITION
        * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ).bit_length()
    ranked_df = rows.withColumn("position", xxhash64(struct("*")))
    position_bits = 64
    for bit_offset in range(0, max(key_bits, 1), digit_bits):
        block = shiftright("position", max(position_bits - block_bits, 0))
        ranked_df = materialize_to_parquet(
            _counting_pass(ranked_df, _digit(fields, bit_offset, digit_bits), block)
        )
        position_bits = count.bit_length()
    return ranked_df


def _build_key_fields(
    keys: Sequence[Column], key_stats: Sequence[Sequence[int | None]], count: int
) -> list[_KeyField]:
    """Build the composite key's fields, least significant first.

    Each key is offset by its minimum, with a not-null bit above it if the key contains nulls.
    """
    fields, bit_offset = [], 0
    for key, (min_value, max_value, n_non_null) in reversed(list(zip(keys, key_stats))):
        if not n_non_null:
            continue
        span = max_value - min_value
        unsigned = key - min_value if span < 2**63 else key.bitwiseXOR(lit(_SIGN_BIT))
        for value, bits in [
            (zeroifnull(unsigned), span.bit_length()),
            (key.isNotNull(), int(n_non_null < count)),
        ]:
            if bits:
                fields.append(_KeyField(value.cast("long"), bit_offset, bits))
                bit_offset += bits
    return fields


def _digit(fields: Sequence[_KeyField], bit_offset: int, bits: int) -> Column:
    """Extract `bits` bits of the composite key starting at `bit_offset`. The digit may span several fields."""

    def align_field(field: _KeyField) -> Column:
        shift = field.lowest - bit_offset
        return (
            shiftleft(field.value, shift)
            if shift > 0
            else shiftrightunsigned(field.value, -shift)
        )

    overlapping = (
        field
        for field in fields
        if bit_offset - field.bits < field.lowest < bit_offset + bits
    )
    combined = reduce(
        lambda acc, part: acc.bitwiseOR(part), map(align_field, overlapping), lit(0)
    )
    return combined.bitwiseAND(2**bits - 1)


def _counting_pass(rows: DataFrame, digit: Column, block: Column) -> DataFrame:
    """Run one stable counting sort pass, reassigning `position` in order of `digit`, then current position."""
    bucket_cols = ["_digit", "_block"]
    size = col("count")
    rows = rows.withColumns({"_digit": digit, "_block": block})
    bucket_counts = materialize_to_parquet(rows.groupBy(*bucket_cols).count())
    digit_counts = bucket_counts.groupBy("_digit").agg(F.sum(size).alias("count"))
    digit_offsets = digit_counts.select(
        "_digit", (F.sum(size).over(Window.orderBy("_digit")) - size).alias("_lower")
    )
    block_offset = (
        F.sum(size).over(Window.partitionBy("_digit").orderBy("_block")) - size
    )
    offset = (col("_lower") + block_offset).alias("_offset")
    bucket_offsets = bucket_counts.join(broadcast(digit_offsets), "_digit").select(
        *bucket_cols, offset
    )

    indexed_df = rows.withColumn(
        "position",
        row_number().over(Window.partitionBy(*bucket_cols).orderBy("position")) - 1,
    )
    ranked_df = indexed_df.join(bucket_offsets, bucket_cols).withColumn(
        "position", col("_offset") + col("position")
    )
    return ranked_df.drop(*bucket_cols, "_offset")
