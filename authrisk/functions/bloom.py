"""Per-profile Bloom filter that tracks both known devices and known locations.

Bit i has the value 2^(i mod 8) in byte i div 8. Filters are built from 64-bit words because Spark's bitmap
aggregates process a 4 KB buffer per user.
"""

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    call_function,
    coalesce,
    col,
    conv,
    equal_null,
    expr,
    getbit,
    lit,
    ln,
    lpad,
    overlay,
    pmod,
    shiftright,
    shiftrightunsigned,
    substring,
    unhex,
    when,
)
from pyspark.sql.types import DoubleType

# A hash h sets three of 2048 bits: h, h >> 11 and h * 2654435761, each modulo the filter size.
FILTER_BITS = 2048
SECOND_BIT_SHIFT = 11
THIRD_BIT_MULTIPLIER = 2654435761

FILTER_BYTES = FILTER_BITS // 8
EMPTY_FILTER = bytes(FILTER_BYTES)


def bit_positions(hash_value: Column) -> list[Column]:
    """Return the three bit positions for a hash.

    The factors of the third position are reduced modulo the filter size before multiplying to avoid overflow.
    """
    first = pmod(hash_value, FILTER_BITS)
    second = pmod(shiftrightunsigned(hash_value, SECOND_BIT_SHIFT), FILTER_BITS)
    return [
        first,
        second,
        pmod(first * (THIRD_BIT_MULTIPLIER % FILTER_BITS), FILTER_BITS),
    ]


@cache
def login_bits() -> list[Column]:
    """Return the six bit positions set by a login: three for its device, then three for its location."""
    return bit_positions(col("device_hash")) + bit_positions(col("geo_hash"))


def has_bit(seen: Column, bit: Column) -> Column:
    """Return whether `bit` is set in the filter `seen`. A null filter is treated as empty."""
    byte = substring(seen, shiftright(bit, 3) + 1, 1)
    return equal_null(
        getbit(conv(F.hex(byte), 16, 10).cast("int"), pmod(bit, 8)), lit(1)
    )


def might_contain(seen: Column, hash_value: Column) -> Column:
    """Test a hash for membership in the filter. False positives are possible; false negatives are not."""
    first, second, third = (has_bit(seen, bit) for bit in bit_positions(hash_value))
    return first & second & third


def word_index(bit: Column) -> Column:
    """Return the index of the 64-bit word that contains `bit`."""
    return shiftright(bit, 6).cast("int")


def word_mask(bit: Column) -> Column:
    """Return the mask for `bit` within its word. Words are big-endian so their hex form matches the filter's bytes."""
    return call_function(
        "shiftleft", expr("1L"), pmod(bit, 64).bitwiseXOR(56).cast("int")
    )


@cache
def login_bit_columns() -> dict[str, Column]:
    """Return the word index and mask columns for each of `login_bits`, as required by `login_word_masks`."""
    builders = {"index": word_index, "mask": word_mask}
    return {
        f"_{name}_{i}": build(bit)
        for i, bit in enumerate(login_bits())
        for name, build in builders.items()
    }


def login_word_masks() -> list[Column]:
    """Return one mask per 64-bit word of the filter, with only a single login's bits set."""
    mask_templates = [
        f"if(_index_{i} = {{0}}, _mask_{i}, 0L)" for i in range(len(login_bits()))
    ]
    return [
        expr(" | ".join(mask_templates).format(index))
        for index in range(FILTER_BITS // 64)
    ]


def merge_word_masks(seen: Column, word_masks: Column) -> Column:
    """Merge an array of (`index`, `mask`) structs into the filter with bitwise OR. Either argument may be null."""

    def apply_mask(acc: Column, word: Column) -> Column:
        start = word["index"] * 8 + 1
        current_word = conv(F.hex(substring(acc, start, 8)), 16, -10).cast("long")
        return overlay(
            acc,
            unhex(lpad(F.hex(current_word.bitwiseOR(word["mask"])), 16, "0")),
            start,
        )

    seen = coalesce(seen, lit(EMPTY_FILTER))
    return coalesce(aggregate(word_masks, seen, apply_mask), seen)


def estimated_entries(bits_set: Column) -> Column:
    """Estimate the number of distinct hashes from `bits_set` (Swamidass and Baldi, 2007); null for a full filter."""
    return when(
        bits_set < FILTER_BITS,
        F.abs(ln(1 - bits_set / FILTER_BITS)) * (FILTER_BITS / 3),
    )


@arrow_udf(DoubleType())
def accept_rate(seen: pa.Array) -> pa.Array:
    """Compute each filter's false positive rate as the exact fraction of all hashes that it matches.

    A hash's first bit position determines its third, and the second is independent of both, so the rate is the
    product of two fractions of the 2048 positions.
    """
    packed = np.frombuffer(b"".join(seen.to_pylist()), np.uint8).reshape(
        -1, FILTER_BYTES
    )
    bits = np.unpackbits(packed, axis=1, bitorder="little")
    third_bits = bits.take(
        np.arange(FILTER_BITS) * THIRD_BIT_MULTIPLIER % FILTER_BITS, axis=1
    )
    return pa.array((bits & third_bits).mean(axis=1) * bits.mean(axis=1))
