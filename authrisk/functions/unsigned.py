"""Arithmetic on unsigned 64-bit integers stored as bigint bit patterns."""

from pyspark.sql import Column
from pyspark.sql.functions import bitwise_not, when

_SIGN_BIT = -(2**63)


def wrapping_add(value: Column, increment: Column) -> Column:
    """Add modulo 2^64. `increment` must be non-negative, so that temporarily setting the sign bit prevents overflow."""
    return (value.bitwiseOR(_SIGN_BIT) + increment).bitwiseXOR(
        bitwise_not(value).bitwiseAND(_SIGN_BIT)
    )


def unsigned_to_double(value: Column) -> Column:
    """Convert an unsigned 64-bit value to a double."""
    return when(value < 0, value + 2.0**64).otherwise(value)


def unsigned_less_than(left: Column, right: Column) -> Column:
    """Check whether `left` is less than `right` as unsigned integers."""
    return left.bitwiseXOR(_SIGN_BIT) < right.bitwiseXOR(_SIGN_BIT)
