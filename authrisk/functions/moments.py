"""Mean and sum of squared deviations for integer values, computed from exact sums.

Exact sums are associative and commutative, so these statistics do not depend on partitioning,
and the sum of squared deviations is exactly 0 when all values are equal.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    sqrt,
    try_divide,
    try_multiply,
)

from authrisk.functions.unsigned import unsigned_to_double, wrapping_add

WIDE_DECIMAL = "decimal(38, 0)"

_NEAR_TIE_TOLERANCE = 1e-3


class Moments(NamedTuple):
    """The count, mean and sum of squared deviations of a sample."""

    size: Column
    mean: Column
    deviations: Column

    def merge(self, other: "Moments") -> "Moments":
        """Combine the moments of two samples (Chan, Golub and LeVeque, 1979). `other` may be all null.

        This sample's size is an unsigned 64-bit integer, and the combined size wraps around on overflow.
        """
        delta = other.mean - self.mean
        self_size = unsigned_to_double(self.size)
        weight = try_divide(other.size, self_size + other.size)
        return Moments(
            coalesce(wrapping_add(self.size, other.size), self.size),
            coalesce(self.mean + delta * weight, self.mean),
            coalesce(
                self.deviations + other.deviations + delta * delta * self_size * weight,
                self.deviations,
            ),
        )


class MomentSums(NamedTuple):
    """The count, sum and sum of squares of an integer sample; all null if the sample is empty."""

    size: Column
    total: Column
    squares: Column

    def moments(self) -> Moments:
        """Compute the moments, centring on the integer part of the mean first to keep the large terms exact."""
        remainder = self.total % self.size
        integer_mean = call_function("div", self.total, self.size)
        centred_squares = self.squares - integer_mean * (self.total + remainder)
        deviations = centred_squares.cast("double") - F.pow(remainder, 2) / self.size
        return Moments(self.size, self.total.cast("double") / self.size, deviations)

    def z_score(self, value: Column) -> Column:
        """Return the z-score of `value` using the population standard deviation, or null if the variance is 0."""
        _, mean, deviations = self.moments()
        return try_divide(value - mean, sqrt(deviations / self.size))

    def is_beyond(self, value: Column, sigmas: int) -> Column:
        """Check whether the absolute z-score strictly exceeds `sigmas`, using integer arithmetic for near ties."""
        size, total, squares = (column.cast(WIDE_DECIMAL) for column in self)
        scaled_diff = try_multiply(size, value) - total
        scaled_variance = try_multiply(size, squares) - try_multiply(total, total)
        exact_result = try_multiply(scaled_diff, scaled_diff) > try_multiply(
            scaled_variance, lit(sigmas**2)
        )
        margin = F.abs(self.z_score(value)) - sigmas
        return (margin > -_NEAR_TIE_TOLERANCE) & (
            (margin > _NEAR_TIE_TOLERANCE) | coalesce(exact_result, margin > 0)
        )
