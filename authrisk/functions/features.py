"""The six login features used by the anomaly model, and expressions for measuring feature drift."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count_if,
    floor,
    least,
    lit,
    ln,
    pmod,
    transform,
    when,
    zip_with,
)

from authrisk.functions.unsigned import unsigned_to_double

HASH_RANGE = 1000

# Features in model input order. Each is an integer divided by the scale given here, and is not clamped.
FEATURE_SCALES = {
    "f_hour": 23,
    "f_failed": 10,
    "f_device": HASH_RANGE,
    "f_geo": HASH_RANGE,
    "f_ip": HASH_RANGE,
    "f_count": 100,
}
FEATURES = tuple(FEATURE_SCALES)

NUM_BINS = 10


def unsigned_mod(value: Column, modulus: int) -> Column:
    """Return `value` modulo `modulus`, treating the bigint as an unsigned 64-bit integer."""
    return pmod(when(value < 0, value + 2**64 % modulus).otherwise(value), modulus)


def _numerators() -> list[Column]:
    hashes = [
        unsigned_mod(col(name), HASH_RANGE)
        for name in ("device_hash", "geo_hash", "ip_hash")
    ]
    return [
        col("local_hour"),
        col("failed_attempts"),
        *hashes,
        unsigned_to_double(col("login_count")),
    ]


@cache
def feature_columns() -> dict[str, Column]:
    """Return the login feature columns as 32-bit floats. The input must include `local_hour` and `login_count`."""
    return {
        name: (raw / scale).cast("float")
        for (name, scale), raw in zip(FEATURE_SCALES.items(), _numerators())
    }


@cache
def feature_bins() -> Column:
    """Return an array with the bin index of each feature, computed before rounding to a 32-bit float.

    Bins have a fixed width of 0.1, except for the last, which is open-ended.
    """
    bin_indices = [
        floor(raw * NUM_BINS / scale)
        for scale, raw in zip(FEATURE_SCALES.values(), _numerators())
    ]
    return array(*(least(bin_index, lit(NUM_BINS - 1)) for bin_index in bin_indices))


def histogram(bin_index: Column) -> Column:
    """Aggregate rows into an array of counts per bin."""
    return array(*(count_if(bin_index == index) for index in range(NUM_BINS)))


def population_stability_index(counts: Column, baseline_counts: Column) -> Column:
    """Compute the population stability index (PSI) between two histograms, with add-one smoothing."""

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    def normalize(bin_counts: Column) -> Column:
        return transform(
            bin_counts, lambda count: (count + 1) / (array_sum(bin_counts) + NUM_BINS)
        )

    return array_sum(
        zip_with(
            normalize(counts),
            normalize(baseline_counts),
            lambda p, q: (p - q) * ln(p / q),
        )
    )
