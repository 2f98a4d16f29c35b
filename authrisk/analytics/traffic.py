"""Data quality metrics for logs and derived state: late arrivals, volume, heavy hitters and Bloom filter saturation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_count,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    zeroifnull,
)

from authrisk.functions import bloom
from authrisk.functions.clock import utc_day
from authrisk.operators.conform import (
    LOG_VALIDATORS,
    deduplicate_log,
    filter_with_session_and_user,
    filter_with_user_id,
)
from authrisk.operators.logins import add_login_history
from authrisk.operators.profiles import build_seen_filter
from authrisk.operators.timeline import Timeline, running_max
from authrisk.runtime import union_all

# HyperLogLog sketches use 2^14 registers, giving a standard error of 0.8%.
_SKETCH_PRECISION = 14


def build_log_quality_report(raw_logs: Mapping[str, DataFrame]) -> DataFrame:
    """Count distinct rows and redelivered duplicates per raw log and validation status."""
    deliveries = union_all(
        df.select(lit(name).alias("log"), LOG_VALIDATORS[name].status(), "seq")
        for name, df in raw_logs.items()
    )
    distinct_count = count_distinct("seq")
    return deliveries.groupBy("log", "status").agg(
        distinct_count.alias("row_count"),
        (count("*") - distinct_count).alias("redeliveries"),
    )


def build_late_arrival_report(logins: DataFrame, events: DataFrame) -> DataFrame:
    """Report the late row count and maximum lag per source and day.

    A row is late if it arrives after a row with a later event time for the same user or session.
    """

    def compute_lag(source: str, log_df: DataFrame, partition_key: str) -> DataFrame:
        timestamped = log_df.where("timestamp_unix <> 0").select(
            "seq", partition_key, "timestamp_unix"
        )
        with_max_time = (
            Timeline.of(timestamped, partition_key)
            .through(newest=running_max("timestamp_unix"))
            .rows()
        )
        return with_max_time.selectExpr(
            f"'{source}' AS source", "timestamp_unix", "newest - timestamp_unix AS lag"
        )

    return (
        union_all(
            [
                compute_lag("login", filter_with_user_id(logins), "user_id"),
                compute_lag(
                    "session", filter_with_session_and_user(events), "session_id"
                ),
            ]
        )
        .groupBy("source", utc_day(col("timestamp_unix")).alias("event_day"))
        .agg(
            count("*").alias("row_count"),
            count_if(col("lag") > 0).alias("late_rows"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def estimate_distinct_activity(logins: DataFrame) -> DataFrame:
    """Estimate distinct users, devices and IPs per day and, by merging daily HLL sketches, per trailing week."""
    metric_columns = {"users": "user_id", "devices": "device_hash", "ips": "ip_hash"}
    daily_sketches = (
        deduplicate_log(
            logins,
            utc_day(col("timestamp_unix")).alias("day"),
            *metric_columns.values(),
        )
        .groupBy("day")
        .agg(
            count("*").alias("logins"),
            *(
                hll_sketch_agg(column, _SKETCH_PRECISION).alias(name)
                for name, column in metric_columns.items()
            ),
        )
    )
    is_same_day = col("days_later") == 0
    estimates = (
        daily_sketches.withColumn("days_later", expr("explode(sequence(0, 6))"))
        .groupBy(date_add("day", "days_later").alias("event_day"))
        .agg(
            F.max(when(is_same_day, col("logins"))).alias("login_count"),
            *(
                F.max(when(is_same_day, hll_sketch_estimate(name))).alias(f"{name}_day")
                for name in metric_columns
            ),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_week")
                for name in metric_columns
            ),
        )
    )
    return estimates.where("login_count IS NOT NULL")


def find_heavy_hitters(logins: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the IPs and devices that each account for at least `min_share` of all logins.

    Deduplication already shuffles the log, so exact counts add little cost and no sketch is used.
    """
    counts = (
        deduplicate_log(logins, "ip_hash", "device_hash")
        .selectExpr(
            "stack(2, 'ip', ip_hash, 'device', device_hash) AS (kind, source_hash)"
        )
        .groupBy("kind", "source_hash")
        .agg(count("*").alias("estimated_logins"))
    )
    total_logins = counts.agg(F.sum("estimated_logins") / 2).scalar()
    return counts.where(col("estimated_logins") / total_logins >= min_share)


def count_bloom_false_positives(logins: DataFrame) -> DataFrame:
    """Count each user's distinct devices and locations, and the Bloom filter false positives on first occurrence."""
    occurrences = add_login_history(filter_with_user_id(logins)).selectExpr(
        "user_id",
        "stack(2, true, device_hash, known_device, false, geo_hash, known_location) AS (is_device, value, known)",
    )
    # Repeat occurrences are always known, so a value is a false positive if and only if all its occurrences are known.
    per_value = occurrences.groupBy("user_id", "is_device", "value").agg(
        bool_and("known").alias("missed")
    )
    return per_value.groupBy("user_id").agg(
        expr("count_if(is_device) AS device_count"),
        expr("count_if(is_device AND missed) AS missed_devices"),
        expr("count_if(NOT is_device) AS location_count"),
        expr("count_if(NOT is_device AND missed) AS missed_locations"),
    )


def compute_bloom_saturation(logins: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute the saturation and false positive rate of each user's Bloom filter after adding `logins`."""
    bits_set = bitmap_count("bloom_filter")
    return build_seen_filter(logins, profiles).select(
        "user_id",
        bits_set.cast("int").alias("bits_set"),
        (bits_set - zeroifnull(bitmap_count("stored_filter")))
        .cast("int")
        .alias("bits_added"),
        bloom.estimated_entries(bits_set).alias("estimated_entries"),
        bloom.accept_rate("bloom_filter").alias("accept_rate"),
    )
