"""Detect attack patterns that span multiple logins and are missed by per-login scoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from authrisk.functions.clock import HOUR, local_hour, period_start
from authrisk.functions.rules import ALLOW, BLOCK
from authrisk.operators.conform import deduplicate_log, filter_with_user_id
from authrisk.operators.profiles import hour_running_aggregates, hour_sums
from authrisk.operators.timeline import (
    Timeline,
    running_first,
    running_max,
    running_last,
    row_count,
)
from authrisk.schemas import EVENT_TIME_ORDER


def detect_password_spray_sources(logins: DataFrame, min_users: int = 5) -> DataFrame:
    """Find IP addresses and hours where at least half the logins follow failed attempts on `min_users` or more users."""
    attempts = deduplicate_log(
        logins,
        "ip_hash",
        period_start(col("timestamp_unix"), HOUR).alias("hour_start"),
        "user_id",
        "failed_attempts",
    )
    has_failures = col("failed_attempts") > 0
    hourly_counts = attempts.groupBy("ip_hash", "hour_start").agg(
        count("*").alias("login_count"),
        count_if(has_failures).alias("failing_logins"),
        count_distinct(when(has_failures, col("user_id"))).alias("failing_users"),
        F.sum("failed_attempts").alias("total_failures"),
    )
    return hourly_counts.where(col("failing_users") >= min_users).where(
        "2 * failing_logins >= login_count"
    )


def rapid_location_changes(logins: DataFrame, window_seconds: int = HOUR) -> DataFrame:
    """Find logins that changed location within `window_seconds` of the user's previous login, by event time."""
    timestamped_logins = filter_with_user_id(logins).where("timestamp_unix <> 0")
    with_previous = Timeline.of(
        timestamped_logins, "user_id", order=EVENT_TIME_ORDER
    ).before(
        previous_seq=running_last("seq"),
        previous_geo_hash=running_last("geo_hash"),
        previous_time=running_last("timestamp_unix"),
        previous_device=running_last("device_hash"),
    )
    transitions = with_previous.rows().selectExpr(
        "seq",
        "user_id",
        "geo_hash",
        "previous_seq",
        "previous_geo_hash",
        "timestamp_unix - previous_time AS gap_seconds",
        "device_hash = previous_device AS same_device",
    )
    return transitions.where("geo_hash <> previous_geo_hash").where(
        col("gap_seconds") <= window_seconds
    )


def unusual_login_hours(
    logins: DataFrame,
    timezone: str = "UTC",
    min_history: int = 10,
    z_threshold: int = 3,
) -> DataFrame:
    """Find logins whose hour is more than `z_threshold` standard deviations from the mean of the user's prior logins."""
    hour, history = col("login_hour"), hour_sums()
    hour_of_day = local_hour(col("timestamp_unix"), timezone)
    login_hours = filter_with_user_id(logins).select(
        "seq", "user_id", hour_of_day.alias("login_hour")
    )
    return (
        Timeline.of(login_hours, "user_id")
        .before(**hour_running_aggregates(hour))
        .rows()
        .where((history.size >= min_history) & history.is_beyond(hour, z_threshold))
        .select(
            *login_hours.columns,
            history.size.alias("history_count"),
            history.moments().mean.alias("history_mean"),
            history.z_score(hour).alias("z_score"),
        )
    )


def blocked_device_retries(scored_logins: DataFrame) -> DataFrame:
    """Find user devices that were blocked on their first login but later allowed or challenged.

    This can happen because even a blocked login adds its device to the user's known-device filter.
    """
    is_not_blocked = col("decision") != BLOCK
    attempts = scored_logins.select(
        "user_id", "device_hash", "seq", "timestamp_unix", "decision"
    )
    with_history = Timeline.of(attempts, "user_id", "device_hash").before(
        got_further_before=running_max(is_not_blocked),
        blocks_before=row_count(),
        blocked_seq=running_first("seq"),
        blocked_time=running_first("timestamp_unix"),
    )
    return (
        with_history.rows()
        .where(is_not_blocked & ~col("got_further_before"))
        .selectExpr(
            "user_id",
            "device_hash",
            "blocked_seq",
            "seq AS retry_seq",
            "decision AS retry_decision",
            "blocks_before",
            "timestamp_unix - blocked_time AS gap_seconds",
        )
    )


def challenge_streaks(scored_logins: DataFrame, min_logins: int = 5) -> DataFrame:
    """Find streaks of at least `min_logins` consecutive challenged or blocked logins per user.

    A streak indicates either an MFA fatigue attack or settings that are locking the user out.
    """
    attempts = filter_with_user_id(scored_logins).select(
        "user_id", "seq", "decision", "device_hash"
    )
    is_allowed = col("decision") == ALLOW
    streaks = (
        Timeline.of(attempts, "user_id")
        .through(allowed_seq=running_max(when(is_allowed, col("seq"))))
        .where(~is_allowed)
        .aggregate(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            count("*").alias("login_count"),
            count_if(col("decision") == BLOCK).alias("blocked"),
            count_distinct("device_hash").alias("device_count"),
            by=["allowed_seq"],
        )
    )
    return streaks.where(col("login_count") >= min_logins).drop("allowed_seq")
