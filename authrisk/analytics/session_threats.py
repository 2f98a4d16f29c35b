"""Session analytics: login context, risk summaries, and detection of hijacking, brute force and data exfiltration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    min_by,
    when,
    zeroifnull,
)

from authrisk.functions.clock import MINUTE, period_start
from authrisk.functions.moments import WIDE_DECIMAL, MomentSums
from authrisk.functions.rules import BLOCK, decide
from authrisk.operators.conform import filter_with_session_and_user, filter_with_user_id
from authrisk.operators.sessions import risk_velocity
from authrisk.operators.timeline import (
    Timeline,
    join_as_of,
    running_last,
    row_count,
    total,
)
from authrisk.runtime import materialize_for_reuse
from authrisk.settings import Thresholds


def summarise_session_risk(
    scored_events: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Summarise each session's time range, volume, worst decision and number of actions after its first block."""
    block_seq = when(col("decision") == BLOCK, col("seq"))
    return (
        filter_with_session_and_user(scored_events)
        .groupBy("session_id")
        .agg(
            min_by("user_id", "seq").alias("user_id"),
            count("*").alias("event_count"),
            F.min("timestamp_unix").alias("start_time"),
            F.max("timestamp_unix").alias("end_time"),
            zeroifnull(F.sum("bytes_transferred")).alias("total_bytes"),
            F.max("score").alias("peak_score"),
            decide(F.max("score"), thresholds).alias("worst_decision"),
            F.min(block_seq).alias("first_block_seq"),
            zeroifnull(
                F.max("earlier_events") - min_by("earlier_events", block_seq)
            ).alias("events_after_block"),
        )
    )


def session_login_context(events: DataFrame, scored_logins: DataFrame) -> DataFrame:
    """As-of join each session's first action to its user's latest preceding login in arrival order, if any."""
    session_starts = (
        filter_with_session_and_user(events)
        .groupBy("session_id")
        .agg(
            min_by("user_id", "seq").alias("user_id"),
            min_by("timestamp_unix", "seq").alias("opened_at"),
            F.min("seq").alias("seq"),
        )
    )
    logins = filter_with_user_id(scored_logins).selectExpr(
        "user_id", "seq", "struct(seq, decision, known_device, timestamp_unix) AS login"
    )
    return join_as_of(
        materialize_for_reuse(session_starts),
        logins,
        "user_id",
        login=running_last("login"),
    ).selectExpr(
        "session_id",
        "user_id",
        "seq AS first_seq",
        "login.seq AS login_seq",
        "login.decision AS login_decision",
        "login.known_device",
        "opened_at - login.timestamp_unix AS gap_seconds",
    )


def audit_shared_sessions(events: DataFrame) -> DataFrame:
    """Find sessions with multiple users, counting user changes and how many of them raised a score."""
    is_user_change = col("user_id") != col("previous_user_id")
    sessions = (
        risk_velocity(filter_with_session_and_user(events))
        .groupBy("session_id")
        .agg(
            count_distinct("user_id").alias("user_count"),
            count("*").alias("event_count"),
            min_by("user_id", "seq").alias("first_user_id"),
            count_if(is_user_change).alias("handovers"),
            F.min(when(is_user_change, col("seq"))).alias("first_handover_seq"),
            count_if(is_user_change & (col("velocity") > 0)).alias("raised_scores"),
        )
    )
    return sessions.where("user_count > 1")


def failed_auth_bursts(events: DataFrame, min_failures: int = 5) -> DataFrame:
    """Find failed authentications where the user had at least `min_failures` in the trailing minute, across sessions.

    Failures are pre-aggregated per second. Each count is then replicated to its own minute's partition and the next, so
    no window partition exceeds 120 rows, regardless of the user's volume.
    """
    failures = (
        filter_with_user_id(events)
        .where("event_type = 'FAILED_AUTH'")
        .select("seq", "user_id", "timestamp_unix")
    )
    minute_start = period_start(col("timestamp_unix"), MINUTE)
    trailing_minute = (
        Window.partitionBy("user_id", "minute")
        .orderBy("timestamp_unix")
        .rangeBetween(1 - MINUTE, 0)
    )
    bursts = (
        failures.groupBy("user_id", "timestamp_unix")
        .agg(count_distinct("seq").alias("failures"))
        .withColumn("minute", explode(array(minute_start, minute_start + MINUTE)))
        .withColumn("failures_in_minute", F.sum("failures").over(trailing_minute))
        .where(
            (col("minute") == minute_start)
            & (col("failures_in_minute") >= min_failures)
        )
        .drop("failures", "minute")
    )
    with_counts = (
        Timeline.of(failures, "user_id", "timestamp_unix").lookup(bursts).rows()
    )
    return with_counts.where("failures_in_minute IS NOT NULL").select(
        *failures.columns, "failures_in_minute"
    )


def _aggregate_session_bytes(events: DataFrame) -> DataFrame:
    """Sum bytes transferred per user and session. Squared totals use decimals to avoid 64-bit overflow."""
    total_bytes = zeroifnull(F.sum("bytes_transferred"))
    transfers = filter_with_session_and_user(events).select(
        "seq", "user_id", "session_id", "timestamp_unix", "bytes_transferred"
    )
    return Timeline.of(transfers, "user_id", "session_id").aggregate(
        F.min("seq").alias("seq"),
        F.max("timestamp_unix").alias("last_seen_unix"),
        total_bytes.alias("total_bytes"),
        (total_bytes.cast(WIDE_DECIMAL) * total_bytes).alias("squared_bytes"),
    )


def compute_session_bytes_baseline(events: DataFrame) -> DataFrame:
    """Compute the user profile fields that scoring leaves empty: bytes-per-session statistics and last-seen time."""
    sums = MomentSums(
        count("*"), F.sum(col("total_bytes").cast(WIDE_DECIMAL)), F.sum("squared_bytes")
    )
    session_count, mean, deviations = sums.moments()
    return (
        _aggregate_session_bytes(events)
        .groupBy("user_id")
        .agg(
            session_count.alias("session_count"),
            mean.alias("bytes_per_session_mean"),
            deviations.alias("bytes_per_session_variance"),
            F.max("last_seen_unix").alias("last_seen_unix"),
        )
    )


def detect_session_bytes_outliers(
    events: DataFrame, min_history: int = 5, z_threshold: int = 3
) -> DataFrame:
    """Find sessions whose byte total is more than `z_threshold` standard deviations above the user's prior mean."""
    total_bytes = col("total_bytes")
    history = MomentSums(
        col("history_count"), col("history_total"), col("history_squares")
    )
    with_history = Timeline.of(
        materialize_for_reuse(_aggregate_session_bytes(events)), "user_id"
    ).before(
        history_count=row_count(),
        history_total=total(total_bytes.cast(WIDE_DECIMAL)),
        history_squares=total("squared_bytes"),
    )
    return (
        with_history.rows()
        .where(
            (history.size >= min_history) & history.is_beyond(total_bytes, z_threshold)
        )
        .select(
            "user_id",
            "session_id",
            "total_bytes",
            "history_count",
            history.moments().mean.alias("history_mean"),
            history.z_score(total_bytes).alias("z_score"),
        )
        .where("total_bytes > history_mean")
    )
