"""Threat hunting queries for attacks that span multiple logins, actions or accounts."""

from pyspark.sql import DataFrame, SparkSession

from authrisk.analytics import login_threats, rings, session_threats, takeovers
from authrisk.operators.logins import score_logins
from authrisk.operators.sessions import score_session_events
from authrisk.plans import reports
from authrisk.queries.trial import run_job
from authrisk.runtime import materialize_for_reuse
from authrisk.sources.inputs import Inputs


def _login_decisions(inputs: Inputs, *columns: str) -> DataFrame:
    return materialize_for_reuse(
        score_logins(inputs.logins, model=inputs.schedule).select(
            "seq", "user_id", "decision", *columns
        )
    )


def session_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each session's time span, volume and worst outcome, and whether it continued after a block."""
    return session_threats.summarise_session_risk(
        score_session_events(Inputs(spark, data_dir).events)
    )


def session_login_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each session to its preceding login to identify sessions opened after a block or from a new device."""
    inputs = Inputs(spark, data_dir)
    decisions = _login_decisions(inputs, "timestamp_unix", "known_device")
    return session_threats.session_login_context(inputs.events, decisions)


def takeover_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new-device logins followed by a password change and then a data export within one hour."""
    inputs = Inputs(spark, data_dir)
    return takeovers.takeover_sequences(
        materialize_for_reuse(takeovers.find_new_device_logins(inputs.logins)),
        inputs.events,
    )


def blocked_device_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices that were blocked on their first attempt but bypassed the block on a retry."""
    decisions = _login_decisions(
        Inputs(spark, data_dir), "timestamp_unix", "device_hash"
    )
    return login_threats.blocked_device_retries(decisions)


def challenge_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five or more consecutive challenged or blocked logins per user, a sign of MFA prompt bombing or lockout."""
    return login_threats.challenge_streaks(
        _login_decisions(Inputs(spark, data_dir), "device_hash")
    )


def password_spray_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses with failed attempts against five or more accounts in a one-hour tumbling window."""
    return login_threats.detect_password_spray_sources(Inputs(spark, data_dir).logins)


def failed_auth_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five or more failed authentications by a user within a minute. Such bursts leave velocity at zero."""
    return session_threats.failed_auth_bursts(Inputs(spark, data_dir).events)


def rapid_location_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive logins by the same user from different locations within an hour."""
    return login_threats.rapid_location_changes(Inputs(spark, data_dir).logins)


def shared_session_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find session IDs used by multiple users, a sign of session hijacking."""
    return session_threats.audit_shared_sessions(Inputs(spark, data_dir).events)


def unusual_login_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logins whose hour of day is an outlier relative to the user's earlier logins."""
    return login_threats.unusual_login_hours(Inputs(spark, data_dir).logins)


def session_bytes_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's baseline bytes transferred per session and last-seen time."""
    return session_threats.compute_session_bytes_baseline(
        Inputs(spark, data_dir).events
    )


def session_bytes_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions that transfer far more data than the user's earlier sessions, a sign of data exfiltration."""
    return session_threats.detect_session_bytes_outliers(Inputs(spark, data_dir).events)


def shared_device_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts connected by shared devices."""
    return rings.find_shared_device_rings(Inputs(spark, data_dir).logins)


def blocked_user_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's distance, in shared-device hops, from an account with a blocked login."""
    inputs = Inputs(spark, data_dir)
    return rings.find_users_linked_to_blocked(
        inputs.logins, score_logins(inputs.logins, model=inputs.schedule)
    )


def correlate_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group blocked logins and findings from four detectors into per-user incidents with a one-hour inactivity gap."""
    return run_job(reports.correlate_incidents, Inputs(spark, data_dir)).read(
        "incidents"
    )


def trace_confirmed_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confirmed attacks and unreviewed logins from the same devices and IPs, with the impact of each."""
    return run_job(reports.trace_confirmed_attacks, Inputs(spark, data_dir)).read(
        "traced_logins"
    )
