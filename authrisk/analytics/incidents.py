"""Group alerts from multiple detectors into per-user incidents separated by inactivity gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    sort_array,
    when,
)

from authrisk.analytics.login_threats import rapid_location_changes, unusual_login_hours
from authrisk.analytics.session_threats import failed_auth_bursts
from authrisk.analytics.takeovers import filter_new_device_logins, takeover_sequences
from authrisk.functions.rules import BLOCK
from authrisk.operators.conform import filter_with_user_id
from authrisk.operators.timeline import Timeline, running_max, running_last
from authrisk.runtime import union_all


def generate_alerts(
    scored_logins: DataFrame, events: DataFrame, timezone: str = "UTC"
) -> DataFrame:
    """Return each alert's `kind`, `seq`, `user_id` and `timestamp_unix`. `scored_logins` is read once per detector."""
    logins = filter_with_user_id(scored_logins)
    detections_by_kind = {
        "blocked": logins.where(col("decision") == BLOCK),
        "hour": unusual_login_hours(logins, timezone),
        "location": rapid_location_changes(logins),
        "takeover": takeover_sequences(
            filter_new_device_logins(logins), events
        ).withColumnRenamed("login_seq", "seq"),
    }
    login_alerts = union_all(
        df.select(lit(kind).alias("kind"), "seq")
        for kind, df in detections_by_kind.items()
    )
    alerts = union_all(
        [
            login_alerts.join(logins, "seq"),
            failed_auth_bursts(events).withColumn("kind", lit("guessing")),
        ]
    )
    return alerts.select("kind", "seq", "user_id", "timestamp_unix")


def assign_incidents(alerts: DataFrame, gap_seconds: int) -> DataFrame:
    """Add the incident `start_time` to each alert. A gap over `gap_seconds` in a user's alerts starts a new incident."""
    event_time = col("timestamp_unix")
    is_new_incident = coalesce(
        event_time - col("previous_time") > gap_seconds, lit(True)
    )
    return (
        Timeline.of(alerts, "user_id", order=("timestamp_unix", "kind", "seq"))
        .before(previous_time=running_last(event_time))
        .through(start_time=running_max(when(is_new_incident, event_time)))
        .rows()
        .drop("previous_time")
    )


def summarise_incidents(incident_alerts: DataFrame) -> DataFrame:
    """Return one row per incident with its user, start and end times, alert count and distinct alert `kinds`."""
    return incident_alerts.groupBy("user_id", "start_time").agg(
        F.max("timestamp_unix").alias("end_time"),
        count("*").alias("alert_count"),
        array_join(sort_array(collect_set("kind")), ",").alias("kinds"),
    )
