"""Account takeovers: sensitive actions soon after a login from a new device."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, zeroifnull

from authrisk.functions.clock import HOUR, MINUTE, period_start
from authrisk.operators.conform import filter_with_user_id
from authrisk.operators.logins import add_login_history
from authrisk.operators.timeline import Timeline, running_last, total
from authrisk.runtime import union_all

SENSITIVE_ACTIONS = ("PASSWORD_CHANGE", "ADMIN_ACTION", "DATA_EXPORT")


def find_new_device_logins(
    logins: DataFrame, profiles: DataFrame | None = None
) -> DataFrame:
    """Return the `login_seq`, `user_id` and `login_time` of logins from devices not in the user's known-device filter.

    Each such login sets a new bit in the filter, so there are at most 2048 per user.
    """
    return filter_new_device_logins(
        add_login_history(filter_with_user_id(logins), profiles)
    )


def filter_new_device_logins(logins_with_history: DataFrame) -> DataFrame:
    """Like `find_new_device_logins`, but for logins that already have a `known_device` column."""
    return logins_with_history.where("NOT known_device").selectExpr(
        "seq AS login_seq", "user_id", "timestamp_unix AS login_time"
    )


def takeover_alerts(
    new_device_logins: DataFrame, events: DataFrame, window_seconds: int = 15 * MINUTE
) -> DataFrame:
    """Join each sensitive action to the user's new-device logins in the preceding `window_seconds`, by event time.

    Either side may be a stream. The join key is user and time bucket, which reduces skew from high-volume users.
    """
    login_period = period_start(col("login_time"), window_seconds)
    logins = new_device_logins.distinct().withColumn(
        "period", explode(array(login_period, login_period + window_seconds))
    )
    actions = (
        filter_with_user_id(events)
        .where(col("event_type").isin(*SENSITIVE_ACTIONS))
        .selectExpr("seq AS event_seq", "user_id", "event_type", "timestamp_unix")
        .distinct()
        .withColumn("period", period_start(col("timestamp_unix"), window_seconds))
    )
    pairs = logins.join(actions, ["user_id", "period"]).selectExpr(
        "login_seq",
        "event_seq",
        "user_id",
        "event_type",
        "timestamp_unix - login_time AS gap_seconds",
    )
    return pairs.where(col("gap_seconds").between(0, window_seconds))


def takeover_sequences(
    new_device_logins: DataFrame, events: DataFrame, window_seconds: int = HOUR
) -> DataFrame:
    """Find new-device logins followed by a password change and then data exports, all within `window_seconds`.

    To avoid joining logins to actions, each user's actions are scanned once, newest first, with a running total of
    exports. A login's exports are the difference between the totals at its next password change and at its window end.
    """
    actions = (
        filter_with_user_id(events)
        .where("event_type IN ('PASSWORD_CHANGE', 'DATA_EXPORT')")
        .selectExpr(
            "user_id",
            "-timestamp_unix AS age",
            "false AS is_reading",
            "~seq AS tie_break",
            "if(event_type = 'PASSWORD_CHANGE', seq, NULL) AS change_seq",
            "if(event_type = 'DATA_EXPORT', coalesce(bytes_transferred, 0), NULL) AS exported",
        )
    )
    # Boundary rows sort after actions with the same timestamp, so their totals cover all actions from that second on.
    window_boundaries = new_device_logins.selectExpr(
        "user_id",
        f"stack(2, true, -login_time, false, -(login_time + {window_seconds} + 1)) AS (is_start, age)",
        "true AS is_reading",
        "login_seq AS tie_break",
    )
    newest_first = ("age", "is_reading", "tie_break")
    boundary_totals = (
        Timeline.of(
            union_all([actions, window_boundaries]), "user_id", order=newest_first
        )
        .through(
            exports=total(expr("int(exported IS NOT NULL)")),
            bytes=total(zeroifnull("exported")),
        )
        .through(
            change=running_last(
                expr("if(change_seq IS NULL, NULL, struct(change_seq, exports, bytes))")
            )
        )
        .where("is_reading")
    )
    sequences = boundary_totals.aggregate(
        expr("max(if(is_start, change.change_seq, NULL)) AS change_seq"),
        expr("sum(if(is_start, change.exports, -exports)) AS export_count"),
        expr("sum(if(is_start, change.bytes, -bytes)) AS export_bytes"),
        by=[col("tie_break").alias("login_seq")],
    ).where("export_count > 0")
    return sequences.select(
        "login_seq", "user_id", "change_seq", "export_count", "export_bytes"
    )
