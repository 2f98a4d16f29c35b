"""Score session events by event type and risk velocity, and maintain session state."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    greatest,
    isnotnull,
    lit,
    max_by,
    row_number,
    when,
    zeroifnull,
)

from authrisk.functions import rules
from authrisk.operators.conform import filter_with_session_and_user
from authrisk.operators.timeline import Timeline, running_max, running_last, row_count
from authrisk.runtime import union_all
from authrisk.schemas import ARRIVAL_ORDER, BEFORE_LOG
from authrisk.settings import Settings

# Maximum number of recent events retained per session.
MAX_SESSION_EVENTS = 16


@cache
def _base_score() -> Column:
    return rules.event_type_risk(col("event_type"))


@cache
def _velocity() -> Column:
    return rules.velocity(
        *map(col, ("base_score", "timestamp_unix", "previous_score", "previous_time"))
    )


@cache
def _scores() -> dict[str, Column]:
    base_score = col("base_score")
    is_missing_id = expr("session_id IS NULL OR user_id IS NULL")
    scores = rules.fail_closed(
        is_missing_id, rules.session_score(base_score, col("velocity")), base_score
    )
    return scores | {"ml_score": rules.float32(0)}


def risk_velocity(
    events: DataFrame,
    states: DataFrame | None = None,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Compute each event's risk velocity relative to the previous event in its session, regardless of user.

    Adds `base_score`, `previous_score`, `previous_time`, `previous_user_id`, `earlier_events` and `velocity`.
    Velocity uses base scores, never final scores. A late event still serves as the previous event for the next one.
    An event with a null session or user ID is processed independently.

    Args:
        events: Accepted session events.
        states: Stored session state. Each row is treated as one event preceding the session's first event.
        order: Columns that order the events within a session.
    """
    entries = events.withColumns(
        {
            "_session": when(isnotnull("user_id"), col("session_id")),
            "base_score": _base_score(),
            "_stored": lit(False),
        }
    )
    sized_by = entries
    if states is not None:
        seed_rows = states.where("event_count > 0").selectExpr(
            "session_id AS _session",
            "last_score AS base_score",
            "last_event_time",
            "true AS _stored",
        )
        entries = union_all(
            [entries, seed_rows.withColumns(dict.fromkeys(order, lit(BEFORE_LOG)))]
        )
    event_time = (
        col("timestamp_unix")
        if states is None
        else coalesce("last_event_time", "timestamp_unix")
    )

    timeline = Timeline.of(entries, "_session", order=order, sized_by=sized_by).before(
        previous_score=running_last("base_score"),
        previous_time=running_last(event_time),
        previous_user_id=running_last("user_id"),
        earlier_events=row_count(),
    )
    return (
        timeline.rows()
        .where("NOT _stored")
        .drop("_session", "_stored", "last_event_time")
        .withColumns(
            {"earlier_events": zeroifnull("earlier_events"), "velocity": _velocity()}
        )
    )


def score_session_events(
    events: DataFrame,
    settings: Settings = Settings(),
    states: DataFrame | None = None,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Return one decision per accepted event, with the `risk_velocity` columns. Events missing an ID are blocked."""
    return (
        risk_velocity(events, states, order)
        .withColumns(_scores())
        .withColumns(rules.outcome(settings.thresholds))
    )


def build_session_state(
    events: DataFrame, states: DataFrame | None = None
) -> DataFrame:
    """Return each session's state after `events`: capped event count, last base score and last event time."""
    state_rows = _to_state_rows(events.withColumn("rule_score", _base_score()), states)
    return Timeline.of(state_rows, "session_id", sized_by=events).aggregate(
        *_latest_state_aggregates()
    )


def get_last_actions(scored_events: DataFrame) -> DataFrame:
    """Return the last action and `event_count` per session and user, which is all that downstream state needs."""
    return (
        filter_with_session_and_user(scored_events)
        .groupBy("session_id", "user_id")
        .agg(
            expr("count(*) AS event_count"),
            *(
                expr(f"max_by({name}, seq) AS {name}")
                for name in ("seq", "timestamp_unix", "rule_score", "score")
            ),
        )
    )


def update_state_from_actions(
    actions: DataFrame, states: DataFrame | None = None
) -> DataFrame:
    """Compute the same state as `build_session_state` from scored actions or the output of `get_last_actions`.

    Both are already deduplicated, so no sort is needed.
    """
    return (
        _to_state_rows(actions, states)
        .groupBy("session_id")
        .agg(*_latest_state_aggregates())
    )


def _to_state_rows(actions: DataFrame, states: DataFrame | None) -> DataFrame:
    event_count_expr = (
        "event_count" if "event_count" in actions.columns else "1 AS event_count"
    )
    state_rows = filter_with_session_and_user(actions).selectExpr(
        "seq",
        "session_id",
        event_count_expr,
        "rule_score AS last_score",
        "timestamp_unix AS last_event_time",
    )
    return (
        state_rows
        if states is None
        else state_rows.unionByName(states.withColumn("seq", lit(BEFORE_LOG)))
    )


def _latest_state_aggregates() -> list[Column]:
    return [
        expr(f"int(least(sum(event_count), {MAX_SESSION_EVENTS})) AS event_count"),
        expr("max_by(last_score, seq) AS last_score"),
        expr("max_by(last_event_time, seq) AS last_event_time"),
    ]


def recent_events(events: DataFrame, limit: int = MAX_SESSION_EVENTS) -> DataFrame:
    """Return the last `limit` events per session by arrival order; `recency` is 1 for the latest.

    Spark also applies the limit before the window's shuffle, so even a very long session shuffles few rows per task.
    """
    timeline = Timeline.of(filter_with_session_and_user(events), "session_id")
    recency = row_number().over(
        Window.partitionBy(*timeline.group).orderBy(desc("seq"))
    )
    return timeline.with_columns(recency=recency).where(col("recency") <= limit).rows()


def attach_session_state(events: DataFrame, states: DataFrame) -> DataFrame:
    """Left-join stored session state to each event, filling missing state with zeros and adding `has_state`."""
    joined = Timeline.of(events, "session_id").lookup(states).rows()
    return joined.withColumn("has_state", isnotnull("event_count")).fillna(
        0, states.drop("session_id").columns
    )


def activity_spells(
    events: DataFrame, idle_seconds: int, previous_windows: DataFrame | None = None
) -> DataFrame:
    """Split sessions into activity windows at gaps longer than `idle_seconds`; a new window resets velocity.

    Gaps are measured from the maximum event time so far, so a late event never closes a window. If `previous_windows`
    from an earlier call is given, each session's last window is continued and re-emitted with the same `first_seq`.
    """
    entries = filter_with_session_and_user(events).select(
        "session_id",
        "seq",
        "timestamp_unix",
        _base_score().alias("base_score"),
        expr("1L AS event_count"),
        col("timestamp_unix").alias("start_time"),
        col("timestamp_unix").alias("end_time"),
        rules.float32(0).alias("peak_score"),
    )
    sized_by = entries
    if previous_windows is not None:
        previous_windows = previous_windows.withColumnsRenamed(
            {"last_score": "base_score", "last_event_time": "timestamp_unix"}
        )
        state_columns = entries.drop("session_id", "seq").columns
        open_windows = previous_windows.groupBy("session_id").agg(
            F.max("first_seq").alias("seq"),
            *(max_by(name, "first_seq").alias(name) for name in state_columns),
        )
        entries = entries.unionByName(open_windows)

    is_within_timeout = col("timestamp_unix") <= col("latest_time") + idle_seconds
    velocity = when(is_within_timeout, _velocity()).otherwise(rules.float32(0))
    timeline = (
        Timeline.of(entries, "session_id", sized_by=sized_by)
        .before(
            latest_time=running_max("end_time"),
            previous_score=running_last("base_score"),
            previous_time=running_last("timestamp_unix"),
        )
        .through(
            first_seq=running_max(when(is_within_timeout, None).otherwise(col("seq")))
        )
    )
    return timeline.aggregate(
        F.sum("event_count").alias("event_count"),
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.max(
            greatest("peak_score", rules.session_score(col("base_score"), velocity))
        ).alias("peak_score"),
        max_by("base_score", "seq").alias("last_score"),
        max_by("timestamp_unix", "seq").alias("last_event_time"),
        by=["first_seq"],
    )
