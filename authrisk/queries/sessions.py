"""Queries for session decisions and session state."""

from pyspark.sql import DataFrame, SparkSession

from authrisk.operators import sessions
from authrisk.operators.conform import EVENT_VALIDATOR, filter_with_session_and_user
from authrisk.plans import scoring
from authrisk.queries.trial import run_job
from authrisk.schemas import DECISION_COLUMNS
from authrisk.sources.inputs import Inputs

ACTION_DECISION_COLUMNS = ("seq", "session_id", "user_id", *DECISION_COLUMNS)


def score_session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session action's score, risk level and decision from its event type and risk velocity."""
    tables = run_job(scoring.score_session_events, Inputs(spark, data_dir))
    return tables.read("session_decisions").select(*ACTION_DECISION_COLUMNS)


def resume_session_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score session actions, resuming the velocity calculation from the stored session state."""
    tables = run_job(scoring.resume_session_scoring, Inputs(spark, data_dir))
    return tables.read("session_decisions").select(*ACTION_DECISION_COLUMNS)


def risk_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of increase in base score between consecutive actions in a session."""
    with_velocity = sessions.risk_velocity(
        filter_with_session_and_user(Inputs(spark, data_dir).events)
    )
    elapsed_expr = "timestamp_unix - previous_time AS elapsed_seconds"
    return with_velocity.selectExpr(
        "seq", "session_id", "base_score", "previous_score", elapsed_expr, "velocity"
    )


def final_session_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session state table after merging in all actions."""
    return run_job(scoring.update_session_states, Inputs(spark, data_dir)).read(
        "session_states"
    )


def recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 16 events per session by arrival order."""
    return _select_recent_events(Inputs(spark, data_dir).events)


def resume_recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 16 events per session by arrival order, including actions stored before the log began."""
    stored_actions = run_job(
        scoring.resume_recent_events, Inputs(spark, data_dir)
    ).read("stored_actions")
    return _select_recent_events(EVENT_VALIDATOR.enrich(stored_actions))


def _select_recent_events(events: DataFrame) -> DataFrame:
    return sessions.recent_events(events).select(
        "session_id",
        "recency",
        "seq",
        "user_id",
        "event_type",
        "timestamp_unix",
        "bytes_transferred",
        "endpoint_hash",
    )


def attach_session_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each action to its session's stored state to distinguish resumed sessions from new ones."""
    inputs = Inputs(spark, data_dir)
    enriched = sessions.attach_session_state(
        inputs.events.select("seq", "session_id"), inputs.read("session_states")
    )
    return enriched.select(
        "seq", "session_id", "has_state", "event_count", "last_score", "last_event_time"
    )
