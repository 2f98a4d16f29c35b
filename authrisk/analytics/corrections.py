"""Correct the engine's decisions by replaying late-arriving rows in sequence order."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from authrisk.analytics.decisions import build_decision_log
from authrisk.forest.schedule import ModelSchedule
from authrisk.forest.scoring import Forests
from authrisk.operators.conform import filter_with_user_id
from authrisk.operators.logins import score_logins
from authrisk.operators.sessions import score_session_events
from authrisk.operators.skew import bloom_prefilter
from authrisk.runtime import union_all, materialize_to_parquet
from authrisk.schemas import DECISION_COLUMNS
from authrisk.settings import Settings

RECOVERED, CHANGED = "recovered", "changed"


@dataclass(frozen=True)
class History:
    """The input logs, models and initial state that the engine's decisions depend on.

    Attributes:
        logins: Accepted logins.
        events: Accepted session actions.
        restores: Decoded profile restores.
        loads: Requests to load one of `forests`.
        forests: The valid models.
        profiles: Initial profiles, stored before the start of the logs.
        states: Initial session states, stored before the start of the logs.
    """

    logins: DataFrame
    events: DataFrame
    restores: DataFrame
    loads: DataFrame
    forests: Forests
    profiles: DataFrame
    states: DataFrame

    def decisions(self, schedule: ModelSchedule, settings: Settings) -> DataFrame:
        """Replay this history and return its decision log."""
        scored_logins = score_logins(
            self.logins, settings, schedule, self.profiles, self.restores
        )
        return build_decision_log(
            scored_logins, score_session_events(self.events, settings, self.states)
        )


def corrections(
    history: History, late_rows: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return the decisions that differ between a full replay and a live run that missed `late_rows`.

    A late login or action is marked `recovered`. Any other row is marked `changed` if its decision differs, and also
    includes `live_decision` and `live_score`; score-only differences are omitted. Late restores and model loads produce
    no output rows themselves, but can change other decisions.

    Each key's history is independent, so the replay covers only sessions with a late action, and users with a late
    login, a late restore, or a login that a late load reassigns to another model.

    Args:
        history: The complete history, including the late rows.
        late_rows: The `log_name` and `seq` of the rows that the live run missed.
        settings: The live run's settings.
    """
    late_rows = materialize_to_parquet(late_rows.select("log_name", "seq").distinct())

    def get_late_seqs(log_name: str) -> DataFrame:
        return late_rows.where(col("log_name") == log_name).select("seq")

    def select_late_rows(log_name: str, log: DataFrame, key: str) -> DataFrame:
        return (
            bloom_prefilter(log, get_late_seqs(log_name), "seq")
            .select("seq", key)
            .join(get_late_seqs(log_name), "seq", "left_semi")
        )

    def drop_late_rows(log_name: str, log: DataFrame) -> DataFrame:
        return log.join(get_late_seqs(log_name), "seq", "left_anti")

    full_schedule = ModelSchedule(history.forests, history.loads)
    live_schedule = ModelSchedule(
        history.forests, drop_late_rows("model_loads", history.loads)
    )
    expected_models = full_schedule.assign(
        filter_with_user_id(history.logins)
    ).selectExpr("seq", "user_id", "model_id AS meant")
    reassigned_logins = live_schedule.assign(expected_models).where(
        "NOT model_id <=> meant"
    )
    late_logins = select_late_rows("logins", history.logins, "user_id")
    late_restores = select_late_rows("profile_restores", history.restores, "user_id")
    affected_users = materialize_to_parquet(
        union_all([reassigned_logins, late_logins, late_restores])
        .select("user_id")
        .distinct()
    )
    affected_sessions = materialize_to_parquet(
        select_late_rows("session_events", history.events, "session_id")
        .select("session_id")
        .distinct()
    )

    full_history = replace(
        history,
        logins=materialize_to_parquet(
            bloom_prefilter(history.logins, affected_users, "user_id")
        ),
        events=materialize_to_parquet(
            bloom_prefilter(history.events, affected_sessions, "session_id")
        ),
        restores=materialize_to_parquet(
            bloom_prefilter(history.restores, affected_users, "user_id")
        ),
        profiles=bloom_prefilter(history.profiles, affected_users, "user_id"),
        states=bloom_prefilter(history.states, affected_sessions, "session_id"),
    )
    live_history = replace(
        full_history,
        logins=materialize_to_parquet(drop_late_rows("logins", full_history.logins)),
        events=materialize_to_parquet(
            drop_late_rows("session_events", full_history.events)
        ),
        restores=drop_late_rows("profile_restores", full_history.restores),
    )
    live_columns = ("source", "seq", "decision AS live_decision", "score AS live_score")
    outcome = (
        when(isnull("live_decision"), RECOVERED).otherwise(CHANGED).alias("outcome")
    )
    return (
        full_history.decisions(full_schedule, settings)
        .join(
            live_history.decisions(live_schedule, settings).selectExpr(*live_columns),
            ["source", "seq"],
            "left",
        )
        .where("NOT decision <=> live_decision")
        .select(
            "source",
            "seq",
            "user_id",
            "session_id",
            outcome,
            "live_decision",
            "live_score",
            *DECISION_COLUMNS
        )
    )
