"""Batch jobs that run the full engine over interleaved logs.

All logs should be split between runs at the same `seq`. A row that arrives after one it should have preceded, such as a
restore after later logins, is quarantined as `out_of_order` rather than applied out of sequence.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from authrisk.analytics.decisions import select_decision_columns
from authrisk.operators.logins import LoginModel, score_logins
from authrisk.operators.profiles import decode_restores, replay_profiles
from authrisk.operators.risk import decay_score_float32
from authrisk.plans.increments import Increment, process_new_files, prune_state
from authrisk.plans.scoring import (
    score_and_update_sessions,
    score_latest_actions,
    resolve_login_model,
)
from authrisk.runtime import empty_table, materialize_for_reuse, union_all
from authrisk.schemas import TABLES
from authrisk.settings import Settings
from authrisk.sources.inputs import Inputs
from authrisk.sources.store import Store

TRAFFIC_LOGS = ("logins", "session_events")

# These logs are optional: a deployment may never have had a profile restore or a decay tick.
MAINTENANCE_LOGS = ("profile_restores", "decay_ticks")
LOGS = TRAFFIC_LOGS + MAINTENANCE_LOGS


def _append_decisions(
    new: Increment,
    logins: DataFrame,
    model: LoginModel | None,
    profiles: DataFrame,
    restores: DataFrame,
) -> DataFrame:
    """Score `logins` and the new actions into `decisions`, update `session_states` and return the scored actions."""
    scored_logins = score_logins(
        logins, new.settings, model, prune_state(profiles, logins, "user_id"), restores
    )
    new.run.append("decisions", select_decision_columns(scored_logins))
    return score_and_update_sessions(
        new,
        lambda df: new.run.append("decisions", select_decision_columns(df)).result(),
        seeded=True,
    )


def apply_increment(
    new: Increment, model: LoginModel | None, clock_ticks: int = 0
) -> None:
    """Score new logins and actions into `decisions`, and update all state from them and the new restores and ticks.

    `clock_ticks` substitutes for a decay tick log. It decays all risk scores before anything else is applied.
    """
    logins = new.admit("logins")
    restores = materialize_for_reuse(decode_restores(new.admit("profile_restores")))
    active_users = union_all(
        log.select("user_id") for log in (logins, new.logs["session_events"], restores)
    )
    profile_state = new.state(
        "user_profiles",
        None if clock_ticks or new.has_rows("decay_ticks") else active_users,
    )
    decayed_risk = decay_score_float32(
        col("current_risk_score"), new.settings.decay_rate, lit(clock_ticks)
    )
    profiles = profile_state.rows.withColumn("current_risk_score", decayed_risk)
    if any(map(new.has_rows, LOGS)) or new.run.before.version == 0:
        actions = _append_decisions(new, logins, model, profiles, restores)
        ticks = new.logs.get(
            "decay_ticks", empty_table(new.inputs.spark, TABLES["decay_ticks"])
        )
        profiles = replay_profiles(
            logins, actions, profiles, restores, ticks, new.settings
        )
    profile_state.save(profiles)


def replay_engine_decisions(inputs: Inputs, store: Store, settings: Settings) -> None:
    """Score all new logins and actions into a single `decisions` log, applying model loads and profile restores.

    Like `replay_engine_profiles`, this also saves the state needed by the next run.
    """

    def process_increment(new: Increment) -> None:
        if settings.model_id is None:
            new.run.replace("failed_model_loads", inputs.schedule.failed_loads())
        apply_increment(new, resolve_login_model(inputs, settings))

    process_new_files(
        process_increment,
        TRAFFIC_LOGS,
        inputs,
        store,
        settings,
        optional=MAINTENANCE_LOGS,
    )


def advance_profiles(new: Increment) -> None:
    """Update `user_profiles` and `session_states` from all new rows without producing login decisions."""
    logins = new.admit("logins")
    restores = decode_restores(new.admit("profile_restores"))
    profile_state = new.state("user_profiles", active=None)
    actions = score_latest_actions(new)
    profile_state.save(
        replay_profiles(
            logins,
            actions,
            profile_state.rows,
            restores,
            new.logs["decay_ticks"],
            new.settings,
        )
    )


def replay_engine_profiles(inputs: Inputs, store: Store, settings: Settings) -> None:
    """Update `user_profiles` and `session_states` from all new logins, actions, restores and decay ticks."""
    process_new_files(
        advance_profiles,
        TRAFFIC_LOGS,
        inputs,
        store,
        settings,
        optional=MAINTENANCE_LOGS,
    )
