"""Jobs that score logins and session actions, either in full or incrementally."""

from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from authrisk import schemas
from authrisk.operators import logins as login_ops
from authrisk.operators import sessions as session_ops
from authrisk.operators.conform import LOG_VALIDATORS
from authrisk.operators.profiles import PROFILE_COLUMNS, build_profiles
from authrisk.plans.increments import Increment, process_new_files
from authrisk.runtime import truncate_lineage
from authrisk.schemas import DECISION_COLUMNS
from authrisk.settings import NO_MODEL, Settings
from authrisk.sources.inputs import Inputs
from authrisk.sources.store import Store, Transaction

# The columns of `login_decisions` and `session_decisions`.
LOGIN_DECISION_COLUMNS = (
    *schemas.LOGINS.names,
    "known_device",
    "known_location",
    "login_count",
    "model_id",
    *DECISION_COLUMNS,
)
SESSION_DECISION_COLUMNS = (
    "seq",
    "session_id",
    "user_id",
    "event_type",
    "timestamp_unix",
    *DECISION_COLUMNS,
)


def read_validated_log(txn: Transaction, inputs: Inputs, log_name: str) -> DataFrame:
    """Return all valid rows of a log and overwrite `<log_name>_quarantine` with the invalid ones."""
    raw_df = inputs.read(log_name)
    txn.replace(f"{log_name}_quarantine", LOG_VALIDATORS[log_name].rejected(raw_df))
    return LOG_VALIDATORS[log_name].accepted(raw_df)


def resolve_login_model(
    inputs: Inputs, settings: Settings
) -> login_ops.LoginModel | None:
    """Return the configured model (None for `NO_MODEL`), falling back to the model load schedule if unset."""
    if settings.model_id is None:
        return inputs.schedule
    return None if settings.model_id == NO_MODEL else inputs.model(settings.model_id)


def score_logins(inputs: Inputs, store: Store, settings: Settings) -> None:
    """Score every login using the rules and the model active at the time, overwriting `login_decisions`."""
    with store.transaction() as txn:
        scored = login_ops.score_logins(
            read_validated_log(txn, inputs, "logins"),
            settings,
            resolve_login_model(inputs, settings),
        )
        txn.replace("login_decisions", scored.select(*LOGIN_DECISION_COLUMNS))


def score_logins_without_model(
    inputs: Inputs, store: Store, settings: Settings
) -> None:
    """Score every login using only the rules, overwriting `login_decisions`. No model file is read."""
    score_logins(inputs, store, replace(settings, model_id=NO_MODEL))


def score_session_events(inputs: Inputs, store: Store, settings: Settings) -> None:
    """Score every session action, overwriting `session_decisions`."""
    with store.transaction() as txn:
        scored = session_ops.score_session_events(
            read_validated_log(txn, inputs, "session_events"), settings
        )
        txn.replace("session_decisions", scored.select(*SESSION_DECISION_COLUMNS))


def update_profiles_from_logins(
    new: Increment, logins: DataFrame, seeded: bool
) -> DataFrame | None:
    """Merge `logins` into `user_profiles` and return those users' profiles from before the update."""
    profiles = new.state("user_profiles", logins, seeded)
    updated_profiles = build_profiles(
        logins, profiles=profiles.rows, timezone=new.settings.timezone
    )
    profiles.save(updated_profiles.select(*PROFILE_COLUMNS))
    return profiles.rows


def apply_logins(
    new: Increment, model: login_ops.LoginModel | None, seeded: bool
) -> Future[DataFrame]:
    """Score new logins, append the results to `login_decisions` and update `user_profiles`."""
    logins = new.admit("logins")
    scored = login_ops.score_logins(
        logins, new.settings, model, update_profiles_from_logins(new, logins, seeded)
    )
    return new.run.append("login_decisions", scored.select(*LOGIN_DECISION_COLUMNS))


def score_and_update_sessions(
    new: Increment, materialize: Callable[[DataFrame], DataFrame], seeded: bool
) -> DataFrame:
    """Score new actions and update `session_states`, sorting the log only once for both.

    `materialize` must persist and return the scored actions, or just the subset selected by `get_last_actions`.
    This function returns that result.
    """
    events = new.admit("session_events")
    states = new.state("session_states", events, seeded)
    scored_events = materialize(
        session_ops.score_session_events(events, new.settings, states.rows)
    )
    states.save(session_ops.update_state_from_actions(scored_events, states.rows))
    return scored_events


def apply_session_events(new: Increment, seeded: bool = True) -> DataFrame:
    """Append the new actions' decisions to `session_decisions`, update `session_states` and return the decisions."""

    def append_decisions(scored_events: DataFrame) -> DataFrame:
        return new.run.append(
            "session_decisions", scored_events.select(*SESSION_DECISION_COLUMNS)
        ).result()

    return score_and_update_sessions(new, append_decisions, seeded)


def score_latest_actions(new: Increment, seeded: bool = True) -> DataFrame:
    """Update `session_states` and return only the scored actions that can determine a user's current risk."""
    return score_and_update_sessions(
        new,
        lambda scored: truncate_lineage(session_ops.get_last_actions(scored)),
        seeded,
    )


def resume_login_scoring(inputs: Inputs, store: Store, settings: Settings) -> None:
    """Score the logins since the last run, resuming from the stored profiles and saving the updated ones."""
    step = partial(
        apply_logins, model=resolve_login_model(inputs, settings), seeded=True
    )
    process_new_files(step, ["logins"], inputs, store, settings)


def resume_session_scoring(inputs: Inputs, store: Store, settings: Settings) -> None:
    """Score the actions since the last run, resuming from the stored session states and saving the updated ones."""
    process_new_files(apply_session_events, ["session_events"], inputs, store, settings)


def update_session_states(inputs: Inputs, store: Store, settings: Settings) -> None:
    """Merge the actions since the last run into `session_states`, without scoring them."""

    def step(new: Increment) -> None:
        events = new.admit("session_events")
        states = new.state("session_states", events)
        states.save(session_ops.build_session_state(events, states.rows))

    process_new_files(step, ["session_events"], inputs, store, settings)


def update_stored_actions(new: Increment, events: DataFrame) -> None:
    """Merge the validated new `events` into `stored_actions`."""
    events = events.select(*schemas.SESSION_EVENTS.names)
    # The first run also loads inactive sessions, since their stored actions may exceed the retention limit.
    stored = new.state(
        "stored_actions", events if "stored_actions" in new.run.before.tables else None
    )
    stored.save(
        session_ops.recent_events(events.unionByName(stored.rows)).select(
            *events.columns
        )
    )


def resume_recent_events(inputs: Inputs, store: Store, settings: Settings) -> None:
    """Merge the actions since the last run into `stored_actions`, retaining the latest 16 per session."""

    def step(new: Increment) -> None:
        update_stored_actions(new, new.admit("session_events"))

    process_new_files(step, ["session_events"], inputs, store, settings)
