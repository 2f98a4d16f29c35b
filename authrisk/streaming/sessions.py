"""Streaming jobs over the session log. None uses an event-time watermark, because late actions are never dropped."""

from pyspark.sql import DataFrame

from authrisk.analytics.decisions import hourly_decision_counts
from authrisk.operators import risk
from authrisk.operators.sessions import activity_spells
from authrisk.plans.increments import Increment
from authrisk.plans.profiles import merged_profiles
from authrisk.plans.scoring import apply_session_events, score_latest_actions
from authrisk.settings import Settings
from authrisk.sources.inputs import Inputs
from authrisk.sources.store import Snapshot, Store
from authrisk.streaming.runner import Stream, build_log_stream


def score_session_events(
    inputs: Inputs, store: Store, settings: Settings
) -> list[Stream]:
    """Score actions as they arrive and append them to `session_decisions`, resuming from the stored session state."""
    return [
        build_log_stream(
            apply_session_events, ["session_events"], inputs, store, settings
        )
    ]


def upsert_profiles(inputs: Inputs, store: Store, settings: Settings) -> list[Stream]:
    """Upsert `user_profiles` from the login and session streams, either of which may run ahead of the other."""

    def step(increment: Increment) -> None:
        profiles, merged = merged_profiles(increment)
        profiles.save(merged.drop("merge_action"))

    return [
        build_log_stream(step, ["logins", "session_events"], inputs, store, settings)
    ]


def count_decisions(inputs: Inputs, store: Store, settings: Settings) -> list[Stream]:
    """Maintain the `hourly_decisions` counts for a dashboard. A late action updates the hour in which it occurred."""

    def step(increment: Increment) -> None:
        scored = apply_session_events(increment, seeded=False)
        hourly_counts = hourly_decision_counts(
            scored, increment.run.before.get("hourly_decisions")
        )
        increment.run.upsert("hourly_decisions", hourly_counts, ["hour_start"])

    return [build_log_stream(step, ["session_events"], inputs, store, settings)]


def expire_sessions(inputs: Inputs, store: Store, settings: Settings) -> list[Stream]:
    """Maintain `activity_spells` by splitting sessions at inactivity gaps and resetting velocity after each gap."""

    def step(increment: Increment) -> None:
        events = increment.admit("session_events")
        session_history = increment.history(
            "activity_spells", ["session_id", "first_seq"], events
        )
        session_history.save(
            activity_spells(events, settings.idle_seconds, session_history.rows)
        )

    return [build_log_stream(step, ["session_events"], inputs, store, settings)]


def track_user_risk(inputs: Inputs, store: Store, settings: Settings) -> list[Stream]:
    """Maintain `latest_risks` and `decay_ticks`, from which `get_live_user_risk` computes each user's decayed risk.

    Decay is applied on read, so a tick rewrites no user rows and either stream may run ahead of the other. With
    `hold_back`, the leading stream waits, so after each batch every user's risk equals the engine's at the frontier.
    """

    def step(increment: Increment) -> None:
        if "latest_risks" not in increment.run.before.tables:
            increment.run.replace(
                "latest_risks",
                risk.get_stored_risk(inputs.read_optional("user_profiles")),
            )
        increment.run.append("decay_ticks", increment.logs["decay_ticks"].distinct())
        latest_risks = risk.latest_risk(score_latest_actions(increment, seeded=False))
        increment.run.upsert(
            "latest_risks",
            latest_risks.select("user_id", "last_seq", "current_risk_score"),
            ["user_id"],
        )

    return [
        build_log_stream(
            step,
            ["session_events", "decay_ticks"],
            inputs,
            store,
            settings,
            must_precede={},
        )
    ]


def get_live_user_risk(snapshot: Snapshot, decay_rate: float) -> DataFrame:
    """Return each user's decayed risk from a snapshot committed by `track_user_risk`."""
    return risk.decay_risk(
        snapshot.read("latest_risks"), snapshot.read("decay_ticks"), decay_rate
    )
