"""Streaming jobs that process the login log."""

from functools import partial

from authrisk.plans.guards import apply_rate_limit
from authrisk.plans.increments import Increment
from authrisk.plans.scoring import apply_logins, resolve_login_model
from authrisk.settings import Settings
from authrisk.sources.inputs import Inputs
from authrisk.sources.store import Store
from authrisk.streaming.models import LiveModels
from authrisk.streaming.runner import Stream, build_log_stream


def score_logins(inputs: Inputs, store: Store, settings: Settings) -> list[Stream]:
    """Score incoming logins using the stored profiles and a fixed model, and append them to `login_decisions`."""
    model = (
        inputs.schedule.current()
        if settings.model_id is None
        else resolve_login_model(inputs, settings)
    )
    return [
        build_log_stream(
            partial(apply_logins, model=model, seeded=True),
            ["logins"],
            inputs,
            store,
            settings,
        )
    ]


def swap_models(inputs: Inputs, store: Store, settings: Settings) -> list[Stream]:
    """Score logins into `login_decisions`, hot-swapping models on request. Failed loads go to `failed_model_loads`.

    Profiles start empty and persist across swaps. Load requests may arrive ahead of logins. With `hold_back`, logins
    may also arrive early and are buffered. Without it, a request that arrives after a login with a higher `seq` is
    quarantined.
    """

    def process_increment(increment: Increment) -> None:
        apply_logins(increment, LiveModels(increment), seeded=False)

    return [
        build_log_stream(
            process_increment, ["logins", "model_loads"], inputs, store, settings
        )
    ]


def limit_rate(inputs: Inputs, store: Store, settings: Settings) -> list[Stream]:
    """Append logins to `marked_requests` as allowed or throttled, using a token bucket per IP or `limit_by` key."""
    key_column = settings.limit_by or "ip_hash"

    def process_increment(increment: Increment) -> None:
        apply_rate_limit(
            increment,
            increment.admit("logins").select("seq", key_column, "timestamp_unix"),
            key_column,
        )

    return [build_log_stream(process_increment, ["logins"], inputs, store, settings)]
