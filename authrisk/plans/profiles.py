"""Jobs that maintain the profile table and each user's risk."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from authrisk.analytics.verdicts import attach_verdicts
from authrisk.functions.profile_records import encode_profile
from authrisk.operators import profiles as profile_ops
from authrisk.operators import risk
from authrisk.operators.profile_history import ProfileHistory
from authrisk.operators.profiles import PROFILE_COLUMNS
from authrisk.operators.sessions import score_session_events
from authrisk.operators.skew import with_sorted_offsets
from authrisk.plans.increments import Increment, StateSubset, process_new_files
from authrisk.plans.scoring import (
    apply_session_events,
    score_latest_actions,
    read_validated_log,
)
from authrisk.runtime import union_all, materialize_to_parquet
from authrisk.schemas import LOGS
from authrisk.settings import Settings
from authrisk.sources.inputs import Inputs
from authrisk.sources.store import Store


def build_profiles(inputs: Inputs, store: Store, settings: Settings) -> None:
    """Overwrite `user_profiles` with profiles built only from the logs."""
    with store.transaction() as txn:
        logins = read_validated_log(txn, inputs, "logins")
        events = read_validated_log(txn, inputs, "session_events")
        profiles = profile_ops.build_profiles(
            logins, score_session_events(events), timezone=settings.timezone
        )
        txn.replace("user_profiles", profiles.select(*PROFILE_COLUMNS))


def merged_profiles(increment: Increment) -> tuple[StateSubset, DataFrame]:
    """Return the stored profiles and the result of merging in new logins and actions, including `merge_action`."""
    logins = increment.admit("logins")
    scored_events = score_latest_actions(increment)
    profiles = increment.state("user_profiles", union_all(increment.logs.values()))
    return profiles, profile_ops.build_profiles(
        logins, scored_events, profiles.rows, increment.settings.timezone
    )


def update_profiles(inputs: Inputs, store: Store, settings: Settings) -> None:
    """Merge new logins and actions into `user_profiles`, and overwrite `merged_profiles` with the changed profiles."""

    def step(increment: Increment) -> None:
        profiles, merged = merged_profiles(increment)
        changed = increment.run.replace(
            "merged_profiles", merged.where("merge_action <> 'kept'")
        ).result()
        profiles.save(
            changed.drop("merge_action").unionByName(
                profiles.rows.join(changed, "user_id", "left_anti")
            )
        )

    process_new_files(step, ["logins", "session_events"], inputs, store, settings)


def export_profiles(inputs: Inputs, store: Store, settings: Settings) -> None:
    """Write the requested users' stored profiles to `user_profiles`, and serialized copies to `profile_records`.

    If no requests are provided, export the users in the login log.
    """
    requests = inputs.export_requests()
    users = inputs.logins if requests is None else requests
    exported = profile_ops.export_profiles(inputs.read("user_profiles"), users)
    with store.transaction() as txn:
        txn.replace("user_profiles", exported.select(*PROFILE_COLUMNS))
        txn.replace(
            "profile_records",
            exported.select(
                "user_id", "is_stored", encode_profile().alias("profile_bytes")
            ),
        )


def _load_profile_history(inputs: Inputs, settings: Settings) -> ProfileHistory:
    actions = score_session_events(
        inputs.events, settings, inputs.read_optional("session_states")
    )
    restores = profile_ops.decode_restores(inputs.read_optional("profile_restores"))
    profiles = inputs.read_optional("user_profiles")
    ticks = inputs.read_optional("decay_ticks")
    return ProfileHistory(inputs.logins, actions, profiles, restores, ticks, settings)


def _load_confirmed_attacks(inputs: Inputs) -> DataFrame:
    attacks = attach_verdicts(inputs.logins, inputs.read("login_labels")).where(
        "is_attack"
    )
    return materialize_to_parquet(attacks.drop("is_attack"))


def export_profiles_as_of(inputs: Inputs, store: Store, settings: Settings) -> None:
    """Write point-in-time profiles to `profiles_as_of`, as both columns and serialized bytes.

    Each profile reflects the state just before its `request_seq`. If no requests are provided, export the victim's
    profile just before each confirmed attack.
    """
    requests = inputs.export_requests()
    if requests is None:
        requests = _load_confirmed_attacks(inputs).withColumnRenamed(
            "seq", "request_seq"
        )
    profiles = _load_profile_history(inputs, settings).as_of(requests)
    with store.transaction() as txn:
        txn.replace(
            "profiles_as_of", profiles.withColumn("profile_bytes", encode_profile())
        )


def repair_poisoned_profiles(inputs: Inputs, store: Store, settings: Settings) -> None:
    """Rebuild victims' profiles excluding confirmed attacks and write them to `repaired_profiles`.

    Also write one restore request per profile to `profile_restores`, with `seq` continuing from the end of the logs.
    """
    history = _load_profile_history(inputs, settings)
    logs = (inputs.read(name).select("seq") for name in LOGS if inputs.has(name))
    last_seq = union_all(logs).agg(F.max("seq")).first()[0] or 0
    with store.transaction() as txn:
        repaired = txn.replace(
            "repaired_profiles", history.without(_load_confirmed_attacks(inputs))
        ).result()
        numbered = with_sorted_offsets(repaired, lit(1), ["user_id"])
        seq = (col("offset") + last_seq + 1).alias("seq")
        txn.replace(
            "profile_restores",
            numbered.select(seq, encode_profile().alias("profile_bytes")),
        )


def restore_profiles(inputs: Inputs, store: Store, settings: Settings) -> None:
    """Apply new restore requests to `user_profiles` and upsert each user's latest request into `restored_users`."""

    def step(increment: Increment) -> None:
        restores = profile_ops.decode_restores(increment.admit("profile_restores"))
        profiles = increment.state("user_profiles", restores)
        profiles.save(
            profile_ops.restore_profiles(profiles.rows, restores).select(
                *PROFILE_COLUMNS
            )
        )
        latest_restores = profile_ops.get_latest_restores(restores).select(
            "user_id", "restore_seq"
        )
        increment.run.upsert("restored_users", latest_restores, ["user_id"])

    process_new_files(step, ["profile_restores"], inputs, store, settings)


def decay_risk(inputs: Inputs, store: Store, settings: Settings) -> None:
    """Overwrite `user_risk` with each user's risk, applying the decay ticks since it was last set."""
    latest = risk.latest_risk(score_session_events(inputs.events))
    risks = risk.merge_latest_risk(
        risk.get_stored_risk(inputs.read_optional("user_profiles")), latest
    )
    with store.transaction() as txn:
        txn.replace(
            "user_risk",
            risk.decay_risk(risks, inputs.read("decay_ticks"), settings.decay_rate),
        )


def user_risk_history(inputs: Inputs, store: Store, settings: Settings) -> None:
    """Update `risk_periods`, the audit trail of each user's risk level, with the actions since the last run."""

    def step(increment: Increment) -> None:
        scored = apply_session_events(increment, seeded=False)
        periods = increment.history("risk_periods", ["user_id", "from_seq"], scored)
        periods.save(risk.risk_periods(scored, periods.rows))

    process_new_files(step, ["session_events"], inputs, store, settings)
