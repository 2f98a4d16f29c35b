"""Jobs that publish reports."""

from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from authrisk.analytics import breaches, decisions, incidents, policies
from authrisk.analytics.verdicts import attach_verdicts
from authrisk.functions.clock import utc_day
from authrisk.operators.configs import validate_configs
from authrisk.operators.logins import score_logins
from authrisk.operators.sessions import score_session_events
from authrisk.plans.increments import Increment, process_new_files
from authrisk.plans.scoring import (
    LOGIN_DECISION_COLUMNS,
    score_and_update_sessions,
    resolve_login_model,
    update_profiles_from_logins,
)
from authrisk.runtime import union_all, materialize_to_parquet
from authrisk.settings import Settings
from authrisk.sources.inputs import Inputs
from authrisk.sources.store import Store


def build_full_decision_log(
    inputs: Inputs, settings: Settings = Settings()
) -> DataFrame:
    """Score all logins and session events from empty state and combine them with `build_decision_log`."""
    scored_logins = score_logins(
        inputs.logins, settings, resolve_login_model(inputs, settings)
    )
    return decisions.build_decision_log(
        scored_logins, score_session_events(inputs.events, settings)
    )


def daily_decision_report(inputs: Inputs, store: Store, settings: Settings) -> None:
    """Upsert daily decision and risk level totals into `daily_decisions`; late rows update their own event day.

    Only new rows are scored. They are appended to `decisions`, which is partitioned by day, and only the affected
    partitions are read.
    """

    def step(increment: Increment) -> None:
        def append_decisions(scored: DataFrame) -> Future[DataFrame]:
            decisions_df = decisions.select_decision_columns(scored).withColumn(
                "event_day", utc_day(col("timestamp_unix"))
            )
            return increment.run.append(
                "decisions",
                decisions_df.hint("rebalance", "event_day"),
                partition_by=["event_day"],
            )

        logins = increment.admit("logins")
        profiles = update_profiles_from_logins(increment, logins, seeded=False)
        new_logins = append_decisions(
            score_logins(
                logins, settings, resolve_login_model(inputs, settings), profiles
            )
        )
        new_actions = score_and_update_sessions(
            increment, lambda scored: append_decisions(scored).result(), seeded=False
        )
        # Safe to collect to the driver: 32-bit timestamps span fewer than 50,000 days.
        affected_days = (
            new_actions.unionByName(new_logins.result())
            .agg(collect_set("event_day"))
            .first()[0]
        )
        decision_dfs = [new_logins.result(), new_actions]
        if (existing_decisions := increment.run.before.get("decisions")) is not None:
            decision_dfs.append(
                existing_decisions.where(col("event_day").isin(affected_days))
            )
        increment.run.upsert(
            "daily_decisions",
            decisions.daily_decision_report(union_all(decision_dfs)),
            ["event_day"],
        )

    process_new_files(step, ["logins", "session_events"], inputs, store, settings)


def correlate_incidents(inputs: Inputs, store: Store, settings: Settings) -> None:
    """Group each user's alerts into incidents by time gap, overwriting `incidents` and `incident_alerts`."""
    scored_logins = score_logins(
        inputs.logins, settings, resolve_login_model(inputs, settings)
    ).select(*LOGIN_DECISION_COLUMNS)
    alerts = materialize_to_parquet(
        incidents.generate_alerts(
            materialize_to_parquet(scored_logins), inputs.events, settings.timezone
        )
    )
    with store.transaction() as txn:
        incident_alerts = txn.replace(
            "incident_alerts",
            incidents.assign_incidents(alerts, settings.incident_gap_seconds),
        )
        txn.replace(
            "incidents", incidents.summarise_incidents(incident_alerts.result())
        )


def trace_confirmed_attacks(inputs: Inputs, store: Store, settings: Settings) -> None:
    """Overwrite `hostile_indicators` with attackers' devices and IPs, and `traced_logins` with their activity."""
    scored_logins = score_logins(
        inputs.logins, settings, resolve_login_model(inputs, settings)
    ).select(*LOGIN_DECISION_COLUMNS)
    labelled = materialize_to_parquet(
        attach_verdicts(scored_logins, inputs.read("login_labels"))
    )
    with store.transaction() as txn:
        indicators = txn.replace(
            "hostile_indicators", breaches.find_malicious_indicators(labelled)
        ).result()
        suspect_logins = materialize_to_parquet(
            breaches.find_suspect_logins(labelled, indicators)
        )
        scored_events = score_session_events(inputs.events, settings)
        txn.replace(
            "traced_logins",
            breaches.add_login_impact(suspect_logins, labelled, scored_events),
        )


def policy_replay(inputs: Inputs, store: Store, settings: Settings) -> None:
    """Write each configuration's simulated outcomes to `policy_outcomes`, and invalid configs to `rejected_configs`."""
    configs = inputs.read("engine_configs")
    with store.transaction() as txn:
        txn.replace(
            "rejected_configs",
            validate_configs(configs).where("threshold_fault IS NOT NULL"),
        )
        outcomes = policies.policy_replay(
            inputs.logins, inputs.events, configs, inputs.forests(configs), settings
        )
        txn.replace("policy_outcomes", outcomes)
