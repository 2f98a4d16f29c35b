"""Queries that replay the stored logs through a streaming job in arrival order and return its final output."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from authrisk.operators.configs import validate_configs, settings_from_config
from authrisk.plans.engine import TRAFFIC_LOGS
from authrisk.queries.ingestion import report_outcomes
from authrisk.queries.logins import HISTORY_COLUMNS
from authrisk.queries.profiles import format_profiles
from authrisk.queries.sessions import ACTION_DECISION_COLUMNS
from authrisk.queries.trial import run_stream
from authrisk.runtime import union_all, new_scratch_path
from authrisk.schemas import DECISION_COLUMNS
from authrisk.settings import NO_MODEL, Settings
from authrisk.sources.inputs import Inputs
from authrisk.sources.store import Store
from authrisk.streaming import (
    alerts,
    logins,
    merging,
    retraining,
    service,
    sessions,
    signed,
)
from authrisk.streaming.runner import running


def stream_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score logins as they arrive, using the stored profiles and the current model."""
    decisions = run_stream(logins.score_logins, spark, data_dir, ["logins"]).read(
        "login_decisions"
    )
    return decisions.select("seq", "user_id", *HISTORY_COLUMNS, *DECISION_COLUMNS)


def stream_model_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score logins as they arrive while load requests hot-swap the model."""
    tables = run_stream(
        logins.swap_models, spark, data_dir, ["logins", "model_loads"], hold_back=True
    )
    return tables.read("login_decisions").select(
        "seq", "user_id", "model_id", *DECISION_COLUMNS
    )


def stream_rate_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or throttle logins as they arrive, using a token bucket per IP address."""
    return (
        run_stream(logins.limit_rate, spark, data_dir, ["logins"])
        .read("marked_requests")
        .drop("timestamp_unix")
    )


def stream_session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score session actions as they arrive, starting from the stored session state."""
    tables = run_stream(
        sessions.score_session_events, spark, data_dir, ["session_events"]
    )
    return tables.read("session_decisions").select(*ACTION_DECISION_COLUMNS)


def stream_user_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live table of decayed risk per user."""
    tables = run_stream(
        sessions.track_user_risk,
        spark,
        data_dir,
        ["session_events", "decay_ticks"],
        hold_back=True,
    )
    return sessions.get_live_user_risk(tables, Settings().decay_rate)


def stream_profile_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert profiles from the login and session event streams and return the profile table."""
    tables = run_stream(
        sessions.upsert_profiles, spark, data_dir, ["logins", "session_events"]
    )
    return format_profiles(tables.read("user_profiles"))


def stream_decision_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count allowed, challenged and blocked actions per hour, updating the counts as late events arrive."""
    tables = run_stream(sessions.count_decisions, spark, data_dir, ["session_events"])
    return tables.read("hourly_decisions").drop("score_total")


def stream_session_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events with a 30-minute inactivity gap, which also resets velocity."""
    tables = run_stream(sessions.expire_sessions, spark, data_dir, ["session_events"])
    return tables.read("activity_spells").drop("last_score", "last_event_time")


def stream_signed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify and decode signed reports as they arrive, detecting replays across micro-batches."""
    return report_outcomes(
        run_stream(signed.ingest_signed_logins, spark, data_dir, ["signed_records"])
    )


def stream_takeover_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each sensitive action within 15 minutes after a login from a new device."""
    tables = run_stream(
        alerts.raise_takeover_alerts, spark, data_dir, ["logins", "session_events"]
    )
    return tables.read("takeover_alerts")


def stream_engine_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all decisions of the live service, which applies model loads, profile restores and ticks as it runs."""
    tables = run_stream(
        service.run_engine, spark, data_dir, service.LOGS, hold_back=True
    )
    return tables.read("decisions").drop("timestamp_unix")


def stream_merge_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge five logs with different delivery lags and return each row's call number or the reason it has none."""
    tables = run_stream(merging.merge_logs, spark, data_dir, ["log_deliveries"])
    calls = union_all(map(tables.read, merging.CALL_TABLES))
    return calls.select(
        "log_name", "seq", "landed_batch", "status", "released_batch", "call_no"
    )


def stream_merged_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decisions of the live service fed by a collector, each made in the commit that releases its call.

    Rows that are still buffered or arrived too late have no decision; `rescore_out_of_order` scores the late rows.
    """
    tables = run_stream(merging.run_merged_engine, spark, data_dir, ["log_deliveries"])
    return tables.read("decisions").drop("timestamp_unix")


def stream_retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measured drift, challenger performance and promotion outcome for each check of the live model."""
    return run_stream(retraining.retrain_and_promote, spark, data_dir, ["logins"]).read(
        "model_checks"
    )


def stream_wall_clock_decay(
    spark: SparkSession, data_dir: str, tick_seconds: int = 1
) -> DataFrame:
    """Return each user's risk after all traffic is processed and in the first snapshot triggered by time alone.

    The service runs on wall-clock time with the thresholds and decay rate of the first valid configuration, and
    `tick_seconds` overrides its hours-long tick interval. Every row includes that `config_id`, its `configured_seconds`
    and the effective `tick_seconds`. The number of `idle_ticks` depends on cluster speed.
    """
    scratch_dir = new_scratch_path(spark)
    inputs = Inputs(spark, data_dir, landing=f"{scratch_dir}/landing")
    store = Store(spark, f"{scratch_dir}/store")
    configs = inputs.read("engine_configs")
    valid_configs = validate_configs(configs).where(
        "threshold_fault IS NULL AND decay_fault IS NULL"
    )
    config_id = valid_configs.agg(F.min("config_id")).first()[0]
    settings = (
        Settings() if config_id is None else settings_from_config(configs, config_id)
    )
    config_columns = {
        "config_id": lit(config_id).cast("string"),
        "configured_seconds": lit(settings.tick_seconds).cast("long"),
        "tick_seconds": lit(tick_seconds).cast("long"),
    }
    settings = replace(settings, model_id=NO_MODEL, tick_seconds=tick_seconds)

    for log in TRAFFIC_LOGS:
        inputs.read(log).write.parquet(f"{inputs.landing}/{log}/backfill")
    with running(service.serve(inputs, store, settings), trigger_seconds=0.5) as (
        query,
    ):
        while not store.snapshot().marks.get("ticks_applied"):
            # The clock triggers one micro-batch per second, so exceeding this batch count means ticks are being missed.
            if query.awaitTermination(0.1) or (
                query.lastProgress and query.lastProgress.batchId > tick_seconds + 3
            ):
                raise RuntimeError("the service applied no decay tick")

    initial_snapshot = store.snapshot(version=1)
    idle_snapshot = store.snapshot()
    initial_risk = initial_snapshot.read("user_profiles").selectExpr(
        "user_id", "login_count", "current_risk_score AS start_score"
    )
    decayed_risk = idle_snapshot.read("user_profiles").select(
        "user_id",
        lit(idle_snapshot.marks["ticks_applied"]).cast("long").alias("idle_ticks"),
        col("current_risk_score").alias("decayed_score"),
    )
    return initial_risk.join(decayed_risk, "user_id").withColumns(config_columns)
