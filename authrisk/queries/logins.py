"""Queries for login decisions and intermediate scoring results."""

from pyspark.sql import DataFrame, SparkSession

from authrisk.functions.features import FEATURES
from authrisk.functions.rules import LOGIN_WEIGHTS
from authrisk.operators import logins
from authrisk.plans import engine, scoring
from authrisk.queries.trial import run_job
from authrisk.schemas import DECISION_COLUMNS
from authrisk.sources.inputs import Inputs

HISTORY_COLUMNS = ("known_device", "known_location", "login_count")


def score_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each login's score, risk level and decision, using the rules and the model active when it arrived."""
    decisions = run_job(scoring.score_logins, Inputs(spark, data_dir)).read(
        "login_decisions"
    )
    return decisions.select("seq", "user_id", "model_id", *DECISION_COLUMNS)


def score_logins_without_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each login's score, risk level and decision, using only the rules."""
    decisions = run_job(
        scoring.score_logins_without_model, Inputs(spark, data_dir)
    ).read("login_decisions")
    return decisions.select("seq", "user_id", *DECISION_COLUMNS)


def resume_login_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return login decisions, resuming from the devices, locations and counts in the stored profiles."""
    decisions = run_job(scoring.resume_login_scoring, Inputs(spark, data_dir)).read(
        "login_decisions"
    )
    return decisions.select(
        "seq", "user_id", *HISTORY_COLUMNS, "model_id", *DECISION_COLUMNS
    )


def replay_engine_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all decisions into one log from stored state, applying model loads and profile restores in order."""
    return (
        run_job(engine.replay_engine_decisions, Inputs(spark, data_dir))
        .read("decisions")
        .drop("timestamp_unix")
    )


def novelty_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each login's device and location were known from the user's earlier logins."""
    history = logins.add_login_history(Inputs(spark, data_dir).logins)
    return history.select("seq", "user_id", "known_device", "known_location")


def login_rule_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each login's four rule factors and their weighted sum."""
    rule_scores = logins.apply_rules(
        logins.add_login_history(Inputs(spark, data_dir).logins)
    )
    return rule_scores.select("seq", *LOGIN_WEIGHTS, "rule_score")


def local_time_risk(
    spark: SparkSession, data_dir: str, timezone: str = "America/New_York"
) -> DataFrame:
    """Return each login's time-of-day factor and rule score, using local time in `timezone`."""
    rule_scores = logins.apply_rules(
        logins.add_login_history(Inputs(spark, data_dir).logins), timezone
    )
    return rule_scores.select("seq", "local_hour", "time_risk", "rule_score")


def login_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six model features for each login that has a user, as of the login's arrival."""
    return logins.login_features(Inputs(spark, data_dir).logins).select(
        "seq", "user_id", *FEATURES
    )
