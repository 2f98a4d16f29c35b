"""Queries for user profiles and current user risk."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitmap_count

from authrisk.operators import profiles, risk
from authrisk.operators.profiles import HOUR_STATS
from authrisk.operators.sessions import score_session_events
from authrisk.plans import engine
from authrisk.plans import profiles as profile_jobs
from authrisk.queries.trial import lower_hex, run_job
from authrisk.sources.inputs import Inputs

_NUMERIC_COLUMNS = (
    *HOUR_STATS,
    "bytes_per_session_mean",
    "bytes_per_session_variance",
    "current_risk_score",
    "last_seen_unix",
)


def format_profiles(stored: DataFrame) -> DataFrame:
    """Select the profile columns, with the Bloom filter encoded as hex."""
    return stored.select(
        "user_id", *_NUMERIC_COLUMNS, lower_hex("bloom_filter").alias("bloom_hex")
    )


def build_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile for every active user from the logs alone."""
    return format_profiles(
        run_job(profile_jobs.build_profiles, Inputs(spark, data_dir)).read(
            "user_profiles"
        )
    )


def update_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stored profiles from the logs, marking each as inserted, updated or kept."""
    tables = run_job(profile_jobs.update_profiles, Inputs(spark, data_dir))
    merge_actions = tables.read("merged_profiles").select("user_id", "merge_action")
    merged = format_profiles(tables.read("user_profiles")).join(
        merge_actions, "user_id", "left"
    )
    return merged.fillna({"merge_action": "kept"})


def replay_engine_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored profiles after replaying all logins, actions, restores and decay ticks in arrival order."""
    return format_profiles(
        run_job(engine.replay_engine_profiles, Inputs(spark, data_dir)).read(
            "user_profiles"
        )
    )


def export_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the serialized profile that an online scorer would load for each user in the login log."""
    records = run_job(profile_jobs.export_profiles, Inputs(spark, data_dir)).read(
        "profile_records"
    )
    return records.select(
        "user_id", "is_stored", lower_hex("profile_bytes").alias("record_hex")
    )


def export_profiles_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the victim's point-in-time profile from just before each confirmed attack."""
    exported = run_job(
        profile_jobs.export_profiles_as_of, Inputs(spark, data_dir)
    ).read("profiles_as_of")
    bloom_hex = lower_hex("bloom_filter").alias("bloom_hex")
    return exported.select(
        "user_id", "request_seq", "has_profile", *_NUMERIC_COLUMNS, bloom_hex
    )


def repair_poisoned_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each victim's profile without confirmed attacks and count the attacker devices it still matches."""
    repaired = run_job(
        profile_jobs.repair_poisoned_profiles, Inputs(spark, data_dir)
    ).read("repaired_profiles")
    profile_columns = (
        *HOUR_STATS,
        "current_risk_score",
        lower_hex("bloom_filter").alias("bloom_hex"),
    )
    audit_columns = ("bits_cleared", "attack_devices", "devices_still_known")
    return repaired.select(
        "user_id", "attacks_removed", *profile_columns, *audit_columns
    )


def restore_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all restore requests and return each stored profile with the request it was restored from, if any."""
    tables = run_job(profile_jobs.restore_profiles, Inputs(spark, data_dir))
    return format_profiles(tables.read("user_profiles")).join(
        tables.read("restored_users"), "user_id", "left"
    )


def audit_profile_restores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each restore request was applied and whether it rolled back the user's login count."""
    inputs = Inputs(spark, data_dir)
    return profiles.audit_restores(
        inputs.read("profile_restores"), inputs.read("user_profiles"), inputs.logins
    )


def login_hour_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute login-hour statistics for each user."""
    return profiles.login_hour_stats(Inputs(spark, data_dir).logins)


def running_login_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user's running login-hour statistics after each login, seeded from the stored profile."""
    inputs = Inputs(spark, data_dir)
    stats = profiles.running_login_stats(inputs.logins, inputs.read("user_profiles"))
    return stats.select("seq", "user_id", *HOUR_STATS)


def seen_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's Bloom filter of seen devices and locations, and count its set bits."""
    bloom_filters = profiles.build_seen_filter(Inputs(spark, data_dir).logins)
    bits_set = bitmap_count("bloom_filter").cast("int").alias("bits_set")
    return bloom_filters.select(
        "user_id", lower_hex("bloom_filter").alias("bloom_hex"), bits_set
    )


def known_in_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logins whose device or location is not in the stored profile."""
    inputs = Inputs(spark, data_dir)
    flagged_logins = profiles.add_known_flags(
        inputs.logins, inputs.read("user_profiles")
    )
    novel_logins = flagged_logins.where("NOT (known_device AND known_location)")
    return novel_logins.select(
        "seq", "user_id", "has_profile", "known_device", "known_location"
    )


def attach_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each session action to its user's stored profile, defaulting to zeros if there is none."""
    inputs = Inputs(spark, data_dir)
    enriched = profiles.attach_profiles(
        inputs.events.select("seq", "user_id"), inputs.read("user_profiles")
    )
    return enriched.select("seq", "user_id", "has_profile", *_NUMERIC_COLUMNS)


def latest_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's current risk: the score of their latest action by arrival order, across all sessions."""
    return risk.latest_risk(score_session_events(Inputs(spark, data_dir).events))


def decay_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's risk after applying the decay ticks that arrived since it was last set."""
    return run_job(profile_jobs.decay_risk, Inputs(spark, data_dir)).read("user_risk")


def user_risk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each user's risk level was constant."""
    return run_job(profile_jobs.user_risk_history, Inputs(spark, data_dir)).read(
        "risk_periods"
    )
