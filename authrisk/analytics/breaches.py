"""Breach review: use analyst labels to find other activity by the same attackers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from authrisk.analytics.session_threats import session_login_context
from authrisk.functions.rules import BLOCK
from authrisk.operators.conform import filter_with_session_and_user, filter_with_user_id
from authrisk.operators.skew import bloom_prefilter, salted_join
from authrisk.runtime import materialize_for_reuse, union_all

# Login column for each type of indicator of compromise, ordered from strongest to weakest.
INDICATOR_COLUMNS = {"device": "device_hash", "address": "ip_hash"}
EVIDENCE_TYPES = ("confirmed", *INDICATOR_COLUMNS)

_IMPACT_AGGREGATES = {
    "actions_blocked": "count_if(NOT passed)",
    "actions_passed": "count_if(passed)",
    "password_changes": "count_if(passed AND event_type = 'PASSWORD_CHANGE')",
    "bytes_exposed": "sum(if(passed, bytes_transferred, 0))",
}


def find_malicious_indicators(labelled_logins: DataFrame) -> DataFrame:
    """Return the devices and IP addresses (`kind`, `indicator`) with more `attacks` than `genuine` labels.

    `labelled_logins` must have one row per accepted login, with `is_attack`. Requiring a majority prevents a single
    attack from marking a common fingerprint or a proxy as malicious.
    """
    stack_args = ", ".join(
        f"'{kind}', {column}" for kind, column in INDICATOR_COLUMNS.items()
    )
    return (
        labelled_logins.where("is_attack IS NOT NULL")
        .selectExpr(
            "is_attack",
            f"stack({len(INDICATOR_COLUMNS)}, {stack_args}) AS (kind, indicator)",
        )
        .groupBy("kind", "indicator")
        .agg(
            F.expr("count_if(is_attack) AS attacks"),
            F.expr("count_if(NOT is_attack) AS genuine"),
        )
        .where("attacks > genuine")
    )


def find_suspect_logins(
    labelled_logins: DataFrame, malicious_indicators: DataFrame
) -> DataFrame:
    """Return the `login_seq`, `user_id`, strongest `evidence` and `login_decision` of suspect logins with a user ID.

    A login labelled as an attack is `confirmed`. An unlabelled login is suspect if it matches a malicious `device` or
    `address`. Logins labelled genuine are never suspect, and matching is not transitive.
    """
    logins = filter_with_user_id(labelled_logins).withColumnsRenamed(
        {"seq": "login_seq", "decision": "login_decision"}
    )
    login_columns = ("login_seq", "user_id", "login_decision")
    matches = [logins.where("is_attack").select(*login_columns)]
    for kind, column in INDICATOR_COLUMNS.items():
        indicators = malicious_indicators.where(col("kind") == kind).select(
            col("indicator").alias(column)
        )
        candidates = bloom_prefilter(
            logins.where("is_attack IS NULL").select(*login_columns, column),
            indicators,
            column,
        )
        matches.append(
            salted_join(
                candidates, indicators, [column], by=xxhash64("login_seq")
            ).select(*login_columns)
        )
    ranked = union_all(
        df.withColumn("strength", lit(rank)) for rank, df in enumerate(matches)
    )
    evidence = lit(list(EVIDENCE_TYPES))[F.min("strength")].alias("evidence")
    return (
        ranked.groupBy(*login_columns)
        .agg(evidence)
        .select("login_seq", "user_id", "evidence", "login_decision")
    )


def add_login_impact(
    suspect_logins: DataFrame, scored_logins: DataFrame, scored_events: DataFrame
) -> DataFrame:
    """Add the session count and metrics on blocked and passed actions to the output of `find_suspect_logins`.

    A session is attributed to its first user's latest preceding login, even if that login was blocked. All actions in
    the session count, regardless of user. All five metrics default to 0.
    """
    passed = (col("decision") != BLOCK).alias("passed")
    columns = (
        "seq",
        "session_id",
        "user_id",
        "timestamp_unix",
        "event_type",
        "bytes_transferred",
    )
    actions = materialize_for_reuse(
        filter_with_session_and_user(scored_events).select(*columns, passed)
    )
    session_impact = actions.groupBy("session_id").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in _IMPACT_AGGREGATES.items())
    )
    login_impact = (
        session_login_context(
            actions, bloom_prefilter(scored_logins, suspect_logins, "user_id")
        )
        .where("login_seq IS NOT NULL")
        .join(session_impact, "session_id")
        .groupBy("login_seq")
        .agg(
            count("*").alias("session_count"),
            *(F.sum(name).alias(name) for name in _IMPACT_AGGREGATES),
        )
    )
    return suspect_logins.join(login_impact, "login_seq", "left").fillna(
        0, ["session_count", *_IMPACT_AGGREGATES]
    )
