"""Login risk scoring based on user history, rules and an anomaly model."""

from collections.abc import Sequence
from functools import cache
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from authrisk.functions import bloom, rules
from authrisk.functions.clock import local_hour
from authrisk.functions.features import FEATURES, feature_columns
from authrisk.functions.unsigned import wrapping_add
from authrisk.operators.conform import filter_with_user_id
from authrisk.operators.hot_keys import SLICE_COLUMN
from authrisk.operators.timeline import Timeline, running_last, row_count, total
from authrisk.runtime import union_all
from authrisk.schemas import ARRIVAL_ORDER, BEFORE_LOG
from authrisk.settings import Settings, Thresholds


class LoginModel(Protocol):
    """Interface for models that assign anomaly scores to logins."""

    def score(self, logins: DataFrame) -> DataFrame:
        """Add `model_id` and `ml_score` to logins that have `seq` and the feature columns."""


def add_login_history(
    logins: DataFrame,
    profiles: DataFrame | None = None,
    restores: DataFrame | None = None,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Enrich each login with the user's profile state as of its arrival.

    `known_device` and `known_location` test membership in the Bloom filter after strictly earlier logins, including
    blocked ones, and may be false positives. `login_count` is an unsigned 64-bit count that includes the current login.
    For a login without a user, both flags are false and the count is null.

    Args:
        logins: Accepted logins.
        profiles: The profiles stored before the first login.
        restores: Profiles with a `seq`, each of which replaces its user's profile on arrival.
        order: The columns that order each user's logins.
    """
    running_aggs = {
        "_earlier": row_count(),
        "_last_device": running_last("device_hash"),
        "_last_location": running_last("geo_hash"),
    }
    if seeded := profiles is not None or restores is not None:
        timeline = _with_saved_profiles(logins, profiles, restores, order)
        running_aggs |= {
            "_filter": running_last("_filter"),
            "_saved_count": running_last("_saved_count"),
        }
        timeline = timeline.before(
            **running_aggs | {"_earlier": total(expr("int(NOT _saved)"))}
        ).where("NOT _saved")
    else:
        timeline = Timeline.of(logins, "user_id", order=order).before(**running_aggs)

    def flag_novelty(df: DataFrame) -> DataFrame:
        first_setters = _find_first_bit_setters(
            df.fillna(0, ["_earlier"]), timeline.group, _candidate_new_bits(seeded)
        )
        return first_setters.groupBy(
            *(name for name in first_setters.columns if name != "_bit")
        ).agg(*_known_flags())

    login_count = col("_earlier") + 1
    if seeded:
        login_count = wrapping_add(zeroifnull("_saved_count"), login_count)
    login_count = when(isnotnull("user_id"), login_count).alias("login_count")
    flagged = timeline.transform(flag_novelty).rows()
    return flagged.select(
        *logins.columns, "known_device", "known_location", login_count
    )


@cache
def _candidate_new_bits(seeded: bool) -> Column:
    """Return a null plus the login's bits, skipping saved filter bits and hashes unchanged from the previous login."""
    bits = bloom.login_bits()
    if seeded:
        bits = [when(~bloom.has_bit(col("_filter"), bit), bit) for bit in bits]
    device_bits = when(expr("device_hash <=> _last_device"), array()).otherwise(
        array(*bits[:3])
    )
    location_bits = when(expr("geo_hash <=> _last_location"), array()).otherwise(
        array(*bits[3:])
    )
    return concat(array(lit(None)), device_bits, location_bits)


@cache
def _known_flags() -> list[Column]:
    bits_by_flag = {
        "known_device": bloom.login_bits()[:3],
        "known_location": bloom.login_bits()[3:],
    }
    return [
        (count_if(col("_bit").isin(bits)) == 0).alias(flag)
        for flag, bits in bits_by_flag.items()
    ]


def _with_saved_profiles(
    logins: DataFrame,
    profiles: DataFrame | None,
    restores: DataFrame | None,
    order: Sequence[str],
) -> Timeline:
    """Build login histories that each start with a `_saved` row holding the profile's `_saved_count` and `_filter`."""
    saved_exprs = (
        "user_id",
        *order,
        "true AS _saved",
        "login_count AS _saved_count",
        "bloom_filter AS _filter",
    )
    entries = logins.selectExpr("*", "false AS _saved")
    if restores is not None:
        entries = union_all([entries, restores.selectExpr(*saved_exprs)])
    sizing_df = entries
    if profiles is not None:
        entries = union_all(
            [
                entries,
                profiles.withColumns(dict.fromkeys(order, lit(BEFORE_LOG))).selectExpr(
                    *saved_exprs
                ),
            ]
        )

    timeline = Timeline.of(
        entries, "user_id", order=(*order, "_saved"), sized_by=sizing_df
    )
    return timeline if restores is None else timeline.restart_at(col("_saved"))


def _find_first_bit_setters(
    logins: DataFrame, group_cols: Sequence[str], bits: Column
) -> DataFrame:
    """Return one row per login with a null `_bit`, plus one for each of `bits` that the login is the first to set.

    A hash is new if and only if its login is the first to set one of its bits. This reduces the running Bloom filter to
    a minimum per bit, which Spark can aggregate map-side and which has at most 2048 groups per user.
    """
    passthrough_cols = logins.drop(
        *group_cols, SLICE_COLUMN, "_saved", "_filter", "_last_device", "_last_location"
    ).columns
    exploded = logins.select(
        *group_cols, *passthrough_cols, explode(bits).alias("_bit")
    )
    login_key = when(isnull("_bit"), col("_earlier")).alias("_own_row")
    first_setters = exploded.groupBy(*group_cols, "_bit", login_key).agg(
        *(expr(f"min_by(`{name}`, _earlier) AS `{name}`") for name in passthrough_cols)
    )
    return first_setters.drop("_own_row")


@cache
def _risk_factors() -> dict[str, Column]:
    return {
        "time_risk": rules.time_of_day_risk(col("local_hour")),
        "attempt_risk": rules.failed_attempt_risk(col("failed_attempts")),
        "device_risk": rules.novelty_risk(col("known_device"), rules.NEW_DEVICE_RISK),
        "location_risk": rules.novelty_risk(
            col("known_location"), rules.NEW_LOCATION_RISK
        ),
    }


def apply_rules(history: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Add `local_hour`, the four risk factors and `rule_score` to the output of `add_login_history`."""
    with_local_hour = history.withColumn(
        "local_hour", local_hour(col("timestamp_unix"), timezone)
    )
    return with_local_hour.withColumns(_risk_factors()).withColumn(
        "rule_score", rules.login_rule_score()
    )


def decide_logins(
    rule_scored: DataFrame, thresholds: Thresholds, model: LoginModel | None = None
) -> DataFrame:
    """Add `model_id` and the decision columns to the output of `apply_rules`. No Python UDF runs without a model."""
    if model is None:
        model_scored = rule_scored.withColumns(
            {"model_id": expr("string(NULL)"), "ml_score": rules.float32(0)}
        )
    else:
        model_scored = model.score(rule_scored.withColumns(feature_columns())).drop(
            *FEATURES
        )
    scored = model_scored.withColumn(
        "score", rules.blend_scores(col("rule_score"), col("ml_score"))
    )
    return scored.withColumns(rules.outcome(thresholds))


def score_logins(
    logins: DataFrame,
    settings: Settings = Settings(),
    model: LoginModel | None = None,
    profiles: DataFrame | None = None,
    restores: DataFrame | None = None,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Return a decision, flags and risk factors for each accepted login. See `add_login_history` for state handling."""
    rule_scored = apply_rules(
        add_login_history(logins, profiles, restores, order), settings.timezone
    )
    return decide_logins(rule_scored, settings.thresholds, model)


def build_feature_timeline(logins: DataFrame, timezone: str = "UTC") -> Timeline:
    """Return the output of `login_features` as a timeline keyed by user."""
    return (
        Timeline.of(filter_with_user_id(logins), "user_id")
        .through(login_count=row_count())
        .with_columns(local_hour=local_hour(col("timestamp_unix"), timezone))
        .with_columns(**feature_columns())
    )


def login_features(logins: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Return the logins that have a user, with model features as of each login's arrival."""
    return build_feature_timeline(logins, timezone).rows()
